-- uses: readable_state_provinces
SELECT * EXCLUDE (file_path, line_number) FROM readable_state_provinces
