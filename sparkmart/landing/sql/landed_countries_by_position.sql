-- uses: readable_countries
SELECT * EXCLUDE (file_path, line_number) FROM readable_countries
