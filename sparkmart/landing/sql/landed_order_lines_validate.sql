-- uses: judged_order_lines
SELECT file_path, line_number, reason, if(reason = 'bad_value', first_bad, NULL) AS bad_column,
       line_text
FROM judged_order_lines
WHERE reason IS NOT NULL
