-- uses: split_lines
SELECT l.*, h.fields AS names, coalesce(len(l.fields) = len(h.fields), false) AS well_formed
FROM split_lines l
LEFT JOIN split_lines h ON h.file_path = l.file_path AND h.line_number = 1
WHERE l.line_number > 1
