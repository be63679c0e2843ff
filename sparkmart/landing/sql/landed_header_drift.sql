-- uses: split_lines, data_lines
WITH files AS (
    SELECT file_path, feed, line_text AS header,
           [name FOR name, i IN fields IF name IS NOT NULL AND list_position(fields, name) = i]
               AS own
    FROM split_lines
    WHERE line_number = 1 AND fields IS NOT NULL AND file_path LIKE '%.csv'
), usual_headers AS (
    SELECT feed, own AS usual FROM files
    GROUP BY feed, header, own
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, header) = 1
)
SELECT file_path, feed,
       coalesce(array_to_string(list_sort([n FOR n IN usual IF n NOT IN own]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort([n FOR n IN own IF n NOT IN usual]), ','), '')
           AS extra_columns,
       [n FOR n IN own IF n IN usual] != [n FOR n IN usual IF n IN own] AS reordered,
       (SELECT count(*) FROM data_lines d WHERE d.file_path = f.file_path) AS data_lines,
       (SELECT count(*) FROM data_lines d WHERE d.file_path = f.file_path AND NOT well_formed)
           AS malformed_lines
FROM files f
JOIN usual_headers USING (feed)
