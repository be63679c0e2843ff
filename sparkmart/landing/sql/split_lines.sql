-- Every landed line with its unquoted fields; null fields if its quoting is broken.
SELECT file_path, line_number, line_text,
       CASE WHEN regexp_full_match(line_text || '|', '(("([^"]|"")*"|[^|"]*)\|)+') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|"]*)\|', 1)
       ] END AS fields,
       if(file_path LIKE 'changes/%/%/%', split_part(file_path, '/', 3),
          split_part(file_path, '/', 1)) AS feed,
       try_cast(regexp_extract(
           file_path,
           '^(?:orders/OrderDatePartition=|orderlines/OrderDate=|changes/)(\d{4}-\d\d-\d\d)/', 1
       ) AS DATE) AS path_date
FROM landing_lines
