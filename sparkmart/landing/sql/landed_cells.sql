-- uses: data_lines
-- Every field of every well-formed line, read as each of the value types.
WITH cells AS (
    SELECT file_path, line_number, feed, path_date, names, unnest(fields) AS text,
           generate_subscripts(fields, 1) AS place
    FROM data_lines
    WHERE well_formed
)
SELECT file_path, line_number, feed, path_date, place, text,
       if(list_position(names, names[place]) = place, names[place], NULL) AS name,
       regexp_full_match(text, ' *-?\d+(\.\d+)? *') AS is_decimal,
       try_cast(regexp_extract(text, '^ *(-?\d+) *$', 1) AS BIGINT) AS as_bigint,
       try_cast(regexp_extract(text, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS as_price,
       try_cast(regexp_extract(text, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS as_date,
       try_cast(regexp_extract(
           text, '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?) *$', 1
       ) AS TIMESTAMP) AS as_timestamp
FROM cells
