-- uses: landed_cells
WITH counts AS (
    SELECT feed, name AS column_name, count(text) AS value_count,
           count(*) - count(text) AS null_count,
           [count(as_bigint), count(*) FILTER (is_decimal), count(as_date), count(as_timestamp),
            count(text)] AS fitting
    FROM landed_cells
    WHERE file_path LIKE '%.csv' AND name IS NOT NULL
    GROUP BY ALL
), chosen AS (
    SELECT *, if(value_count = 0, 5,
                 list_position([n >= 0.9 * value_count FOR n IN fitting], true)) AS choice
    FROM counts
)
SELECT feed, column_name,
       ['bigint', 'decimal', 'date', 'timestamp', 'string'][choice] AS inferred_type,
       value_count, null_count, value_count - fitting[choice] AS misfit_count
FROM chosen
