-- uses: landed_cells
SELECT file_path, line_number,
       max(try_cast(as_bigint AS SMALLINT)) FILTER (place = 1) AS country_id,
       max(text) FILTER (place = 2) AS country,
       max(text) FILTER (place = 4) AS iso_code3,
       max(text) FILTER (place = 6) AS country_type,
       max(try_cast(as_bigint AS INT)) FILTER (place = 7) AS latest_recorded_population,
       max(text) FILTER (place = 8) AS continent,
       max(text) FILTER (place = 9) AS region_name,
       max(text) FILTER (place = 10) AS subregion_name
FROM landed_cells
WHERE regexp_full_match(file_path, 'countries/[^/]*\.csv')
GROUP BY file_path, line_number
HAVING count(text) FILTER (
    place = 1 AND try_cast(as_bigint AS UTINYINT) IS NULL
    OR place = 4 AND strlen(text) > 3
    OR place = 7 AND try_cast(as_bigint AS INT) IS NULL
    OR place IN (2, 6, 8, 9, 10) AND strlen(text) > 50
) = 0
