-- uses: landed_cells
SELECT file_path, line_number,
       max(try_cast(as_bigint AS SMALLINT)) FILTER (name = 'StateProvinceID') AS state_province_id,
       max(text) FILTER (name = 'StateProvinceCode') AS state_province_code,
       max(text) FILTER (name = 'StateProvinceName') AS state_province_name,
       max(try_cast(as_bigint AS SMALLINT)) FILTER (name = 'CountryID') AS country_id,
       max(text) FILTER (name = 'SalesTerritory') AS sales_territory,
       max(try_cast(as_bigint AS INT)) FILTER (name = 'LatestRecordedPopulation')
           AS latest_recorded_population
FROM landed_cells
WHERE regexp_full_match(file_path, 'stateprovinces/[^/]*\.csv')
GROUP BY file_path, line_number
HAVING count(text) FILTER (
    name IN ('StateProvinceID', 'CountryID') AND try_cast(as_bigint AS UTINYINT) IS NULL
    OR name = 'StateProvinceCode' AND strlen(text) > 2
    OR name = 'StateProvinceName' AND strlen(text) > 30
    OR name = 'SalesTerritory' AND strlen(text) > 14
    OR name = 'LatestRecordedPopulation' AND try_cast(as_bigint AS INT) IS NULL
) = 0
