-- uses: readable_state_provinces
WITH files AS (
    SELECT file_path, lead(file_path) OVER (ORDER BY file_path) AS next_path
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'stateprovinces/[^/]*\.csv')
    GROUP BY file_path
), states AS (
    SELECT DISTINCT ON (file_path, state_province_id) file_path, next_path, state_province_id,
           [state_province_code, state_province_name, country_id::VARCHAR, sales_territory,
            latest_recorded_population::VARCHAR] AS state
    FROM readable_state_provinces
    JOIN files USING (file_path)
    WHERE state_province_id IS NOT NULL
    ORDER BY file_path, state_province_id, line_number DESC
), earlier AS (
    SELECT next_path AS file_path, state_province_id, state AS old_state
    FROM states
    WHERE next_path IS NOT NULL
)
SELECT file_path, state_province_id,
       CASE WHEN old_state IS NULL THEN 'added' WHEN state IS NULL THEN 'missing'
            ELSE 'changed' END AS change,
       if(change = 'changed', array_to_string([
           name FOR name, i IN ['state_province_code', 'state_province_name', 'country_id',
                                'sales_territory', 'latest_recorded_population']
           IF state[i] IS DISTINCT FROM old_state[i]
       ], ','), NULL) AS changed_columns
FROM states
FULL JOIN earlier USING (file_path, state_province_id)
WHERE state IS DISTINCT FROM old_state
