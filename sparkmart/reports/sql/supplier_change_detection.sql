-- uses: supplier_versions
WITH attributes AS (
    SELECT supplier_id, supplier_key, folder_date, valid_from,
           unnest(['supplier_name', 'supplier_category_id', 'payment_days']) AS attribute,
           unnest([supplier_name, supplier_category_id::VARCHAR, payment_days::VARCHAR])
               AS new_value
    FROM supplier_versions
)
SELECT supplier_id, (count(folder_date) OVER so_far)::INT AS change_number, attribute,
       lag(new_value) OVER so_far AS old_value, new_value, folder_date, valid_from
FROM attributes
WINDOW so_far AS (PARTITION BY supplier_id, attribute ORDER BY supplier_key)
QUALIFY folder_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
