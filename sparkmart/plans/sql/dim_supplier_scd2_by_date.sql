-- uses: supplier_versions
WITH last_of_day AS (
    SELECT * FROM supplier_versions
    QUALIFY supplier_key = max(supplier_key) OVER (PARTITION BY supplier_id, valid_from_date)
)
SELECT supplier_key, supplier_id, supplier_name, supplier_category_name, valid_from_date,
       coalesce(lead(valid_from_date) OVER by_date - 1, DATE '2099-01-01') AS valid_to_date,
       if(lead(valid_from_date) OVER by_date IS NULL, 'Y', 'N') AS active_member
FROM last_of_day
WINDOW by_date AS (PARTITION BY supplier_id ORDER BY valid_from_date)
