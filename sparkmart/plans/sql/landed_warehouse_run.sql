-- uses: landed_fact_load, landed_supplier_changes_read, supplier_versions, item_keys
WITH versions AS (
    SELECT supplier_key, supplier_id, valid_from_date, DATE '0001-01-01' AS known_from
    FROM supplier_versions
    UNION ALL
    SELECT (SELECT count(*) FROM supplier_versions)
               + row_number() OVER (ORDER BY file_path_date, supplier_id, valid_from),
           supplier_id, valid_from::DATE, file_path_date
    FROM landed_supplier_changes_read
    WHERE supplier_id IS NOT NULL AND valid_from IS NOT NULL
), periods AS (
    SELECT *, coalesce(
        lead(valid_from_date) OVER (PARTITION BY day, supplier_id ORDER BY supplier_key) - 1,
        DATE '2099-01-01'
    ) AS valid_to_date
    FROM (SELECT DISTINCT sales_order_path_date AS day FROM landed_fact_load)
    JOIN versions ON known_from <= day
)
SELECT f.* REPLACE (p.supplier_key AS supplier_key)
FROM landed_fact_load f
LEFT JOIN item_keys i ON i.stock_item_key = f.stock_item_key
LEFT JOIN periods p
    ON p.day = f.sales_order_path_date AND p.supplier_id = i.supplier_id
   AND f.order_date_key BETWEEN strftime(valid_from_date, '%Y%m%d')::INT
                            AND strftime(valid_to_date, '%Y%m%d')::INT
