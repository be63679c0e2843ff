-- uses: keyed_sales, supplier_versions
WITH known AS (
    SELECT supplier_key, supplier_id, valid_from_date,
           folder_date IS NOT DISTINCT FROM DATE '2021-06-22' AS new_version,
           coalesce(
               lead(valid_from_date) OVER (PARTITION BY supplier_id ORDER BY supplier_key) - 1,
               DATE '2099-01-01'
           ) AS known_to_date
    FROM supplier_versions
    WHERE folder_date IS NULL OR folder_date <= DATE '2021-06-22'
)
SELECT v.supplier_key, v.supplier_id, v.valid_from_date, v.new_version, count(*) AS fact_rows,
       sum(s.quantity)::BIGINT AS sales_order_quantity
FROM keyed_sales s
LEFT JOIN known v
    ON v.supplier_id = s.supplier_id AND s.order_date BETWEEN v.valid_from_date AND v.known_to_date
WHERE s.line_folder = DATE '2021-06-22' AND s.order_folder = s.line_folder
GROUP BY ALL
