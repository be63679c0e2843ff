-- uses: date_valid_sales
SELECT day::DATE AS load_date, count(order_id) AS fact_rows,
       count(DISTINCT order_id) AS order_count, count(DISTINCT supplier_key) AS supplier_versions,
       count(order_id) - count(supplier_key) AS rows_without_supplier,
       sum(quantity)::BIGINT AS sales_order_quantity, sum(unit_price) AS sales_order_unit_price
FROM generate_series(DATE '2021-04-18', DATE '2021-12-31', INTERVAL 1 DAY) AS days (day)
LEFT JOIN date_valid_sales ON line_folder = day::DATE AND order_folder = line_folder
GROUP BY day
