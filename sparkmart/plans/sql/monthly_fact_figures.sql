-- uses: sales
-- What compaction reports, apart from the number of files.
SELECT date_trunc('month', line_folder)::DATE AS load_month,
       count(DISTINCT line_folder)::INT AS load_days, count(*) AS fact_rows,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS sales_order_quantity,
       sum(unit_price) AS sales_order_unit_price
FROM sales
WHERE line_folder = order_folder AND line_folder >= DATE '2021-04-18'
GROUP BY ALL
