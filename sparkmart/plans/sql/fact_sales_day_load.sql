-- uses: stream_fact_load
SELECT * EXCLUDE (sales_order_path_date)
FROM stream_fact_load
WHERE sales_order_path_date = DATE '2021-04-19'
