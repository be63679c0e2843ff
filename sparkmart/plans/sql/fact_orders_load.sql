-- uses: latest_lines, latest_orders, customer_keys
WITH deliveries AS (
    SELECT order_id, min(folder_date) AS first_folder_date, max(folder_date) AS last_sent
    FROM sales_orders
    GROUP BY order_id
)
SELECT order_id, customer_key, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       first_folder_date,
       max(greatest(last_sent, l.folder_date) - first_folder_date)::INT AS days_to_settle,
       count(order_line_id) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM latest_orders
JOIN deliveries USING (order_id)
LEFT JOIN latest_lines l USING (order_id)
LEFT JOIN customer_keys USING (customer_id)
GROUP BY ALL
