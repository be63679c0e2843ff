WITH join_keys (table_name, column_name, key_value) AS (
    SELECT 'sales_order_lines', 'stock_item_id', stock_item_id FROM sales_order_lines
    UNION ALL SELECT 'sales_order_lines', 'order_id', order_id FROM sales_order_lines
    UNION ALL SELECT 'sales_orders', 'customer_id', customer_id FROM sales_orders
)
SELECT table_name, column_name, key_value, count(*) AS approx_rows,
       (sum(approx_rows) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_rows
FROM join_keys
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY approx_rows * 100 >= total_rows
