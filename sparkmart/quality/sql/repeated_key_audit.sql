WITH deliveries (table_name, repeated_id, copies, versions, first_folder_date, last_folder_date) AS (
    SELECT 'sales_orders', order_id, count(*),
           count(DISTINCT (customer_id, order_date, order_comments)),
           min(folder_date), max(folder_date)
    FROM sales_orders
    GROUP BY order_id
    UNION ALL
    SELECT 'sales_order_lines', order_line_id, count(*),
           count(DISTINCT (order_id, stock_item_id, quantity, unit_price)),
           min(folder_date), max(folder_date)
    FROM sales_order_lines
    GROUP BY order_line_id
)
SELECT *, versions > 1 AS conflicting FROM deliveries WHERE copies > 1
