SELECT 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count,
       count(DISTINCT order_id) AS distinct_count, min(order_id)::VARCHAR AS min_value,
       max(order_id)::VARCHAR AS max_value
FROM sales_orders
UNION ALL
SELECT 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id),
       min(customer_id)::VARCHAR, max(customer_id)::VARCHAR
FROM sales_orders
UNION ALL
SELECT 'order_date', count(*), count(*) - count(order_date), count(DISTINCT order_date),
       min(order_date)::VARCHAR, max(order_date)::VARCHAR
FROM sales_orders
UNION ALL
SELECT 'order_comments', count(*), count(*) - count(order_comments),
       count(DISTINCT order_comments), min(order_comments), max(order_comments)
FROM sales_orders
UNION ALL
SELECT 'last_edited_when', count(*), count(*) - count(last_edited_when),
       count(DISTINCT last_edited_when), strftime(min(last_edited_when), '%Y-%m-%d %H:%M:%S.%f'),
       strftime(max(last_edited_when), '%Y-%m-%d %H:%M:%S.%f')
FROM sales_orders
UNION ALL
SELECT 'folder_date', count(*), count(*) - count(folder_date), count(DISTINCT folder_date),
       min(folder_date)::VARCHAR, max(folder_date)::VARCHAR
FROM sales_orders
