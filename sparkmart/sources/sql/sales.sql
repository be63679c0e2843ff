-- Every pair of a delivered line and a delivered order with equal order_id.
SELECT l.order_line_id, l.order_id, l.stock_item_id, l.quantity, l.unit_price,
       l.quantity * l.unit_price::DECIMAL(38, 2) AS amount,
       o.customer_id, o.order_date, strftime(o.order_date, '%Y%m%d')::INT AS order_date_key,
       l.folder_date AS line_folder, o.folder_date AS order_folder
FROM sales_order_lines l
JOIN sales_orders o ON o.order_id = l.order_id
