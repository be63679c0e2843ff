SELECT l.order_line_id, l.order_id, l.quantity, l.folder_date AS line_folder_date,
       o.order_id IS NOT NULL AS matched, o.customer_id, o.order_date,
       o.folder_date AS order_folder_date
FROM sales_order_lines l
LEFT JOIN sales_orders o ON o.order_id = l.order_id AND abs(o.folder_date - l.folder_date) <= 7
