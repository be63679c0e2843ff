-- uses: landed_orders_read, judged_order_lines, customer_keys, item_keys
SELECT c.customer_key, strftime(o.order_date, '%Y%m%d')::INT AS order_date_key, i.stock_item_key,
       i.supplier_key, l.order_id, l.order_line_id, l.quantity AS sales_order_quantity,
       l.unit_price AS sales_order_unit_price, l.path_date AS sales_order_path_date
FROM judged_order_lines l
JOIN landed_orders_read o ON o.order_id = l.order_id AND o.file_path_date = l.path_date
LEFT JOIN customer_keys c ON c.customer_id = o.customer_id
LEFT JOIN item_keys i ON i.stock_item_id = l.stock_item_id
WHERE l.reason IS NULL
