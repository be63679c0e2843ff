-- uses: latest_lines, latest_orders, customer_keys, item_keys
SELECT customer_key, strftime(order_date, '%Y%m%d')::INT AS order_date_key, stock_item_key,
       supplier_key, order_id, order_line_id, quantity AS sales_order_quantity,
       unit_price AS sales_order_unit_price
FROM latest_lines
JOIN latest_orders USING (order_id)
LEFT JOIN customer_keys USING (customer_id)
LEFT JOIN item_keys USING (stock_item_id)
