-- uses: sales, customer_keys, item_keys
SELECT s.*, c.customer_key, i.stock_item_key, i.supplier_id, i.supplier_key,
       s.quantity AS sales_order_quantity, s.unit_price AS sales_order_unit_price
FROM sales s
LEFT JOIN customer_keys c ON c.customer_id = s.customer_id
LEFT JOIN item_keys i ON i.stock_item_id = s.stock_item_id
