-- uses: keyed_sales
SELECT customer_key, order_date_key, stock_item_key, supplier_key, order_id, order_line_id,
       sales_order_quantity, sales_order_unit_price
FROM keyed_sales
