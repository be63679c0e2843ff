-- uses: date_valid_sales
SELECT customer_key, order_date_key, stock_item_key, supplier_key, order_id, order_line_id,
       sales_order_quantity, sales_order_unit_price
FROM date_valid_sales
WHERE line_folder = DATE '2021-06-22' AND order_folder = line_folder
