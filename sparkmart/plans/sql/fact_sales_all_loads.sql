-- uses: keyed_sales
SELECT customer_key, order_date_key, stock_item_key, supplier_key, order_id, order_line_id,
       sales_order_quantity, sales_order_unit_price,
       if(line_folder >= DATE '2021-04-18', line_folder, NULL) AS sales_order_path_date
FROM keyed_sales
WHERE line_folder = order_folder OR greatest(line_folder, order_folder) < DATE '2021-04-18'
