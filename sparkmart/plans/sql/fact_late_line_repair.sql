-- uses: keyed_sales
SELECT customer_key, order_date_key, stock_item_key, supplier_key, order_id, order_line_id,
       sales_order_quantity, sales_order_unit_price, order_folder AS sales_order_path_date,
       (line_folder - order_folder)::INT AS days_late
FROM keyed_sales s
WHERE NOT EXISTS (
    SELECT 1 FROM sales_orders o WHERE o.order_id = s.order_id AND o.folder_date = s.line_folder
)
