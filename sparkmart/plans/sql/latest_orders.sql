SELECT DISTINCT ON (order_id) * FROM sales_orders
ORDER BY order_id, last_edited_when DESC NULLS LAST, folder_date DESC,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST
