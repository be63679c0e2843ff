SELECT DISTINCT ON (order_line_id) * FROM sales_order_lines
ORDER BY order_line_id, last_edited_when DESC NULLS LAST, folder_date DESC,
         order_id DESC NULLS LAST, stock_item_id DESC NULLS LAST, quantity DESC NULLS LAST,
         unit_price DESC NULLS LAST
