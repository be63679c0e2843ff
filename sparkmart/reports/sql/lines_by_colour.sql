-- uses: stock_items_wide
SELECT coalesce(rtrim(color_name, ' '), 'No Colour') AS colour_name,
       sum(l.quantity)::BIGINT AS total_order_line_quantity,
       sum(l.unit_price) AS total_order_line_unit_price
FROM sales_order_lines l
JOIN stock_items_wide USING (stock_item_id)
GROUP BY ALL
