-- uses: sales, customers_wide, stock_items_wide
SELECT rtrim(customer_category_name, ' ') AS customer_category_name,
       rtrim(package_type_name_unit, ' ') AS package_type_name_unit,
       sum(s.quantity)::BIGINT AS total_order_line_quantity,
       sum(s.unit_price) AS total_order_line_unit_price
FROM sales s
JOIN customers_wide USING (customer_id)
JOIN stock_items_wide USING (stock_item_id)
GROUP BY 1, 2
