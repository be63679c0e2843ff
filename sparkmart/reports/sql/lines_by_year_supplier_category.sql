-- uses: keyed_sales
SELECT year(order_date)::INT AS order_date_year, rtrim(lookup_name, ' ') AS supplier_category_name,
       sum(quantity)::BIGINT AS total_order_line_quantity,
       sum(unit_price) AS total_order_line_unit_price
FROM keyed_sales
JOIN purchasing_suppliers USING (supplier_id)
JOIN lookup_names ON list_name = 'supplier_category' AND lookup_id = supplier_category_id
GROUP BY ALL
