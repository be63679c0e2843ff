-- uses: sales, customers_wide, stock_items_wide
SELECT s.order_line_id, s.order_id, s.order_date, d.year_number AS sales_year,
       d.quarter_number AS sales_quarter, c.customer_name,
       c.sales_territory_delivery AS sales_territory, i.stock_item_name, i.color_name,
       i.supplier_name, s.quantity, s.unit_price, s.amount AS line_amount
FROM sales s
LEFT JOIN calendar_days d ON d.date_key = s.order_date_key
LEFT JOIN customers_wide c USING (customer_id)
LEFT JOIN stock_items_wide i USING (stock_item_id)
