-- uses: sales, customers_wide
SELECT rtrim(sales_territory_delivery, ' ') AS delivery_sales_territory,
       sum(quantity)::BIGINT AS sales_order_quantity, sum(unit_price) AS sales_order_unit_price,
       count(DISTINCT order_id) AS sales_order_total
FROM sales
JOIN customers_wide USING (customer_id)
GROUP BY ALL
ORDER BY sales_order_quantity DESC NULLS LAST
