-- uses: sales
SELECT year_number AS sales_year, month_number AS sales_month,
       sum(quantity)::BIGINT AS sales_order_quantity, sum(unit_price) AS sales_order_unit_price,
       count(DISTINCT order_id) AS sales_order_total
FROM sales
JOIN calendar_days ON date_key = order_date_key
GROUP BY ALL
ORDER BY sales_year NULLS FIRST, sales_month NULLS FIRST
