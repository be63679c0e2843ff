-- uses: sales, customers_wide
SELECT week_day, rtrim(customer_category_name, ' ') AS customer_category_name,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT order_date) AS trading_days
FROM sales
JOIN calendar_days ON date_key = order_date_key
JOIN customers_wide USING (customer_id)
WHERE year_number = 2021 AND quarter_number = 2
GROUP BY 1, 2
