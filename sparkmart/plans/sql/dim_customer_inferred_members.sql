SELECT rank() OVER (ORDER BY customer_id) + (SELECT count(*) FROM sales_customers) AS customer_key,
       customer_id, DATE '2013-01-01' AS valid_from_date,
       min(folder_date) AS first_folder_date, count(DISTINCT order_id) AS order_count
FROM sales_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM sales_customers)
GROUP BY customer_id
