SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
FROM sales_customers
