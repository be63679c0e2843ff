SELECT * REPLACE (nullif(customer_name, '') AS customer_name)
FROM sales_customers
