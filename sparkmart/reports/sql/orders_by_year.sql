SELECT year(order_date)::INT AS order_date_year, count(order_date) AS total_order_count
FROM sales_orders
GROUP BY ALL
