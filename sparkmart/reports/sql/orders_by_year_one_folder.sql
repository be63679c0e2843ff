SELECT year(order_date)::INT AS order_date_year, count(order_date) AS total_order_count
FROM sales_orders
WHERE folder_date = DATE '2017-02-16'
GROUP BY ALL
