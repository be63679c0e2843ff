SELECT count(*) FILTER (order_date = DATE '2017-02-16') AS total_order_count
FROM sales_orders
