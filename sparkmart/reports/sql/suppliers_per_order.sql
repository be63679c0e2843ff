WITH spread AS (
    SELECT year(min(order_date))::INT AS sales_year,
           count(DISTINCT supplier_id)::INT AS supplier_count
    FROM sales_orders
    LEFT JOIN sales_order_lines USING (order_id)
    LEFT JOIN stock_items USING (stock_item_id)
    GROUP BY order_id
)
SELECT sales_year, supplier_count, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY sales_year) AS order_share
FROM spread
GROUP BY sales_year, supplier_count
