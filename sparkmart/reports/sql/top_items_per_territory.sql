-- uses: sales, customers_wide
WITH item_revenue AS (
    SELECT year(order_date)::INT AS sales_year,
           rtrim(sales_territory_delivery, ' ') AS sales_territory, stock_item_id, stock_item_name,
           sum(amount) AS revenue
    FROM sales
    JOIN stock_items USING (stock_item_id)
    LEFT JOIN customers_wide USING (customer_id)
    WHERE order_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT sales_year, sales_territory,
       row_number() OVER (
           PARTITION BY sales_year, sales_territory ORDER BY revenue DESC, stock_item_id
       )::INT AS item_rank,
       stock_item_id, stock_item_name, revenue
FROM item_revenue
QUALIFY item_rank <= 10
