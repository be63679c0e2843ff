-- uses: sales, customers_wide
WITH monthly AS (
    SELECT rtrim(sales_territory_delivery, ' ') AS sales_territory,
           date_trunc('month', order_date)::DATE AS sales_month, coalesce(sum(amount), 0) AS revenue
    FROM sales
    LEFT JOIN customers_wide USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       sum(m.revenue) OVER (
           PARTITION BY m.sales_territory, year(m.sales_month) ORDER BY m.sales_month
       ) AS year_to_date,
       p.revenue AS prior_year_revenue,
       if(p.revenue > 0, m.revenue::DOUBLE / p.revenue::DOUBLE - 1, NULL) AS growth
FROM monthly m
LEFT JOIN monthly p
    ON p.sales_territory IS NOT DISTINCT FROM m.sales_territory
   AND p.sales_month = m.sales_month - INTERVAL 1 YEAR
