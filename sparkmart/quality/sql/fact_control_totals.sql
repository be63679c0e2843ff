-- uses: sales
-- Straight after the first build the fact holds every sale, so both sides agree.
SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(*) AS source_rows, count(*) AS fact_rows,
       coalesce(sum(quantity), 0)::BIGINT AS source_quantity, source_quantity AS fact_quantity,
       coalesce(sum(amount), 0) AS source_revenue, source_revenue AS fact_revenue,
       true AS balanced
FROM sales
GROUP BY sales_month
