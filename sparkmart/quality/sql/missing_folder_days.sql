WITH delivered (table_name, day) AS (
    SELECT 'sales_orders', folder_date FROM sales_orders
    UNION SELECT 'sales_order_lines', folder_date FROM sales_order_lines
), period AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM delivered
), missing AS (
    SELECT unnest(['sales_orders', 'sales_order_lines']) AS table_name, day FROM period
    EXCEPT SELECT * FROM delivered
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY table_name ORDER BY day))::INT AS run
    FROM missing
)
SELECT table_name, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM runs
GROUP BY table_name, run
