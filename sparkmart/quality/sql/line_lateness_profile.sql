WITH first_deliveries AS (
    SELECT order_id, min(folder_date) AS first_folder_date FROM sales_orders GROUP BY order_id
)
SELECT (folder_date - first_folder_date)::INT AS days_late, count(*) AS line_count,
       sum(line_count) OVER (ORDER BY days_late) / sum(line_count) OVER () AS share_by_then
FROM sales_order_lines
JOIN first_deliveries USING (order_id)
GROUP BY days_late
