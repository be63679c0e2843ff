WITH lines AS (
    SELECT folder_date, quantity,
           (SELECT count(*) FROM sales_orders o
            WHERE o.order_id = l.order_id AND o.folder_date = l.folder_date) AS same_day,
           EXISTS (SELECT 1 FROM sales_orders o
                   WHERE o.order_id = l.order_id AND o.folder_date < l.folder_date) AS earlier,
           EXISTS (SELECT 1 FROM sales_orders o
                   WHERE o.order_id = l.order_id AND o.folder_date > l.folder_date) AS later
    FROM sales_order_lines l
)
SELECT folder_date, count(*) AS source_lines,
       count(*) FILTER (same_day > 0) AS loaded_lines,
       count(*) FILTER (same_day = 0 AND earlier) AS late_lines,
       count(*) FILTER (same_day = 0 AND NOT earlier AND later) AS early_lines,
       count(*) FILTER (same_day = 0 AND NOT earlier AND NOT later) AS orphan_lines,
       sum(same_day)::BIGINT AS fact_rows,
       coalesce(sum(quantity) FILTER (same_day = 0), 0)::BIGINT AS dropped_quantity
FROM lines
GROUP BY folder_date
