WITH lines AS (
    SELECT DISTINCT *, last_edited_when::DATE AS edit_date,
           coalesce(folder_date - edit_date > 7, false) AS late
    FROM sales_order_lines
)
SELECT edit_date, count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(quantity) FILTER (NOT late), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 2)) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_lines
FROM lines
GROUP BY edit_date
