-- uses: sales
WITH items AS (
    SELECT stock_item_id, coalesce(sum(amount), 0) AS revenue, greatest(revenue, 0) AS gain
    FROM stock_items
    LEFT JOIN sales USING (stock_item_id)
    GROUP BY stock_item_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(gain) OVER best_first AS so_far,
           sum(gain) OVER () AS total
    FROM items
    WINDOW best_first AS (ORDER BY revenue DESC, stock_item_id)
)
SELECT stock_item_id, revenue, revenue_rank,
       so_far::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN (so_far - gain) * 100 < total * 80 THEN 'A'
            WHEN (so_far - gain) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
