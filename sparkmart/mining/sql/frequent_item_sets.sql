WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, stock_item_id FROM sales_order_lines
    WHERE order_id IS NOT NULL AND stock_item_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS baskets FROM contents
), common AS (
    SELECT * FROM contents
    QUALIFY count(*) OVER (PARTITION BY stock_item_id)
        >= greatest(10, 0.001 * (SELECT baskets FROM total))
), subsets (order_id, items) AS (
    SELECT order_id, [stock_item_id] FROM common
    UNION ALL
    SELECT order_id, items || [stock_item_id] AS larger
    FROM subsets
    JOIN common USING (order_id)
    WHERE stock_item_id > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY larger)
        >= greatest(10, 0.001 * (SELECT baskets FROM total))
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::INT AS set_size,
       count(*) AS basket_count, count(*) / (SELECT baskets FROM total) AS support
FROM subsets
WHERE len(items) >= 2
GROUP BY items
