-- Every stock item version with its key and its period in key order.
WITH keyed AS (
    SELECT *, row_number() OVER (
        ORDER BY folder_date NULLS FIRST, stock_item_id, valid_from, stock_item_name NULLS FIRST,
                 supplier_id NULLS FIRST, color_id NULLS FIRST, outer_package_id NULLS FIRST,
                 lead_time_days NULLS FIRST, unit_price NULLS FIRST
    ) AS stock_item_key
    FROM (
        SELECT *, DATE '2013-01-01' AS valid_from_date FROM stock_items
        UNION ALL BY NAME
        SELECT *, valid_from::DATE AS valid_from_date FROM stock_item_changes
    )
)
SELECT *,
       coalesce(lead(valid_from_date) OVER by_key - 1, DATE '2099-01-01') AS valid_to_date,
       if(lead(stock_item_key) OVER by_key IS NULL, 'Y', 'N') AS active_member
FROM keyed
WINDOW by_key AS (PARTITION BY stock_item_id ORDER BY stock_item_key)
