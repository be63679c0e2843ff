-- Each stock item's key, its supplier, and the key of that supplier's first version.
SELECT i.stock_item_id, row_number() OVER (ORDER BY i.stock_item_id) AS stock_item_key,
       i.supplier_id, s.supplier_key
FROM stock_items i
LEFT JOIN (
    SELECT supplier_id, row_number() OVER (ORDER BY supplier_id) AS supplier_key
    FROM purchasing_suppliers
) s ON s.supplier_id = i.supplier_id
