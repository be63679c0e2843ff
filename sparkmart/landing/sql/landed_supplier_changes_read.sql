-- uses: landed_cells
SELECT max(as_bigint) FILTER (name = 'SupplierID') AS supplier_id,
       max(text) FILTER (name = 'SupplierName') AS supplier_name,
       max(as_bigint) FILTER (name = 'SupplierCategoryID') AS supplier_category_id,
       max(try_cast(as_bigint AS INT)) FILTER (name = 'PaymentDays') AS payment_days,
       max(as_timestamp) FILTER (name = 'ValidFrom') AS valid_from,
       path_date AS file_path_date
FROM landed_cells
WHERE regexp_full_match(file_path, 'changes/[^/]*/suppliers/[^/]*\.csv') AND path_date IS NOT NULL
GROUP BY file_path, line_number, path_date
HAVING count(text) FILTER (
    name IN ('SupplierID', 'SupplierCategoryID') AND as_bigint IS NULL
    OR name = 'PaymentDays' AND try_cast(as_bigint AS INT) IS NULL
    OR name = 'ValidFrom' AND as_timestamp IS NULL
) = 0
