-- uses: supplier_versions
SELECT supplier_key, supplier_id, supplier_name, supplier_category_name, valid_from_date
FROM supplier_versions
WHERE supplier_id IN (5, 14)
ORDER BY supplier_id, supplier_key
