-- uses: supplier_versions
SELECT supplier_key, supplier_id, supplier_name, supplier_category_name, valid_from_date
FROM supplier_versions
WHERE folder_date IS NULL
