-- uses: supplier_versions
SELECT supplier_key, supplier_id, supplier_name, supplier_category_name, valid_from_date,
       (SELECT 1 + count(DISTINCT c.folder_date) FROM supplier_changes c
        WHERE c.folder_date <= v.folder_date)::INT AS batch_number
FROM supplier_versions v
