-- uses: supplier_versions
SELECT supplier_key, supplier_id, supplier_name, supplier_category_name, valid_from_date,
       valid_to_date, active_member
FROM supplier_versions
