-- uses: supplier_versions
SELECT rank() OVER (ORDER BY supplier_key) + (SELECT count(*) FROM purchasing_suppliers)
           AS supplier_key,
       supplier_id, supplier_name, supplier_category_name, valid_from_date
FROM supplier_versions
WHERE folder_date = DATE '2021-06-22'
