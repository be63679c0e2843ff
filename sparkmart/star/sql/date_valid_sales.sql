-- uses: keyed_sales, supplier_versions
SELECT s.* REPLACE (v.supplier_key AS supplier_key)
FROM keyed_sales s
LEFT JOIN supplier_versions v
    ON v.supplier_id = s.supplier_id AND s.order_date BETWEEN v.valid_from_date AND v.valid_to_date
