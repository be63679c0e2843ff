-- uses: dim_supplier_scd2
SELECT * FROM dim_supplier_scd2
WHERE supplier_id IN (1, 5, 14)
ORDER BY supplier_id, supplier_key
