-- uses: dim_supplier_scd2
SELECT * FROM dim_supplier_scd2
