-- uses: keyed_sales, supplier_versions
WITH restated AS (
    SELECT order_id, order_line_id, order_date_key, s.supplier_key AS old_supplier_key,
           (SELECT arg_max(v.supplier_key, (v.valid_from_date, v.supplier_key))
            FROM supplier_versions v
            WHERE v.supplier_id = s.supplier_id AND v.valid_from_date <= s.order_date)
               AS new_supplier_key
    FROM keyed_sales s
)
SELECT * FROM restated WHERE old_supplier_key IS DISTINCT FROM new_supplier_key
