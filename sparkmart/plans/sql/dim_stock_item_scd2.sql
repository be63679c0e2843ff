-- uses: item_versions
SELECT stock_item_key, stock_item_id, stock_item_name, supplier_id, lead_time_days, unit_price,
       c.lookup_name AS color_name, p.lookup_name AS outer_package_type_name, valid_from_date,
       valid_to_date, active_member
FROM item_versions
LEFT JOIN lookup_names c ON c.list_name = 'color' AND c.lookup_id = color_id
LEFT JOIN lookup_names p ON p.list_name = 'package_type' AND p.lookup_id = outer_package_id
