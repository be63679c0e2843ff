SELECT i.stock_item_id, i.stock_item_name, i.lead_time_days, i.tax_rate, i.unit_price,
       i.search_details,
       (SELECT lookup_name FROM lookup_names
        WHERE list_name = 'package_type' AND lookup_id = i.unit_package_id)
           AS package_type_name_unit,
       (SELECT lookup_name FROM lookup_names
        WHERE list_name = 'package_type' AND lookup_id = i.outer_package_id)
           AS package_type_name_outer,
       (SELECT lookup_name FROM lookup_names WHERE list_name = 'color' AND lookup_id = i.color_id)
           AS color_name,
       s.supplier_name, s.payment_days,
       (SELECT lookup_name FROM lookup_names
        WHERE list_name = 'supplier_category' AND lookup_id = s.supplier_category_id)
           AS supplier_category_name
FROM stock_items i
LEFT JOIN purchasing_suppliers s USING (supplier_id)
