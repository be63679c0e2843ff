-- uses: stock_items_wide, item_keys
SELECT stock_item_key, stock_item_id, stock_item_name, lead_time_days, color_name,
       package_type_name_outer AS outer_package_type_name, DATE '2013-01-01' AS valid_from_date
FROM stock_items_wide
JOIN item_keys USING (stock_item_id)
