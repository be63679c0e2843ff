WITH master_data (view_name, id, name) AS (
    SELECT 'sales_customers', customer_id, customer_name FROM sales_customers
    UNION ALL SELECT 'stock_items', stock_item_id, stock_item_name FROM stock_items
    UNION ALL SELECT 'purchasing_suppliers', supplier_id, supplier_name FROM purchasing_suppliers
    UNION ALL SELECT 'cities', city_id, city_name FROM cities
    UNION ALL SELECT 'state_provinces', state_province_id, state_province_name FROM state_provinces
    UNION ALL SELECT 'countries', country_id, country_name FROM countries
    UNION ALL SELECT list_name, lookup_id, lookup_name FROM lookup_names
)
SELECT view_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       count(id) FILTER (name IS NULL OR name = '') AS missing_names
FROM unnest([
    'sales_customers', 'stock_items', 'purchasing_suppliers', 'cities', 'state_provinces',
    'countries', 'color', 'package_type', 'customer_category', 'supplier_category',
    'buying_group', 'delivery_method', 'person'
]) AS views (view_name)
LEFT JOIN master_data USING (view_name)
GROUP BY view_name
