WITH uses (table_name, column_name, target, id) AS (
    SELECT 'sales_order_lines', unnest(['order_id', 'stock_item_id']),
           unnest(['sales_orders', 'stock_items']), unnest([order_id, stock_item_id])
    FROM sales_order_lines
    UNION ALL
    SELECT 'sales_orders', 'customer_id', 'sales_customers', customer_id FROM sales_orders
    UNION ALL
    SELECT 'stock_items', unnest(['supplier_id', 'color_id', 'outer_package_id']),
           unnest(['purchasing_suppliers', 'color', 'package_type']),
           unnest([supplier_id, color_id, outer_package_id])
    FROM stock_items
    UNION ALL
    SELECT 'sales_customers',
           unnest(['delivery_city_id', 'customer_category_id', 'buying_group_id',
                   'delivery_method_id']),
           unnest(['cities', 'customer_category', 'buying_group', 'delivery_method']),
           unnest([delivery_city_id, customer_category_id, buying_group_id, delivery_method_id])
    FROM sales_customers
    UNION ALL
    SELECT 'cities', 'state_province_id', 'state_provinces', state_province_id FROM cities
    UNION ALL
    SELECT 'state_provinces', 'country_id', 'countries', country_id FROM state_provinces
    UNION ALL
    SELECT 'purchasing_suppliers', 'supplier_category_id', 'supplier_category', supplier_category_id
    FROM purchasing_suppliers
    UNION ALL
    SELECT 'supplier_changes', 'supplier_category_id', 'supplier_category', supplier_category_id
    FROM supplier_changes
), targets (target, known_id) AS (
    SELECT 'sales_orders', order_id FROM sales_orders
    UNION SELECT 'stock_items', stock_item_id FROM stock_items
    UNION SELECT 'sales_customers', customer_id FROM sales_customers
    UNION SELECT 'purchasing_suppliers', supplier_id FROM purchasing_suppliers
    UNION SELECT 'cities', city_id FROM cities
    UNION SELECT 'state_provinces', state_province_id FROM state_provinces
    UNION SELECT 'countries', country_id FROM countries
    UNION SELECT list_name, lookup_id FROM lookup_names
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (known_id IS NULL) AS dangling_rows,
       count(DISTINCT id) FILTER (known_id IS NULL) AS dangling_keys
FROM uses u
LEFT JOIN targets t ON t.target = u.target AND t.known_id = u.id
GROUP BY ALL
