WITH checks (table_name, column_name, declared_type, checked_rows, fitting_rows) AS (
    SELECT 'state_provinces', 'state_province_id', 'tinyint', count(state_province_id),
           count(try_cast(state_province_id AS UTINYINT)) FROM state_provinces
    UNION ALL
    SELECT 'state_provinces', 'country_id', 'tinyint', count(country_id),
           count(try_cast(country_id AS UTINYINT)) FROM state_provinces
    UNION ALL
    SELECT 'countries', 'country_id', 'tinyint', count(country_id),
           count(try_cast(country_id AS UTINYINT)) FROM countries
    UNION ALL
    SELECT 'purchasing_suppliers', 'supplier_id', 'tinyint', count(supplier_id),
           count(try_cast(supplier_id AS UTINYINT)) FROM purchasing_suppliers
    UNION ALL
    SELECT 'supplier_changes', 'supplier_id', 'tinyint', count(supplier_id),
           count(try_cast(supplier_id AS UTINYINT)) FROM supplier_changes
    UNION ALL
    SELECT 'stock_items', 'stock_item_id', 'smallint', count(stock_item_id),
           count(try_cast(stock_item_id AS SMALLINT)) FROM stock_items
    UNION ALL
    SELECT 'sales_customers', 'customer_id', 'int', count(customer_id),
           count(try_cast(customer_id AS INT)) FROM sales_customers
    UNION ALL
    SELECT 'sales_orders', 'order_id', 'int', count(order_id),
           count(try_cast(order_id AS INT)) FROM sales_orders
    UNION ALL
    SELECT 'sales_order_lines', 'order_line_id', 'int', count(order_line_id),
           count(try_cast(order_line_id AS INT)) FROM sales_order_lines
    UNION ALL
    SELECT 'state_provinces', 'state_province_code', 'char(2)', count(state_province_code),
           count(*) FILTER (strlen(state_province_code) <= 2) FROM state_provinces
    UNION ALL
    SELECT 'state_provinces', 'state_province_name', 'varchar(30)', count(state_province_name),
           count(*) FILTER (strlen(state_province_name) <= 30) FROM state_provinces
    UNION ALL
    SELECT 'state_provinces', 'sales_territory', 'varchar(14)', count(sales_territory),
           count(*) FILTER (strlen(sales_territory) <= 14) FROM state_provinces
    UNION ALL
    SELECT 'countries', 'country_name', 'varchar(50)', count(country_name),
           count(*) FILTER (strlen(country_name) <= 50) FROM countries
)
SELECT table_name, column_name, declared_type, checked_rows,
       checked_rows - fitting_rows AS violating_rows, checked_rows = fitting_rows AS passes
FROM checks
