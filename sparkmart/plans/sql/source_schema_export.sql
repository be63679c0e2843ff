-- For each table: its rows, and the number of values in each of its columns.
WITH counts (table_name, row_count, filled) AS (
    SELECT 'sales_orders', count(*), [unpack(count(COLUMNS(*)))] FROM sales_orders
    UNION ALL
    SELECT 'sales_order_lines', count(*), [unpack(count(COLUMNS(*)))] FROM sales_order_lines
    UNION ALL
    SELECT 'sales_customers', count(*), [unpack(count(COLUMNS(*)))] FROM sales_customers
    UNION ALL
    SELECT 'stock_items', count(*), [unpack(count(COLUMNS(*)))] FROM stock_items
    UNION ALL
    SELECT 'purchasing_suppliers', count(*), [unpack(count(COLUMNS(*)))] FROM purchasing_suppliers
    UNION ALL
    SELECT 'supplier_changes', count(*), [unpack(count(COLUMNS(*)))] FROM supplier_changes
    UNION ALL
    SELECT 'lookup_names', count(*), [unpack(count(COLUMNS(*)))] FROM lookup_names
    UNION ALL
    SELECT 'cities', count(*), [unpack(count(COLUMNS(*)))] FROM cities
    UNION ALL
    SELECT 'state_provinces', count(*), [unpack(count(COLUMNS(*)))] FROM state_provinces
    UNION ALL
    SELECT 'countries', count(*), [unpack(count(COLUMNS(*)))] FROM countries
    UNION ALL
    SELECT 'calendar_days', count(*), [unpack(count(COLUMNS(*)))] FROM calendar_days
)
SELECT table_name, 'sourcedata/sales/' || table_name AS folder, len(filled)::INT AS column_count,
       row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM counts
