WITH numbers AS (
    SELECT 'sales_customers' AS table_name, column_name, number FROM sales_customers
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('_id$|_days$')))
    UNION ALL
    SELECT 'stock_items', column_name, number FROM stock_items
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('_id$|_days$')))
    UNION ALL
    SELECT 'purchasing_suppliers', column_name, number FROM purchasing_suppliers
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('_id$|_days$')))
    UNION ALL
    SELECT 'sales_orders', column_name, number FROM sales_orders
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('_id$')))
    UNION ALL
    SELECT 'sales_order_lines', column_name, number FROM sales_order_lines
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('_id$|quantity')))
), texts (table_name, column_name, text) AS (
    SELECT 'sales_customers', 'customer_name', customer_name FROM sales_customers
    UNION ALL SELECT 'stock_items', 'stock_item_name', stock_item_name FROM stock_items
    UNION ALL SELECT 'stock_items', 'search_details', search_details FROM stock_items
    UNION ALL
    SELECT 'purchasing_suppliers', 'supplier_name', supplier_name FROM purchasing_suppliers
    UNION ALL SELECT 'sales_orders', 'order_comments', order_comments FROM sales_orders
)
SELECT table_name, column_name, count(*) - count(number) - count(text) AS null_count,
       min(number) AS min_value, max(number) AS max_value,
       max(length(text))::INT AS max_chars, max(strlen(text))::INT AS max_bytes,
       CASE WHEN min_value >= 0 AND max_value <= 255 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            WHEN min_value IS NOT NULL THEN 'bigint'
            WHEN max_bytes IS NOT NULL THEN 'varchar(' || greatest(max_bytes, 1) || ')'
       END AS narrowest_type
FROM (SELECT * FROM numbers UNION ALL BY NAME SELECT * FROM texts)
GROUP BY table_name, column_name
