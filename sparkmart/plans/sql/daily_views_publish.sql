WITH delivered (view_name, folder_date) AS (
    SELECT 'sales_orders', folder_date FROM sales_orders
    UNION ALL SELECT 'sales_order_lines', folder_date FROM sales_order_lines
    UNION ALL SELECT 'supplier_changes', folder_date FROM supplier_changes
)
SELECT view_name, count(*) AS row_count, count(DISTINCT folder_date) AS folder_count,
       min(folder_date) AS first_folder_date, max(folder_date) AS last_folder_date
FROM delivered
GROUP BY view_name
