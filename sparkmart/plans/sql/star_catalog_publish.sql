-- uses: sales
SELECT view_name, count(*) AS row_count, count(DISTINCT id) AS id_count, max(day) AS latest_date,
       if(view_name = 'dim_supplier_scd2', 0, NULL)::BIGINT AS inactive_rows
FROM (
    SELECT 'dim_customer' AS view_name, customer_id AS id, DATE '2013-01-01' AS day
    FROM sales_customers
    UNION ALL SELECT 'dim_stock_item', stock_item_id, DATE '2013-01-01' FROM stock_items
    UNION ALL SELECT 'dim_supplier', supplier_id, DATE '2013-01-01' FROM purchasing_suppliers
    UNION ALL SELECT 'dim_supplier_scd2', supplier_id, DATE '2013-01-01' FROM purchasing_suppliers
    UNION ALL SELECT 'dim_date', date_key, calendar_date::DATE FROM calendar_days
    UNION ALL SELECT 'fact_sales', order_line_id, NULL FROM sales
)
GROUP BY view_name
