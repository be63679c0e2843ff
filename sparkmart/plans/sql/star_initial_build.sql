-- uses: keyed_sales
SELECT 'dim_customer' AS table_name, count(*) AS row_count, min(1)::BIGINT AS min_key,
       nullif(count(*), 0) AS max_key,
       (SELECT count(*) FROM keyed_sales WHERE customer_key IS NULL) AS unmatched_rows
FROM sales_customers
UNION ALL
SELECT 'dim_stock_item', count(*), min(1), nullif(count(*), 0),
       (SELECT count(*) FROM keyed_sales WHERE stock_item_key IS NULL)
FROM stock_items
UNION ALL
SELECT 'dim_supplier', count(*), min(1), nullif(count(*), 0),
       (SELECT count(*) FROM keyed_sales WHERE supplier_key IS NULL)
FROM purchasing_suppliers
UNION ALL
SELECT 'dim_date', count(*), min(date_key), max(date_key),
       (SELECT count(*) FROM keyed_sales ANTI JOIN calendar_days ON date_key = order_date_key)
FROM calendar_days
UNION ALL
SELECT 'fact_sales', count(*), min(order_date_key), max(order_date_key),
       (SELECT count(*) FROM sales_order_lines ANTI JOIN sales_orders USING (order_id))
FROM keyed_sales
