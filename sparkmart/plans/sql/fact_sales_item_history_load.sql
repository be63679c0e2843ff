-- uses: keyed_sales, item_versions, supplier_versions
SELECT customer_key, order_date_key, s.stock_item_key,
       (SELECT max(supplier_key) FROM supplier_versions v
        WHERE v.supplier_id = i.supplier_id
          AND s.order_date BETWEEN v.valid_from_date AND v.valid_to_date) AS supplier_key,
       order_id, order_line_id, sales_order_quantity, sales_order_unit_price
FROM (
    SELECT * REPLACE (
        (SELECT max(stock_item_key) FROM item_versions v
         WHERE v.stock_item_id = k.stock_item_id
           AND k.order_date BETWEEN v.valid_from_date AND v.valid_to_date) AS stock_item_key
    )
    FROM keyed_sales k
) s
LEFT JOIN item_versions i ON i.stock_item_key = s.stock_item_key
