-- uses: keyed_sales
SELECT rtrim(supplier_name, ' ') AS supplier_name, sum(quantity)::BIGINT AS sales_order_quantity,
       sum(unit_price) AS sales_order_unit_price
FROM keyed_sales
JOIN purchasing_suppliers USING (supplier_id)
GROUP BY 1
ORDER BY 2 DESC NULLS LAST
