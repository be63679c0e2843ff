-- uses: landed_cells
SELECT max(as_bigint) FILTER (name = 'OrderID') AS order_id,
       max(as_bigint) FILTER (name = 'CustomerID') AS customer_id,
       max(as_date) FILTER (name = 'OrderDate') AS order_date,
       max(text) FILTER (name = 'Comments') AS comments,
       path_date AS file_path_date
FROM landed_cells
WHERE regexp_full_match(file_path, 'orders/OrderDatePartition=[^/]*/[^/]*\.csv')
  AND path_date IS NOT NULL
GROUP BY file_path, line_number, path_date
HAVING count(text) FILTER (
    name IN ('OrderID', 'CustomerID') AND as_bigint IS NULL
    OR name = 'OrderDate' AND as_date IS NULL
) = 0
