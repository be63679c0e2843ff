-- uses: data_lines, landed_cells
WITH typed AS (
    SELECT file_path, line_number,
           max(as_bigint) FILTER (name = 'OrderLineID') AS order_line_id,
           max(as_bigint) FILTER (name = 'OrderID') AS order_id,
           max(as_bigint) FILTER (name = 'StockItemID') AS stock_item_id,
           max(try_cast(as_bigint AS INT)) FILTER (name = 'Quantity') AS quantity,
           max(as_price) FILTER (name = 'UnitPrice') AS unit_price,
           list(name) FILTER (text IS NOT NULL) AS filled
    FROM landed_cells
    GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN order_line_id IS NULL AND 'OrderLineID' IN filled THEN 'OrderLineID'
                   WHEN order_id IS NULL AND 'OrderID' IN filled THEN 'OrderID'
                   WHEN stock_item_id IS NULL AND 'StockItemID' IN filled THEN 'StockItemID'
                   WHEN quantity IS NULL AND 'Quantity' IN filled THEN 'Quantity'
                   WHEN unit_price IS NULL AND 'UnitPrice' IN filled THEN 'UnitPrice'
              END AS first_bad
    FROM data_lines
    LEFT JOIN typed USING (file_path, line_number)
    WHERE regexp_full_match(file_path, 'orderlines/OrderDate=[^/]*/[^/]*\.csv')
)
SELECT *, CASE WHEN path_date IS NULL THEN 'bad_folder_date'
               WHEN NOT well_formed THEN 'malformed'
               WHEN first_bad IS NOT NULL THEN 'bad_value'
          END AS reason
FROM checked
