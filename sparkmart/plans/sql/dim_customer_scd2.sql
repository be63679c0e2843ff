-- uses: landed_cells
WITH changes AS (
    SELECT path_date,
           max(as_bigint) FILTER (name = 'CustomerID') AS customer_id,
           max(text) FILTER (name = 'CustomerName') AS customer_name,
           max(as_bigint) FILTER (name = 'CustomerCategoryID') AS customer_category_id,
           max(as_timestamp) FILTER (name = 'ValidFrom') AS valid_from
    FROM landed_cells
    WHERE regexp_full_match(file_path, 'changes/[^/]*/customers/[^/]*\.csv')
      AND path_date IS NOT NULL
    GROUP BY file_path, line_number, path_date
    HAVING customer_id IS NOT NULL AND valid_from IS NOT NULL
       AND count(text) FILTER (name = 'CustomerCategoryID' AND as_bigint IS NULL) = 0
), versions AS (
    SELECT *, coalesce(valid_from::DATE, DATE '2013-01-01') AS valid_from_date,
           row_number() OVER (
               ORDER BY path_date NULLS FIRST, customer_id, valid_from, customer_name NULLS FIRST,
                        customer_category_id NULLS FIRST
           ) AS customer_key
    FROM (SELECT * FROM sales_customers UNION ALL BY NAME SELECT * FROM changes)
)
SELECT customer_key, customer_id, customer_name, lookup_name AS customer_category_name,
       valid_from_date,
       coalesce(lead(valid_from_date) OVER by_key - 1, DATE '2099-01-01') AS valid_to_date,
       if(lead(customer_key) OVER by_key IS NULL, 'Y', 'N') AS active_member
FROM versions
LEFT JOIN lookup_names ON list_name = 'customer_category' AND lookup_id = customer_category_id
WINDOW by_key AS (PARTITION BY customer_id ORDER BY customer_key)
