-- Every supplier version with its key and its period in key order.
WITH states AS (
    SELECT *, DATE '2013-01-01' AS valid_from_date FROM purchasing_suppliers
    UNION ALL BY NAME
    SELECT *, valid_from::DATE AS valid_from_date FROM supplier_changes
), keyed AS (
    SELECT s.*, c.lookup_name AS supplier_category_name,
           row_number() OVER (
               ORDER BY folder_date NULLS FIRST, supplier_id, valid_from,
                        supplier_name NULLS FIRST, supplier_category_id NULLS FIRST,
                        payment_days NULLS FIRST
           ) AS supplier_key
    FROM states s
    LEFT JOIN lookup_names c
        ON c.list_name = 'supplier_category' AND c.lookup_id = s.supplier_category_id
)
SELECT *,
       coalesce(lead(valid_from_date) OVER by_key - 1, DATE '2099-01-01') AS valid_to_date,
       if(lead(supplier_key) OVER by_key IS NULL, 'Y', 'N') AS active_member
FROM keyed
WINDOW by_key AS (PARTITION BY supplier_id ORDER BY supplier_key)
