WITH RECURSIVE rooted (customer_id, root_customer_id, depth) AS (
    SELECT customer_id, customer_id, 0
    FROM sales_customers
    WHERE bill_to_customer_id IS NULL OR bill_to_customer_id = customer_id
       OR bill_to_customer_id NOT IN (SELECT customer_id FROM sales_customers)
    UNION ALL
    SELECT c.customer_id, payer.root_customer_id, payer.depth + 1
    FROM rooted payer
    JOIN sales_customers c
        ON c.bill_to_customer_id = payer.customer_id AND c.customer_id != payer.customer_id
), billing_groups AS (
    SELECT root_customer_id, count(DISTINCT customer_id) AS group_size,
           count(DISTINCT order_id) AS group_orders
    FROM rooted
    LEFT JOIN sales_orders USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, root_customer_id, depth, depth IS NULL AS in_loop, group_size, group_orders
FROM sales_customers
LEFT JOIN rooted USING (customer_id)
LEFT JOIN billing_groups USING (root_customer_id)
