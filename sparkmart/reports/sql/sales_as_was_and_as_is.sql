-- uses: keyed_sales, supplier_versions
WITH on_both_bases AS (
    SELECT *, unnest(['as_was', 'as_is']) AS basis FROM keyed_sales
), categorised AS (
    SELECT basis, year(order_date)::INT AS sales_year, amount,
           (SELECT v.supplier_category_id FROM supplier_versions v
            WHERE v.supplier_id = s.supplier_id
              AND (s.basis = 'as_is' OR v.valid_from_date <= s.order_date)
            ORDER BY v.valid_from_date DESC, v.supplier_key DESC
            LIMIT 1) AS supplier_category_id
    FROM on_both_bases s
)
SELECT basis, sales_year, supplier_category_id, count(*) AS sale_count, sum(amount) AS revenue
FROM categorised
GROUP BY ALL
