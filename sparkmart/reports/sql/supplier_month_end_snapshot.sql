-- uses: supplier_versions
WITH month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2020-12-01', DATE '2021-12-01', INTERVAL 1 MONTH) AS months (month)
), states AS (
    SELECT DISTINCT ON (month_end, supplier_id) month_end, supplier_id, supplier_category_id
    FROM month_ends
    JOIN supplier_versions ON valid_from_date <= month_end
    ORDER BY month_end, supplier_id, valid_from_date DESC, supplier_key DESC
)
SELECT s.month_end, s.supplier_category_id, count(*) AS supplier_count,
       count(*) - count(stayed.supplier_id) AS joined_count
FROM states s
LEFT JOIN states stayed
    ON stayed.supplier_id = s.supplier_id
   AND stayed.month_end = date_trunc('month', s.month_end)::DATE - 1
   AND stayed.supplier_category_id IS NOT DISTINCT FROM s.supplier_category_id
WHERE year(s.month_end) = 2021
GROUP BY ALL
