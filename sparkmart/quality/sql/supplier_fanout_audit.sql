-- uses: keyed_sales, supplier_versions
WITH covered AS (
    SELECT supplier_id,
           (SELECT count(*) FROM supplier_versions v WHERE v.supplier_id = s.supplier_id)
               AS version_count,
           (SELECT count(*) FROM supplier_versions v
            WHERE v.supplier_id = s.supplier_id
              AND s.order_date BETWEEN v.valid_from_date AND v.valid_to_date) AS covering
    FROM keyed_sales s
)
SELECT supplier_id, version_count, count(*) AS sale_count,
       sum(version_count)::BIGINT AS plain_rows, sum(covering)::BIGINT AS asof_rows,
       count(*) FILTER (covering = 0) AS uncovered_sales,
       count(*) FILTER (covering > 1) AS doubled_sales
FROM covered
WHERE version_count > 0
GROUP BY supplier_id, version_count
