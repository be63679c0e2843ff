-- uses: split_lines, judged_order_lines
SELECT f.path_date AS file_path_date, count(DISTINCT file_path) AS file_count,
       count(l.path_date) FILTER (reason IS NULL) AS accepted_lines,
       count(reason) AS rejected_lines,
       coalesce(sum(quantity) FILTER (reason IS NULL), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 2)) FILTER (reason IS NULL), 0) AS revenue
FROM split_lines f
LEFT JOIN judged_order_lines l USING (file_path, line_number)
WHERE regexp_full_match(file_path, 'orderlines/OrderDate=[^/]*/[^/]*\.csv')
  AND f.path_date IS NOT NULL
GROUP BY ALL
