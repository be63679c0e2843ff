-- uses: supplier_versions
SELECT v.supplier_key, v.supplier_id, v.valid_from_date, v.valid_to_date,
       if(v.valid_to_date < v.valid_from_date, 'empty', 'overlap') AS fault,
       count(other.supplier_key) AS overlapping_versions
FROM supplier_versions v
LEFT JOIN supplier_versions other
    ON other.supplier_id = v.supplier_id AND other.supplier_key != v.supplier_key
   AND greatest(v.valid_from_date, other.valid_from_date)
       <= least(v.valid_to_date, other.valid_to_date)
GROUP BY ALL
HAVING fault = 'empty' OR overlapping_versions > 0
