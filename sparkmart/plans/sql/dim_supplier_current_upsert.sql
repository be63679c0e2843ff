-- uses: supplier_versions
SELECT supplier_id, supplier_name, supplier_category_name, payment_days, valid_from_date,
       count(folder_date) OVER supplier AS change_count,
       CASE WHEN NOT bool_or(folder_date IS NULL) OVER supplier THEN 'inserted'
            WHEN folder_date IS NOT NULL THEN 'updated'
            ELSE 'untouched' END AS merge_action
FROM supplier_versions
WINDOW supplier AS (PARTITION BY supplier_id)
QUALIFY row_number() OVER (
    PARTITION BY supplier_id ORDER BY valid_from DESC NULLS LAST, supplier_key DESC
) = 1
