-- uses: sales
SELECT date_trunc('month', order_date)::DATE AS sales_month, stock_item_id, count(*) AS sale_count,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS revenue,
       max(greatest(line_folder, order_folder)) AS last_folder_date
FROM sales
GROUP BY ALL
