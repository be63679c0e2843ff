-- uses: sales
WITH monthly AS (
    SELECT stock_item_id, unit_price, date_trunc('month', order_date)::DATE AS valid_from_date
    FROM sales
    WHERE unit_price > 0 AND stock_item_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY stock_item_id, unit_price, valid_from_date
    QUALIFY row_number() OVER (
        PARTITION BY stock_item_id, valid_from_date ORDER BY count(*) DESC, unit_price DESC
    ) = 1
), new_prices AS (
    SELECT * FROM monthly
    QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY stock_item_id ORDER BY valid_from_date)
)
SELECT *, coalesce(lead(valid_from_date) OVER by_date - 1, DATE '2099-01-01') AS valid_to_date,
       if(lead(valid_from_date) OVER by_date IS NULL, 'Y', 'N') AS active_member
FROM new_prices
WINDOW by_date AS (PARTITION BY stock_item_id ORDER BY valid_from_date)
