-- uses: sales, customers_wide
WITH placed AS (
    SELECT s.*, rtrim(continent_delivery, ' ') AS continent,
           rtrim(country_delivery, ' ') AS country_name,
           rtrim(state_province_name_delivery, ' ') AS state_province_name
    FROM sales s
    LEFT JOIN customers_wide USING (customer_id)
)
SELECT (3 - grouping(continent) - grouping(country_name) - grouping(state_province_name))::INT
           AS rollup_level,
       continent, country_name, state_province_name, sum(quantity)::BIGINT AS total_quantity,
       sum(amount) AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM placed
GROUP BY ROLLUP (continent, country_name, state_province_name)
HAVING count(*) > 0
