-- uses: dim_customer_load, readable_state_provinces, readable_countries
SELECT d.* REPLACE (
    sp.state_province_name AS delivery_state_province_name,
    sp.sales_territory AS delivery_sales_territory, co.country AS delivery_country,
    co.continent AS delivery_continent, co.region_name AS delivery_region,
    co.subregion_name AS delivery_subregion
)
FROM dim_customer_load d
JOIN sales_customers c ON c.customer_id = d.customer_id
LEFT JOIN cities ci ON ci.city_id = c.delivery_city_id
LEFT JOIN (
    SELECT DISTINCT ON (state_province_id) * FROM readable_state_provinces
    ORDER BY file_path DESC, line_number DESC
) sp ON sp.state_province_id = ci.state_province_id
LEFT JOIN (
    SELECT DISTINCT ON (country_id) * FROM readable_countries
    ORDER BY file_path DESC, line_number DESC
) co ON co.country_id = sp.country_id
