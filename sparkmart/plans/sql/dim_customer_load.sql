-- uses: customers_wide, customer_keys
SELECT customer_key, customer_id, customer_name, customer_category_name, buying_group_name,
       delivery_method_name, city_name_delivery AS delivery_city_name,
       state_province_name_delivery AS delivery_state_province_name,
       sales_territory_delivery AS delivery_sales_territory, country_delivery AS delivery_country,
       continent_delivery AS delivery_continent, region_delivery AS delivery_region,
       subregion_delivery AS delivery_subregion, DATE '2013-01-01' AS valid_from_date
FROM customers_wide
JOIN customer_keys USING (customer_id)
