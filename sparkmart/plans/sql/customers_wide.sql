SELECT c.customer_id, c.customer_name, c.account_opened_date, c.credit_limit, c.payment_days,
       ci.city_name AS city_name_delivery,
       sp.state_province_code AS state_province_code_delivery,
       sp.state_province_name AS state_province_name_delivery,
       sp.sales_territory AS sales_territory_delivery,
       co.country_name AS country_delivery, co.continent AS continent_delivery,
       co.region_name AS region_delivery, co.subregion_name AS subregion_delivery,
       (SELECT lookup_name FROM lookup_names
        WHERE list_name = 'person' AND lookup_id = c.primary_contact_person_id)
           AS primary_contact_person_name,
       (SELECT lookup_name FROM lookup_names
        WHERE list_name = 'customer_category' AND lookup_id = c.customer_category_id)
           AS customer_category_name,
       (SELECT lookup_name FROM lookup_names
        WHERE list_name = 'buying_group' AND lookup_id = c.buying_group_id)
           AS buying_group_name,
       (SELECT lookup_name FROM lookup_names
        WHERE list_name = 'delivery_method' AND lookup_id = c.delivery_method_id)
           AS delivery_method_name
FROM sales_customers c
LEFT JOIN cities ci ON ci.city_id = c.delivery_city_id
LEFT JOIN state_provinces sp USING (state_province_id)
LEFT JOIN countries co USING (country_id)
