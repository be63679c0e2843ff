"""Schemas of the source extracts. The first column of each schema is its ID column."""

SCHEMAS = {
    "sales_orders": """
        order_id bigint, customer_id bigint, order_date date, order_comments string,
        last_edited_when timestamp_ntz, folder_date date""",
    "sales_order_lines": """
        order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int,
        unit_price decimal(18,2), last_edited_when timestamp_ntz, folder_date date""",
    "sales_customers": """
        customer_id bigint, customer_name string, bill_to_customer_id bigint,
        customer_category_id bigint, buying_group_id bigint, primary_contact_person_id bigint,
        delivery_method_id bigint, delivery_city_id bigint, account_opened_date date,
        credit_limit decimal(18,2), payment_days int""",
    "stock_items": """
        stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint,
        unit_package_id bigint, outer_package_id bigint, lead_time_days int,
        tax_rate decimal(18,3), unit_price decimal(18,2), search_details string""",
    "purchasing_suppliers": """
        supplier_id bigint, supplier_name string, supplier_category_id bigint, payment_days int""",
    "supplier_changes": """
        supplier_id bigint, supplier_name string, supplier_category_id bigint, payment_days int,
        valid_from timestamp_ntz, folder_date date""",
    "stock_item_changes": """
        stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint,
        outer_package_id bigint, lead_time_days int, unit_price decimal(18,2),
        valid_from timestamp_ntz, folder_date date""",
    "lookup_names": "lookup_id bigint, list_name string, lookup_name string",
    "cities": """
        city_id bigint, city_name string, state_province_id bigint,
        latest_recorded_population bigint""",
    "state_provinces": """
        state_province_id bigint, state_province_code string, state_province_name string,
        country_id bigint, sales_territory string, latest_recorded_population bigint""",
    "countries": """
        country_id bigint, country_name string, iso_code3 string, country_type string,
        latest_recorded_population bigint, continent string, region_name string,
        subregion_name string""",
    "calendar_days": """
        date_key bigint, calendar_date timestamp_ntz, day_of_month int, week_day int,
        week_day_name string, month_number int, month_name string, quarter_number int,
        year_number int""",
    "landing_lines": "file_path string, line_number bigint, line_text string",
}

# The ID-to-name lookup tables stored in lookup_names, and the schema of a standalone lookup table.
LOOKUP_TABLES = (
    "color",
    "package_type",
    "customer_category",
    "supplier_category",
    "buying_group",
    "delivery_method",
    "person",
)
LOOKUP_SCHEMA = "lookup_id bigint, lookup_name string"
