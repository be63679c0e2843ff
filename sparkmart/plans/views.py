"""Named views over the source extracts, for ad-hoc SQL. None of them is materialized."""

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators.grouping import union_all
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.schemas import LOOKUP_TABLES
from sparkmart.star.attributes import get_customer_attributes, get_stock_item_attributes
from sparkmart.star.warehouse import publish_view

# Maps each master data source to its name column.
MASTER_DATA = {
    "sales_customers": "customer_name",
    "stock_items": "stock_item_name",
    "purchasing_suppliers": "supplier_name",
    "cities": "city_name",
    "state_provinces": "state_province_name",
    "countries": "country_name",
    **dict.fromkeys(LOOKUP_TABLES, "lookup_name"),
}

DATED_EXTRACTS = ("sales_orders", "sales_order_lines", "supplier_changes")

_DELIVERY_GEOGRAPHY = {
    "city_name": "city_name_delivery",
    "state_province_code": "state_province_code_delivery",
    "state_province_name": "state_province_name_delivery",
    "sales_territory": "sales_territory_delivery",
    "country_name": "country_delivery",
    "continent": "continent_delivery",
    "region_name": "region_delivery",
    "subregion_name": "subregion_delivery",
}


def source_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a named view over each master data source and return stats per view."""
    extracts = Extracts(spark, source_dir)
    view_stats = []
    for source, name_column in MASTER_DATA.items():
        view = publish_view(source, extracts.read(source))
        id_column = view.columns[0]
        view_stats.append(
            view.selectExpr(
                f"'{source}' AS view_name",
                "count(*) AS row_count",
                f"min({id_column}) AS min_id",
                f"max({id_column}) AS max_id",
                f"count_if(coalesce({name_column}, '') = '') AS missing_names",
            )
        )
    return union_all(view_stats)


def daily_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a named view over each date-partitioned extract and return counts and date ranges.

    The views expose the partition as `folder_date`, so filtering on it enables partition pruning.
    """
    extracts = Extracts(spark, source_dir)
    return union_all(
        publish_view(source, extracts.read(source)).selectExpr(
            f"'{source}' AS view_name",
            "count(*) AS row_count",
            "count(DISTINCT folder_date) AS folder_count",
            "min(folder_date) AS first_folder_date",
            "max(folder_date) AS last_folder_date",
        )
        for source in DATED_EXTRACTS
    )


def customers_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a customer view with geography, contact, category, group and delivery method."""
    customers = get_customer_attributes(
        Extracts(spark, source_dir),
        "customer_name",
        "account_opened_date",
        "credit_limit",
        "payment_days",
        *_DELIVERY_GEOGRAPHY,
        "primary_contact_person_name",
        "customer_category_name",
        "buying_group_name",
        "delivery_method_name",
    )
    return publish_view(
        "customers_wide", customers.withColumnsRenamed(_DELIVERY_GEOGRAPHY)
    )


def stock_items_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a stock item view with both package types, colour, supplier and supplier category."""
    items = get_stock_item_attributes(
        Extracts(spark, source_dir),
        "stock_item_name",
        "lead_time_days",
        "tax_rate",
        "unit_price",
        "search_details",
        "package_type_name_unit",
        "package_type_name_outer",
        "color_name",
        "supplier_name",
        "payment_days",
        "supplier_category_name",
    )
    return publish_view("stock_items_wide", items)
