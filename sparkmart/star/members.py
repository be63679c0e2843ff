"""Dimension schemas and the transformations that build dimension rows from the extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sparkmart.functions.casts import checked_cast
from sparkmart.operators.flatten import flatten
from sparkmart.operators.grouping import union_all
from sparkmart.operators.skew import balanced_lookup
from sparkmart.sources.extracts import Extracts
from sparkmart.star.attributes import (
    CUSTOMER_LOOKUPS,
    STOCK_ITEM_LOOKUPS,
    SUPPLIER_LOOKUPS,
)
from sparkmart.star.dimension import INITIAL_VALID_FROM, DimensionSpec

CUSTOMER = DimensionSpec(
    name="dim_customer",
    key="customer_key",
    member="customer_id",
    schema="""
        customer_key bigint, customer_id bigint, customer_name string,
        customer_category_name string, buying_group_name string, delivery_method_name string,
        delivery_city_name string, delivery_state_province_name string,
        delivery_sales_territory string, delivery_country string, delivery_continent string,
        delivery_region string, delivery_subregion string, valid_from_date date""",
)
STOCK_ITEM = DimensionSpec(
    name="dim_stock_item",
    key="stock_item_key",
    member="stock_item_id",
    schema="""
        stock_item_key bigint, stock_item_id bigint, stock_item_name string, lead_time_days int,
        color_name string, outer_package_type_name string, valid_from_date date""",
)
STOCK_ITEM_HISTORY = DimensionSpec(
    name="dim_stock_item_history",
    key="stock_item_key",
    member="stock_item_id",
    schema="""
        stock_item_key bigint, stock_item_id bigint, stock_item_name string, supplier_id bigint,
        lead_time_days int, unit_price decimal(18,2), color_name string,
        outer_package_type_name string, valid_from_date date""",
)
SUPPLIER = DimensionSpec(
    name="dim_supplier",
    key="supplier_key",
    member="supplier_id",
    schema="""
        supplier_key bigint, supplier_id bigint, supplier_name string,
        supplier_category_name string, valid_from_date date""",
)
DATE_SCHEMA = """
    date_key int, calendar_date date, day_of_month smallint, week_day smallint,
    week_day_name string, month_number smallint, month_name string, quarter_number smallint,
    year_number smallint"""

# Sort order for assigning surrogate keys to a member's changes within one folder.
SUPPLIER_CHANGE_ORDER = ("valid_from", "supplier_name", "supplier_category_id")
CUSTOMER_CHANGE_ORDER = ("valid_from", "customer_name", "customer_category_id")
STOCK_ITEM_CHANGE_ORDER = (
    "valid_from",
    "stock_item_name",
    "supplier_id",
    "color_id",
    "outer_package_id",
    "lead_time_days",
    "unit_price",
)

_CUSTOMER_NAMES = (
    "customer_name",
    "customer_category_name",
    "buying_group_name",
    "delivery_method_name",
)
_DELIVERY_GEOGRAPHY = {
    "city_name": "delivery_city_name",
    "state_province_name": "delivery_state_province_name",
    "sales_territory": "delivery_sales_territory",
    "country_name": "delivery_country",
    "continent": "delivery_continent",
    "region_name": "delivery_region",
    "subregion_name": "delivery_subregion",
}


def build_initial_customers(
    extracts: Extracts, **lookup_overrides: DataFrame
) -> DataFrame:
    """Return the initial extract's customers, enriched with lookup names and delivery geography.

    A lookup passed by keyword overrides the extract of the same name.
    """
    customers = with_initial_valid_from(extracts.read("sales_customers"))
    return _enrich_customers(extracts, customers, **lookup_overrides)


def build_customer_versions(extracts: Extracts, changes: DataFrame) -> DataFrame:
    """Build one version per change, taking columns the feed lacks from the initial extract."""
    static_attributes = extracts.read("sales_customers").select(
        "customer_id", "buying_group_id", "delivery_method_id", "delivery_city_id"
    )
    versions = balanced_lookup(
        with_change_valid_from(changes), static_attributes, "customer_id", "left"
    )
    return _enrich_customers(extracts, versions)


def build_initial_stock_items(extracts: Extracts) -> DataFrame:
    """Return the initial extract's stock items with their color and outer package names."""
    items = extracts.read("stock_items").select(
        "stock_item_id", *STOCK_ITEM_CHANGE_ORDER[1:]
    )
    return enrich_stock_items(extracts, with_initial_valid_from(items))


def enrich_stock_items(extracts: Extracts, items: DataFrame) -> DataFrame:
    """Add color_name and outer_package_type_name; null for a null or unknown ID."""
    columns = [*items.columns, "color_name", "package_type_name_outer"]
    enriched = flatten(items, STOCK_ITEM_LOOKUPS, columns, extracts.read)
    return enriched.withColumnRenamed(
        "package_type_name_outer", "outer_package_type_name"
    )


def build_initial_suppliers(extracts: Extracts) -> DataFrame:
    """Return the initial extract's suppliers with their category names."""
    suppliers = with_initial_valid_from(extracts.read("purchasing_suppliers"))
    return with_supplier_category(extracts, suppliers)


def build_supplier_versions(extracts: Extracts, changes: DataFrame) -> DataFrame:
    """Build one version per change, including duplicates and no-op changes."""
    return with_supplier_category(extracts, with_change_valid_from(changes))


def build_supplier_states(extracts: Extracts) -> DataFrame:
    """Union the initial extract with all raw changes, adding each row's effective date.

    Initial rows have a null folder_date and valid_from, so they sort first on both columns.
    """
    initial = with_initial_valid_from(extracts.read("purchasing_suppliers"))
    return union_all(
        [initial, with_change_valid_from(extracts.read("supplier_changes"))]
    )


def build_calendar(extracts: Extracts) -> DataFrame:
    """Cast the source calendar to the warehouse's narrower types. An overflow fails the job."""
    fields = StructType.fromDDL(DATE_SCHEMA)
    cast_columns = (
        checked_cast(field.name, field.dataType).alias(field.name) for field in fields
    )
    return extracts.read("calendar_days").select(*cast_columns)


def with_initial_valid_from(df: DataFrame) -> DataFrame:
    """Add the default valid_from_date to initial extract rows, which have no effective date."""
    return df.withColumn("valid_from_date", lit(INITIAL_VALID_FROM))


def with_change_valid_from(changes: DataFrame) -> DataFrame:
    """Add each change's effective date as valid_from_date. It may differ from the folder date."""
    return changes.withColumn("valid_from_date", col("valid_from").cast("date"))


def with_supplier_category(extracts: Extracts, suppliers: DataFrame) -> DataFrame:
    """Add supplier_category_name; null for a null or unknown category."""
    columns = [*suppliers.columns, "supplier_category_name"]
    return flatten(suppliers, SUPPLIER_LOOKUPS, columns, extracts.read)


def _enrich_customers(
    extracts: Extracts, customers: DataFrame, **lookup_overrides: DataFrame
) -> DataFrame:
    def read_lookup(name: str) -> DataFrame:
        return (
            lookup_overrides[name] if name in lookup_overrides else extracts.read(name)
        )

    columns = [*customers.columns, *_CUSTOMER_NAMES, *_DELIVERY_GEOGRAPHY]
    enriched = flatten(customers, CUSTOMER_LOOKUPS, columns, read_lookup)
    return enriched.withColumnsRenamed(_DELIVERY_GEOGRAPHY)
