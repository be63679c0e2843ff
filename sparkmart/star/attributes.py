"""Lookups that enrich customers, stock items and suppliers with descriptive attributes."""

from pyspark.sql import DataFrame

from sparkmart.operators.flatten import Lookup, flatten
from sparkmart.sources.extracts import Extracts


def _build_name_lookup(
    foreign_key: str, lookup_table: str, output_column: str
) -> Lookup:
    return Lookup(
        foreign_key, lookup_table, "lookup_id", {output_column: "lookup_name"}
    )


CUSTOMER_LOOKUPS = (
    Lookup(
        via="delivery_city_id",
        source="cities",
        key="city_id",
        columns={"city_name": "city_name", "state_province_id": "state_province_id"},
    ),
    Lookup(
        via="state_province_id",
        source="state_provinces",
        key="state_province_id",
        columns={
            "state_province_code": "state_province_code",
            "state_province_name": "state_province_name",
            "sales_territory": "sales_territory",
            "country_id": "country_id",
        },
    ),
    Lookup(
        via="country_id",
        source="countries",
        key="country_id",
        columns={
            "country_name": "country_name",
            "continent": "continent",
            "region_name": "region_name",
            "subregion_name": "subregion_name",
        },
    ),
    _build_name_lookup(
        "primary_contact_person_id", "person", "primary_contact_person_name"
    ),
    _build_name_lookup(
        "customer_category_id", "customer_category", "customer_category_name"
    ),
    _build_name_lookup("buying_group_id", "buying_group", "buying_group_name"),
    _build_name_lookup("delivery_method_id", "delivery_method", "delivery_method_name"),
)

SUPPLIER_LOOKUPS = (
    _build_name_lookup(
        "supplier_category_id", "supplier_category", "supplier_category_name"
    ),
)

STOCK_ITEM_LOOKUPS = (
    _build_name_lookup("unit_package_id", "package_type", "package_type_name_unit"),
    _build_name_lookup("outer_package_id", "package_type", "package_type_name_outer"),
    _build_name_lookup("color_id", "color", "color_name"),
    Lookup(
        via="supplier_id",
        source="purchasing_suppliers",
        key="supplier_id",
        columns={
            "supplier_name": "supplier_name",
            "payment_days": "payment_days",
            "supplier_category_id": "supplier_category_id",
        },
        grows=True,
    ),
    *SUPPLIER_LOOKUPS,
)


def get_customer_attributes(extracts: Extracts, *columns: str) -> DataFrame:
    """Return customer_id and the requested source or lookup columns, one row per customer."""
    customers = extracts.read("sales_customers")
    return flatten(
        customers, CUSTOMER_LOOKUPS, ["customer_id", *columns], extracts.read
    )


def get_stock_item_attributes(extracts: Extracts, *columns: str) -> DataFrame:
    """Return stock_item_id and the requested source or lookup columns, one row per stock item."""
    items = extracts.read("stock_items")
    return flatten(
        items, STOCK_ITEM_LOOKUPS, ["stock_item_id", *columns], extracts.read
    )
