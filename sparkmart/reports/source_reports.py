"""Ad hoc reports over the raw extracts, for use before the star schema is loaded.

Nothing is deduplicated here: a row that was delivered twice counts twice.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rtrim, year

from sparkmart.functions.measures import label, money_sum
from sparkmart.plans.deliveries import read_delivery
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from sparkmart.star.attributes import get_customer_attributes, get_stock_item_attributes
from sparkmart.star.warehouse import Warehouse

NO_COLOUR = "No Colour"


def orders_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per year. Orders without a date appear as a null year with a count of 0."""
    return _count_by_year(Extracts(spark, source_dir).read("sales_orders"))


def order_count_on_date(
    spark: SparkSession, source_dir: str, order_date: date = date(2017, 2, 16)
) -> DataFrame:
    """Count the orders placed on one date. Orders may arrive late, so every folder is scanned."""
    orders = Extracts(spark, source_dir).read("sales_orders")
    return orders.filter(col("order_date") == order_date).selectExpr(
        "count(*) AS total_order_count"
    )


def orders_by_year_one_folder(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    folder_date: date = date(2017, 2, 16),
) -> DataFrame:
    """Count one delivery folder's orders per order year, without reading the other folders."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    return _count_by_year(read_delivery(warehouse, "sales_orders", folder_date))


def lines_by_colour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum order line quantity and unit price by item colour, excluding unmatched items."""
    extracts = Extracts(spark, source_dir)
    colour = coalesce(rtrim("color_name"), lit(NO_COLOUR)).alias("colour_name")
    items = get_stock_item_attributes(extracts, "color_name").select(
        "stock_item_id", colour
    )
    item_totals = _sum_line_measures(
        extracts.read("sales_order_lines"), "stock_item_id"
    )
    return _aggregate_line_totals(
        item_totals.join(items, "stock_item_id"), "colour_name"
    )


def lines_by_year_supplier_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum order line quantity and unit price by order year and supplier category.

    Only lines with a matching item, supplier and supplier category are included.
    """
    extracts = Extracts(spark, source_dir)
    category_column = "supplier_category_name"
    categories = extracts.read("supplier_category").selectExpr(
        "lookup_id AS supplier_category_id", f"rtrim(lookup_name) AS {category_column}"
    )
    sales = (
        Sales.of(extracts)
        .with_items(
            get_stock_item_attributes(extracts, "supplier_category_id"), "inner"
        )
        .weighted([_order_year()], ["supplier_category_id"])
    )
    category_totals = _sum_line_measures(
        sales, "order_date_year", "supplier_category_id"
    )
    totals_with_names = category_totals.join(categories, "supplier_category_id")
    return _aggregate_line_totals(totals_with_names, "order_date_year", category_column)


def lines_by_category_package(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum sales with a matching customer and item by customer category and unit package type.

    Uses the same relationships as the two denormalized views, but joins only the lookups it needs.
    """
    extracts = Extracts(spark, source_dir)
    category_column = "customer_category_name"
    package_column = "package_type_name_unit"
    customers = get_customer_attributes(extracts, category_column).select(
        "customer_id", label(category_column)
    )
    items = get_stock_item_attributes(extracts, package_column).select(
        "stock_item_id", label(package_column)
    )
    sales = (
        Sales.of(extracts).with_customers(customers, "inner").with_items(items, "inner")
    )
    return _aggregate_line_totals(
        sales.weighted([category_column], [package_column]),
        category_column,
        package_column,
    )


def _order_year() -> Column:
    return year("order_date").alias("order_date_year")


def _count_by_year(orders: DataFrame) -> DataFrame:
    return orders.groupBy(_order_year()).agg(
        count("order_date").alias("total_order_count")
    )


def _sum_line_measures(lines: DataFrame, *groups: str) -> DataFrame:
    return lines.groupBy(*groups).agg(
        F.sum("quantity").alias("quantity"), money_sum("unit_price").alias("unit_price")
    )


def _aggregate_line_totals(lines: DataFrame, *groups: str) -> DataFrame:
    return _sum_line_measures(lines, *groups).withColumnsRenamed(
        {
            "quantity": "total_order_line_quantity",
            "unit_price": "total_order_line_unit_price",
        }
    )
