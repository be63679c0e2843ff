"""Exports for downstream systems: a full schema, delimited files and a denormalized sales table."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from sparkmart.functions.dates import date_key
from sparkmart.functions.measures import line_amount
from sparkmart.operators.grouping import union_all
from sparkmart.session import run_concurrently
from sparkmart.sources import delimited
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.files import Location
from sparkmart.sources.sales import Sales
from sparkmart.sources.schemas import SCHEMAS
from sparkmart.star.attributes import get_customer_attributes, get_stock_item_attributes
from sparkmart.star.warehouse import Warehouse, publish_view

_EXCLUDED_FEEDS = ("landing_lines", "stock_item_changes")
SOURCE_TABLES = tuple(name for name in SCHEMAS if name not in _EXCLUDED_FEEDS)

FLAT_SALES_SCHEMA = """
    order_line_id bigint, order_id bigint, order_date date, sales_year int, sales_quarter int,
    customer_name string, sales_territory string, stock_item_name string, color_name string,
    supplier_name string, quantity int, unit_price decimal(18,2), line_amount decimal(38,2)"""


def source_schema_export(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    schema: str | None = None,
    folder: str = "sourcedata/sales",
) -> DataFrame:
    """Export each table in a catalog schema to its own lake folder.

    Views are skipped, and a rerun overwrites each export. If `schema` is omitted, the extracts in
    `source_dir` are registered as a temporary schema for the job. Returns per-table statistics.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    if schema is not None:
        return _export_schema(warehouse, schema, folder)
    with registered_extracts(warehouse.extracts) as temp_schema:
        return _export_schema(warehouse, temp_schema, folder)


def customers_delimited_roundtrip(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the customers as pipe-delimited files and read them back as a consumer would.

    All values are preserved except empty names, which the format cannot distinguish from null.
    Each export is written to its own timestamped folder.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    folder = (
        f"{warehouse.root}/exports/sales_customers/{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
    )
    delimited.write_delimited(warehouse.extracts.read("sales_customers"), folder)
    return delimited.read_delimited(spark, folder, SCHEMAS["sales_customers"])


def sales_flat_extract(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export a denormalized sales table with calendar, customer, item and supplier attributes.

    Intended for reporting tools that cannot join. The output is partitioned by year, unmatched
    lookups yield nulls, and a rerun overwrites the whole extract.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    extracts = warehouse.extracts
    calendar_df = extracts.read("calendar_days").selectExpr(
        "date_key", "year_number AS sales_year", "quarter_number AS sales_quarter"
    )
    orders_df = extracts.read("sales_orders").join(
        calendar_df, date_key("order_date") == calendar_df.date_key, "left"
    )
    customers_df = get_customer_attributes(extracts, "customer_name", "sales_territory")
    items_df = get_stock_item_attributes(
        extracts, "stock_item_name", "color_name", "supplier_name"
    )
    sales_df = (
        Sales.between(extracts.read("sales_order_lines"), orders_df)
        .with_customers(customers_df)
        .with_items(items_df)
        .pairs()
        .withColumn("line_amount", line_amount())
    )
    flat_df = sales_df.to(StructType.fromDDL(FLAT_SALES_SCHEMA))
    # There are few year partitions, so each task can write to all of them without a shuffle.
    return publish_view(
        "sales_flat", _export(warehouse, flat_df, "exports/sales_flat", "sales_year")
    )


@contextmanager
def registered_extracts(extracts: Extracts) -> Iterator[str]:
    """Register the extracts as external tables in a temporary schema and yield its name."""
    spark = extracts.spark
    schema = f"extracts_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION {{at}}",
        at=Location.new_scratch_folder(spark).uri,
    )
    try:
        for name in SOURCE_TABLES:
            is_text = extracts.is_text(name)
            spark.catalog.createTable(
                f"{schema}.{name}",
                path=Location(spark, extracts.path(name)).absolute_uri(),
                source="csv" if is_text else "parquet",
                schema=StructType.fromDDL(SCHEMAS[name]),
                **(delimited.get_read_options(SCHEMAS[name]) if is_text else {}),
            )
        yield schema
    finally:
        # The tables are external, so this drops their catalog entries without deleting data files.
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


def _export_schema(warehouse: Warehouse, schema: str, folder: str) -> DataFrame:
    tables = warehouse.spark.catalog.listTables(schema)
    table_names = [
        table.name
        for table in tables
        if not table.isTemporary and table.tableType != "VIEW"
    ]
    if not table_names:
        raise ValueError(f"The schema {schema} has no tables")
    export_tasks = (
        partial(_export_table, warehouse, schema, name, f"{folder}/{name}")
        for name in table_names
    )
    return union_all(run_concurrently(warehouse.spark, *export_tasks))


def _export_table(
    warehouse: Warehouse, schema: str, name: str, folder: str
) -> DataFrame:
    source_df = warehouse.spark.table(f"{schema}.`{name}`")
    null_count_sql = " + ".join(
        f"count_if(`{column}` IS NULL)" for column in source_df.columns
    )
    return _export(warehouse, source_df, folder).select(
        lit(name).alias("table_name"),
        lit(folder).alias("folder"),
        lit(len(source_df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        expr(null_count_sql).alias("null_cells"),
    )


def _export(
    warehouse: Warehouse, rows: DataFrame, folder: str, *partition_by: str
) -> DataFrame:
    """Write `rows` to a lake folder as plain Parquet for external readers, and read it back.

    Data is staged and then renamed into place, so readers never see a partial export or a mix of
    two. The previous export is kept under `_exports` for a retention job to clean up.
    """
    spark = warehouse.spark
    staging_dir = f"{warehouse.root}/_exports/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{staging_dir}/new")
    target = Location(spark, f"{warehouse.root}/{folder}")
    if target.exists():
        target.rename(f"{staging_dir}/replaced")
    Location(spark, f"{staging_dir}/new").rename(target.uri)
    return (
        spark.read.schema(rows.schema).parquet(target.uri).to(rows.schema.toNullable())
    )
