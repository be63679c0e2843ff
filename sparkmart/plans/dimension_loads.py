"""Dimension load jobs: initial loads, incremental supplier changes and inferred customer members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from sparkmart.session import materialize
from sparkmart.star import members
from sparkmart.star.warehouse import Warehouse


def dim_customer_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load batch 01 of the customer dimension, with denormalized lookups and dense surrogate keys.

    Like all initial loads, it refuses to overwrite a completed batch and returns the rows written.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.load_dimension("dim_customer")
    return warehouse.customers.read()


def dim_stock_item_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load batch 01 of the stock item dimension, with colour and outer package names."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.load_dimension("dim_stock_item")
    return warehouse.stock_items.read()


def dim_supplier_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load batch 01 of the supplier dimension: the initial snapshot, before any changes."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.load_dimension("dim_supplier")
    return warehouse.suppliers.read()


def dim_date_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the date dimension from the calendar extract, using narrow data types."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.load_dimension("dim_date")
    return warehouse.dates.read()


def dim_supplier_change_load(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    process_date: date = date(2021, 6, 22),
) -> DataFrame:
    """Append the supplier changes for `process_date` as a new batch and return that batch.

    Surrogate keys continue from the current maximum. Rerunning a date appends only the rows added
    to its folder since the last run. No batch is created for a date without changes.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.ensure_dimensions("dim_supplier")
    extracts = warehouse.extracts
    suppliers = warehouse.suppliers
    changes_df = extracts.delivered_on("supplier_changes", [process_date])
    suppliers.append_changes(
        members.build_supplier_versions(extracts, changes_df),
        members.SUPPLIER_CHANGE_ORDER,
    )
    return suppliers.read(suppliers.batches_of(process_date))


def dim_supplier_catch_up(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply each pending supplier change folder as a separate batch and return the full dimension.

    Surrogate keys are the same whether the folders are applied in one run or across several.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.apply_supplier_changes()
    return warehouse.suppliers.read_numbered()


def dim_customer_inferred_members(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Add inferred members for customer IDs referenced by orders but missing from the dimension.

    This lets their sales resolve to a surrogate key. Returns the members added by this run, each
    with its earliest folder date and order count.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.ensure_dimensions("dim_customer")
    customers = warehouse.customers
    missing_customers_df = materialize(
        warehouse.extracts.read("sales_orders")
        .groupBy("customer_id")
        .agg(
            F.min("folder_date").alias("first_folder_date"),
            countDistinct("order_id").alias("order_count"),
        )
        .join(customers.first_keys(), "customer_id", "left")
        .filter("customer_id IS NOT NULL AND customer_key IS NULL")
        .drop("customer_key")
    )
    inferred_df = members.with_initial_valid_from(missing_customers_df).to(
        customers.table.schema
    )
    new_batches = (
        [] if missing_customers_df.isEmpty() else [customers.append_batch(inferred_df)]
    )
    return (
        customers.read(new_batches)
        .join(missing_customers_df, "customer_id")
        .select(
            "customer_key",
            "customer_id",
            "valid_from_date",
            "first_folder_date",
            "order_count",
        )
    )
