"""Streaming incremental loads of the sales fact and the supplier history dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.history import periods_by_key
from sparkmart.operators.ordering import add_row_numbers
from sparkmart.plans.fact_loads import reload_days
from sparkmart.sources.extracts import collect_folder_dates
from sparkmart.sources.lake import Table
from sparkmart.star import members
from sparkmart.star.keying import FactKeys
from sparkmart.star.warehouse import Warehouse
from sparkmart.streaming.batches import process_available_batches

SUPPLIER_HISTORY_SCHEMA = (
    f"{members.SUPPLIER.schema}, valid_to_date date, active_member string"
)
ACTIVE = "Y"


def stream_fact_load(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the order and line files that arrived since the last run into the fact table, then stop.

    A line joins only to orders from the same day, so each day that gets a new file on either side
    is reloaded from its two folders. This needs no join state, is independent of arrival order, and
    is idempotent across restarts. A file for a day covered by the initial load backfills that
    load.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    keys = FactKeys.first_versions(warehouse)
    orders = warehouse.extracts.stream("sales_orders", files_per_batch).select(
        "folder_date"
    )
    lines = warehouse.extracts.stream("sales_order_lines", files_per_batch).select(
        "folder_date"
    )

    def reload_affected_days(batch_df: DataFrame, batch_id: int) -> None:
        reload_days(
            warehouse, keys, collect_folder_dates(batch_df), last_batch=batch_id
        )

    process_available_batches(
        orders.union(lines), warehouse.fact.table, reload_affected_days
    )
    return warehouse.fact.read_dated()


def stream_supplier_history(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 supplier table from the change folders as they arrive.

    Folders must arrive complete and in date order. Each batch closes the active versions it
    supersedes; versions that are already closed are never read or written again.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    extracts = warehouse.extracts
    history = warehouse.table(
        "star/dim_supplier_history",
        SUPPLIER_HISTORY_SCHEMA,
        partition_by="active_member",
    )
    if not history.published:
        initial = add_row_numbers(
            members.build_initial_suppliers(extracts), ["supplier_id"], "supplier_key"
        )
        _add_versions(history, initial, batch_id=-1)

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        # The maximum surrogate key belongs to a supplier's latest version, so it is always active.
        (max_key,) = history.read([ACTIVE]).agg(F.max("supplier_key")).first()
        versions = add_row_numbers(
            members.build_supplier_versions(extracts, changes),
            ["folder_date", "supplier_id", *members.SUPPLIER_CHANGE_ORDER],
            "supplier_key",
            first=(max_key or 0) + 1,
        )
        _add_versions(history, versions, batch_id)

    process_available_batches(
        extracts.stream("supplier_changes"), history, apply_changes
    )
    return history.read()


def _add_versions(history: Table, versions: DataFrame, batch_id: int) -> None:
    active = history.read([ACTIVE]).drop("valid_to_date", "active_member")
    periods = periods_by_key(
        active.unionByName(versions.select(*active.columns)),
        "supplier_id",
        "supplier_key",
    )
    history.publish(
        history.stage(periods, shuffle=False), replacing=[ACTIVE], last_batch=batch_id
    )
