"""Slowly changing dimensions: Type 2 (SCD2) history views and a Type 1 (SCD1) current-state table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, struct, when

from sparkmart.functions.dates import build_date_filter
from sparkmart.landing import feeds
from sparkmart.landing.intake import ingest_feed
from sparkmart.operators.grouping import union_all
from sparkmart.operators.history import build_validity_periods
from sparkmart.session import run_concurrently
from sparkmart.sources.extracts import count_rows_per_folder
from sparkmart.sources.lake import Table
from sparkmart.star import members
from sparkmart.star.dimension import INITIAL_VALID_FROM
from sparkmart.star.warehouse import Warehouse, publish_view

CURRENT_SUPPLIER_SCHEMA = """
    supplier_id bigint, supplier_name string, supplier_category_id bigint,
    supplier_category_name string, payment_days int, valid_from timestamp_ntz, folder_date date,
    change_count bigint, in_first_extract boolean"""

# Keep the record that sorts highest. Initial extract rows have a null valid_from and sort lowest.
DEDUP_ORDER_COLUMNS = (
    "valid_from",
    "folder_date",
    "supplier_name",
    "supplier_category_id",
    "payment_days",
)


def dim_supplier_scd2(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the supplier SCD2 view, with an end date and active flag for each version.

    Validity periods follow arrival order and are derived at read time, so stored batches are
    never updated. Pending change folders are applied first.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.apply_supplier_changes()
    return publish_view("dim_supplier_scd2", warehouse.suppliers.history())


def dim_supplier_scd2_by_date(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the supplier history in effective date order, with no gaps or overlaps.

    Backdated changes are inserted among the older versions. If several changes take effect on the
    same day, only the last one delivered is kept.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.apply_supplier_changes()
    periods_df = build_validity_periods(
        warehouse.suppliers.read(), "supplier_id", "supplier_key"
    )
    return publish_view("dim_supplier_scd2_by_date", periods_df)


def dim_customer_scd2(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build and publish the customer SCD2 history from the customer change files.

    Each change folder becomes one batch. Records without a valid ID or start date are quarantined.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    ingest_result, _ = run_concurrently(
        spark,
        lambda: ingest_feed(warehouse, feeds.CUSTOMER_CHANGES),
        lambda: warehouse.ensure_dimensions("dim_customer"),
    )
    changes_df = ingest_result.accepted.withColumnRenamed(
        "file_path_date", "folder_date"
    )
    warehouse.customers.append_changes(
        members.build_customer_versions(warehouse.extracts, changes_df),
        members.CUSTOMER_CHANGE_ORDER,
    )
    return publish_view("dim_customer_scd2", warehouse.customers.history()).select(
        "customer_key",
        "customer_id",
        "customer_name",
        "customer_category_name",
        "valid_from_date",
        "valid_to_date",
        "active_member",
    )


def dim_supplier_current_upsert(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert the change feed into an SCD1 table holding the latest record for each supplier.

    All attributes come from the record with the latest valid_from, so backdated changes never win.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    table = warehouse.table("star/dim_supplier_current", CURRENT_SUPPLIER_SCHEMA)
    _upsert_new_rows(warehouse, table)
    return table.read().select(
        "supplier_id",
        "supplier_name",
        "supplier_category_name",
        "payment_days",
        coalesce(expr("date(valid_from)"), lit(INITIAL_VALID_FROM)).alias(
            "valid_from_date"
        ),
        "change_count",
        when(~col("in_first_extract"), "inserted")
        .when(col("change_count") > 0, "updated")
        .otherwise("untouched")
        .alias("merge_action"),
    )


def _upsert_new_rows(warehouse: Warehouse, table: Table) -> None:
    changes_df = warehouse.extracts.read("supplier_changes")
    source_counts = {
        day.isoformat(): count
        for day, count in count_rows_per_folder(changes_df).items()
    }
    merged_counts = table.notes.get("merged_rows")
    if source_counts == merged_counts:
        return
    if merged_counts is None or any(
        source_counts.get(day, count) != count for day, count in merged_counts.items()
    ):
        # Merged rows are not tracked individually, so rebuild the table if a merged folder has grown.
        initial_columns = {"change_count": lit(0), "in_first_extract": lit(True)}
        base_df, merged_counts = (
            members.build_initial_suppliers(warehouse.extracts).withColumns(
                initial_columns
            ),
            {},
        )
    else:
        base_df = table.read()
    changes_df = changes_df.filter(
        ~build_date_filter("folder_date", map(date.fromisoformat, merged_counts))
    )
    updates_df = changes_df.withColumns(
        {"change_count": lit(1), "in_first_extract": lit(False)}
    )
    latest_df = (
        union_all([base_df, updates_df])
        .groupBy("supplier_id")
        .agg(
            F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("state"),
            F.sum("change_count").alias("change_count"),
            bool_or("in_first_extract").alias("in_first_extract"),
        )
        .select("supplier_id", "state.*", "change_count", "in_first_extract")
    )
    table.replace(
        members.with_supplier_category(warehouse.extracts, latest_df).to(table.schema),
        merged_rows=merged_counts | source_counts,
    )
