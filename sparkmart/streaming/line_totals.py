"""Streaming daily aggregates of order lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, when

from sparkmart.functions.dates import month_partition_name, build_date_filter
from sparkmart.functions.measures import line_amount, sum_or_zero
from sparkmart.landing import parsing
from sparkmart.landing.feeds import ORDER_LINES
from sparkmart.operators.grouping import union_all
from sparkmart.session import run_concurrently
from sparkmart.sources.extracts import collect_folder_dates
from sparkmart.sources.lake import Table
from sparkmart.sources.schemas import SCHEMAS
from sparkmart.sources.text_lines import number_lines
from sparkmart.star.fact import month_load
from sparkmart.star.warehouse import Warehouse
from sparkmart.streaming.batches import process_available_batches, store_batch

LANDED_TOTALS_SCHEMA = """
    file_path_date date, file_count bigint, accepted_lines bigint, rejected_lines bigint,
    total_quantity bigint, revenue decimal(38,2)"""
REJECTED_SCHEMA = """
    file_path string, line_number bigint, reason string, bad_column string, line_text string,
    file_path_date date, batch bigint"""
EDIT_TOTALS_SCHEMA = """
    edit_date date, line_count bigint, total_quantity bigint, revenue decimal(38,2),
    late_lines bigint, folder_date date, month string"""
LATE_LINES_SCHEMA = f"{SCHEMAS['sales_order_lines']}, month string"

# A row is late if it is delivered more than this many days after its last edit.
LATE_AFTER_DAYS = 7


def stream_landed_line_totals(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain file, line and reject counts and totals per delivery date for landed order lines.

    Files may arrive in any order but must be complete. Rejected lines are written with their file
    path to `quarantine/streamed_order_lines`.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    totals = warehouse.table("summaries/landed_line_totals", LANDED_TOTALS_SCHEMA)
    quarantine = rejected_lines(warehouse)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            batch_df if "line_number" in batch_df.columns else number_lines(batch_df)
        )
        paths = parsing.filter_feed_lines(
            lines.select("file_path").distinct(), ORDER_LINES
        )
        file_counts = paths.selectExpr("file_path_date", "1 AS file_count")
        validated = parsing.parse_and_validate(lines, ORDER_LINES).persist()
        is_valid = isnull("reason")
        line_measures = validated.select(
            "file_path_date",
            is_valid.cast("int").alias("accepted_lines"),
            (~is_valid).cast("int").alias("rejected_lines"),
            when(is_valid, col("quantity")).alias("total_quantity"),
            when(is_valid, line_amount()).alias("revenue"),
        )
        try:
            store_batch(quarantine, parsing.rejected(validated, ORDER_LINES), batch_id)
            increments = union_all([file_counts, line_measures]).filter(
                "file_path_date IS NOT NULL"
            )
            _add_to_totals(totals, increments, batch_id)
        finally:
            validated.unpersist()

    process_available_batches(
        warehouse.extracts.stream_landing_lines(), totals, aggregate_batch
    )
    return totals.read()


def stream_daily_line_totals(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily totals of the order line stream by edit date, deduplicating redelivered rows.

    Duplicates of a row share its folder, so each folder that gets a new file is re-aggregated. This
    is stateless, and files may arrive in any order. Rows delivered over a week after their edit are
    counted separately and written to `quarantine/late_order_lines`.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    totals = warehouse.table("summaries/daily_line_totals", EDIT_TOTALS_SCHEMA, "month")
    quarantine = late_lines(warehouse)
    edit_date = col("last_edited_when").cast("date")
    is_late = coalesce(datediff("folder_date", edit_date) > LATE_AFTER_DAYS, lit(False))
    measures = {
        "line_count": (~is_late).cast("int"),
        "total_quantity": when(~is_late, col("quantity")),
        "revenue": when(~is_late, line_amount()),
        "late_lines": is_late.cast("int"),
    }

    def recompute_folder_totals(batch_df: DataFrame, _batch_id: int) -> None:
        days = collect_folder_dates(batch_df)
        lines = warehouse.extracts.delivered_on("sales_order_lines", days).distinct()
        sums = (F.sum(measure).alias(name) for name, measure in measures.items())
        folder_totals = lines.groupBy("folder_date", edit_date.alias("edit_date")).agg(
            *sums
        )
        run_concurrently(
            spark,
            lambda: _overwrite_folder_dates(quarantine, lines.filter(is_late), days),
            lambda: _overwrite_folder_dates(totals, folder_totals, days),
        )

    line_stream = warehouse.extracts.stream("sales_order_lines", files_per_batch)
    process_available_batches(
        line_stream.select("folder_date"), totals, recompute_folder_totals
    )
    return (
        totals.read()
        .groupBy("edit_date")
        .agg(*(sum_or_zero(m).alias(m) for m in measures))
    )


def rejected_lines(warehouse: Warehouse) -> Table:
    """Return the quarantine table for landed lines that failed to parse, partitioned by batch."""
    return warehouse.table("quarantine/streamed_order_lines", REJECTED_SCHEMA, "batch")


def late_lines(warehouse: Warehouse) -> Table:
    """Return the quarantine table for late-arriving rows, partitioned by folder month."""
    return warehouse.table("quarantine/late_order_lines", LATE_LINES_SCHEMA, "month")


def _overwrite_folder_dates(
    table: Table, rows: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite the folder dates in `days` with `rows` in a month-partitioned table."""
    months = set(map(month_load, days))
    unchanged_rows = table.read(months).filter(~build_date_filter("folder_date", days))
    new_rows = rows.withColumn("month", month_partition_name("folder_date")).to(
        table.schema
    )
    table.publish(table.stage(unchanged_rows.unionByName(new_rows)), replacing=months)


def _add_to_totals(totals: Table, increments: DataFrame, batch_id: int) -> None:
    """Merge a batch into a table whose first column is a date and whose other columns are sums."""
    date_col, *measures = totals.schema.fieldNames()
    sums = (sum_or_zero(measure).alias(measure) for measure in measures)
    updated_totals = union_all([totals.read(), increments]).groupBy(date_col).agg(*sums)
    totals.replace(updated_totals.to(totals.schema), last_batch=batch_id)
