"""Ingest text feeds into the data lake.

Accepted lines are written as typed rows to `landed/FEED`, and rejected lines to `quarantine/FEED`.
For dated feeds both tables are partitioned by day, so filtering on `file_path_date` prunes
partitions. Re-ingesting a day overwrites its partition.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkmart.landing import feeds, parsing
from sparkmart.landing.feeds import Feed
from sparkmart.session import run_concurrently
from sparkmart.sources.lake import NULL_PARTITION
from sparkmart.star.warehouse import Warehouse


class RowCountMismatchError(RuntimeError):
    """Accepted and rejected counts do not add up to the input count. Nothing was published."""


@dataclass(frozen=True)
class IngestionResult:
    """The output of one ingestion, read back from storage, and the dates that had data lines."""

    accepted: DataFrame
    rejected: DataFrame
    days: list[date]


def ingest_feed(
    warehouse: Warehouse,
    feed: Feed,
    folder_date: date | None = None,
    balance: bool = False,
) -> IngestionResult:
    """Parse and store all of a feed's files, or only those for `folder_date`.

    If `balance` is set, reconcile the staged row counts with the input before publishing.
    """
    lines = warehouse.extracts.landing_lines(feed.path_prefix(folder_date))
    return ingest_lines(warehouse, feed, lines, balance)


def ingest_lines(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, balance: bool = False
) -> IngestionResult:
    """Parse and store a feed's numbered lines, which must cover complete directories."""
    validated_df = parsing.parse_and_validate(lines, feed).persist()
    accepted_df = parsing.accepted(validated_df, feed)
    rejected_df = parsing.rejected(validated_df, feed)
    partition_col = "file_path_date" if feed.dated else None
    landed = warehouse.table(f"landed/{feed.name}", accepted_df.schema, partition_col)
    quarantine = warehouse.table(
        f"quarantine/{feed.name}", rejected_df.schema, partition_col
    )
    try:
        accepted_dirs, rejected_dirs = run_concurrently(
            warehouse.spark,
            lambda: landed.stage(accepted_df),
            lambda: quarantine.stage(rejected_df),
        )
    finally:
        validated_df.unpersist()

    partitions = accepted_dirs.keys() | rejected_dirs.keys()
    dates = (
        sorted(map(date.fromisoformat, partitions - {NULL_PARTITION}))
        if feed.dated
        else []
    )
    result = IngestionResult(
        landed.read_staged(accepted_dirs), quarantine.read_staged(rejected_dirs), dates
    )
    if balance:
        _reconcile_row_counts(
            parsing.filter_feed_lines(lines, feed).filter("line_number > 1"), result
        )
    quarantine.publish(rejected_dirs, replacing=partitions)
    landed.publish(accepted_dirs, replacing=partitions)
    return result


def landed_orders_read(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    folder_date: date | None = None,
) -> DataFrame:
    """Ingest the landed order files as typed rows, with the partition date as a column."""
    return ingest_feed(
        Warehouse(spark, source_dir, lake_root), feeds.ORDERS, folder_date
    ).accepted


def landed_supplier_changes_read(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    folder_date: date | None = None,
) -> DataFrame:
    """Ingest the date-partitioned supplier change files as typed rows."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    return ingest_feed(warehouse, feeds.SUPPLIER_CHANGES, folder_date).accepted


def landed_state_provinces_by_name(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the state province snapshots by header name, enforcing narrow types and lengths."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    return ingest_feed(warehouse, feeds.STATE_PROVINCES).accepted.drop(
        *parsing.SOURCE_LOCATION_COLUMNS
    )


def landed_countries_by_position(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the country snapshots by column position, enforcing narrow types and lengths."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    return ingest_feed(warehouse, feeds.COUNTRIES).accepted.drop(
        *parsing.SOURCE_LOCATION_COLUMNS
    )


def landed_order_lines_validate(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    folder_date: date | None = None,
) -> DataFrame:
    """Ingest valid order lines as typed rows; quarantine and return invalid ones with a reason."""
    warehouse = Warehouse(spark, source_dir, lake_root)
    result = ingest_feed(warehouse, feeds.ORDER_LINES, folder_date, balance=True)
    return result.rejected.drop("file_path_date")


def _reconcile_row_counts(data_lines: DataFrame, result: IngestionResult) -> None:
    input_count, accepted_count, rejected_count = run_concurrently(
        data_lines.sparkSession,
        data_lines.count,
        result.accepted.count,
        result.rejected.count,
    )
    if accepted_count + rejected_count != input_count:
        raise RowCountMismatchError(
            f"{input_count} data lines were read, but {accepted_count} accepted and {rejected_count} rejected"
        )
