"""File-level tracking for incremental ingestion of the daily extracts.

A date alone is not a reliable watermark: order lines may arrive after their orders, and any folder
may receive late files. Processed files are therefore recorded in the lake, and any folder with a
new file is reprocessed. Source folders without new files are never read.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from sparkmart.functions.dates import month_partition_name, build_date_filter
from sparkmart.operators.grouping import union_all
from sparkmart.operators.merge import (
    build_key_range_filter,
    materialize_distinct_keys,
    get_affected_partitions,
)
from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import run_concurrently, materialize
from sparkmart.sources.extracts import collect_folder_dates
from sparkmart.sources.files import Location
from sparkmart.sources.sales import SALES_EXTRACTS
from sparkmart.sources.schemas import SCHEMAS
from sparkmart.star.fact import month_load
from sparkmart.star.warehouse import Warehouse

# A job's position in the sales log: the last `intake` number per extract and the last folder date.
Watermark = dict[str, int | str]


class NewFiles:
    """An extract's files not yet processed for a target lake folder, identified by path and size."""

    def __init__(self, warehouse: Warehouse, extract: str, folder: str):
        self._extracts = warehouse.extracts
        self._extract = extract
        self._seen = Location(warehouse.spark, f"{warehouse.root}/seen_files/{folder}")
        files_df = self._extracts.files(extract)
        if self._seen.exists():
            processed_df = warehouse.spark.read.json(self._seen.uri, files_df.schema)
            files_df = files_df.join(processed_df, files_df.columns, "anti")
        self._files = materialize(files_df)
        # Safe to collect: Spark lists these paths on the driver anyway in order to read them.
        self.paths = [file.path for file in self._files.collect()]

    def days(self) -> list[date]:
        """Return the folder dates of the rows in the new files."""
        return collect_folder_dates(
            self._extracts.read_files(self._extract, self.paths)
        )

    def mark_seen(self) -> None:
        """Mark the files as processed. Call last, so an earlier failure only causes reprocessing."""
        self._files.hint("rebalance").write.json(self._seen.uri, mode="append")


def read_delivery(warehouse: Warehouse, extract: str, folder_date: date) -> DataFrame:
    """Read one date partition of a daily extract.

    If the source is not partitioned by date, read from a partitioned copy in the lake, first
    overwriting the partitions that have new source files.
    """
    extracts = warehouse.extracts
    folder = f"deliveries/{extract}"
    if extracts.is_split_by_day(extract):
        return extracts.delivered_on(extract, [folder_date])
    table = warehouse.table(folder, SCHEMAS[extract], partition_by="folder_date")
    if (new_files := NewFiles(warehouse, extract, folder)).paths:
        staged = table.stage(extracts.delivered_on(extract, new_files.days()))
        table.publish(staged, replacing=staged)
        new_files.mark_seen()
    return table.read([folder_date.isoformat()])


class DeliveryLog:
    """Append-only log of a daily extract, excluding order comments, partitioned by folder month.

    New files are ingested on initialization, and each row is tagged with its `intake` batch number.
    Logged rows are matched by content, so renamed or compacted files do not create duplicates.
    """

    def __init__(self, warehouse: Warehouse, extract: str):
        self.extract = extract
        folder = f"sales_log/{extract}"
        fields = [
            f
            for f in StructType.fromDDL(SCHEMAS[extract])
            if f.name != "order_comments"
        ]
        self._columns = [field.name for field in fields]
        schema = StructType(fields).add("intake", "integer").add("month", "string")
        self.table = warehouse.table(folder, schema, partition_by="month")
        if (new_files := NewFiles(warehouse, extract, folder)).paths:
            self._add(self._not_logged(warehouse, new_files))
            new_files.mark_seen()

    def read(self, watermark: Watermark) -> DataFrame:
        """Return the rows up to and including the watermark."""
        return self.table.read().filter(self.is_within(watermark)).drop("month")

    def added_between(
        self, low_watermark: Watermark | None, high_watermark: Watermark
    ) -> DataFrame:
        """Return the rows added between two watermarks. File statistics let Spark skip older data."""
        return self.read(high_watermark).filter(~self.is_within(low_watermark))

    def with_ids(self, ids_df: DataFrame, watermark: Watermark) -> DataFrame:
        """Return the rows up to the watermark that match an ID in `ids_df`.

        Partitions without a match only have their ID column scanned, and only pages with nearby IDs.
        """
        is_candidate = build_key_range_filter(ids_df) & self.is_within(watermark)
        probe_df = balanced_lookup(
            self.table.read().filter(is_candidate), ids_df, ids_df.columns, "semi"
        )
        candidates_df = self.table.read(
            get_affected_partitions(probe_df, self.table)
        ).filter(is_candidate)
        matched_df = balanced_lookup(candidates_df, ids_df, ids_df.columns, "semi")
        return materialize(matched_df.select(*self._columns, "intake"))

    def is_within(self, watermark: Watermark | None) -> Column:
        if watermark is None:
            return lit(False)
        return expr(
            f"intake <= {watermark[self.extract]} AND folder_date <= DATE'{watermark['through']}'"
        )

    def _not_logged(self, warehouse: Warehouse, new_files: NewFiles) -> DataFrame:
        if not self.table.published:
            return warehouse.extracts.read(self.extract).select(self._columns)
        folder_dates = new_files.days()
        logged_df = self.table.read(set(map(month_load, folder_dates))).filter(
            build_date_filter("folder_date", folder_dates)
        )
        source_df = warehouse.extracts.delivered_on(self.extract, folder_dates)
        return source_df.select(self._columns).exceptAll(
            logged_df.select(self._columns)
        )

    def _add(self, df: DataFrame) -> None:
        metadata_columns = {
            "intake": lit(self.table.version + 1),
            "month": month_partition_name("folder_date"),
        }
        staged = self.table.stage(
            df.withColumns(metadata_columns), sort_by=["folder_date", "order_id"]
        )
        self.table.publish(staged)


class SalesLog:
    """The order line and order delivery logs, used by incremental jobs."""

    def __init__(self, warehouse: Warehouse):
        log_factories = (
            partial(DeliveryLog, warehouse, extract) for extract in SALES_EXTRACTS
        )
        self.lines, self.orders = self._logs = run_concurrently(
            warehouse.spark, *log_factories
        )

    def mark(
        self, end_date: date = date.max, after: Watermark | None = None
    ) -> Watermark:
        """Return the current watermark for folders up to `end_date`, never earlier than `after`."""
        max_folder_date = max(end_date.isoformat(), after["through"] if after else "")
        return {
            "through": max_folder_date,
            **{log.extract: log.table.version for log in self._logs},
        }

    def added_between(
        self, low_watermark: Watermark | None, high_watermark: Watermark
    ) -> DataFrame:
        """Return the order_id and folder_date of lines and orders added between two watermarks."""
        added_dfs = (
            log.added_between(low_watermark, high_watermark) for log in self._logs
        )
        return union_all(df.select("order_id", "folder_date") for df in added_dfs)

    def of_touched_orders(
        self, low_watermark: Watermark | None, high_watermark: Watermark
    ) -> tuple[DataFrame, DataFrame]:
        """Return all lines and orders for the order IDs with new rows between two watermarks.

        `new_line` and `new_order` flag whether the row itself was added in that range.
        """
        if low_watermark is None:
            lines_df, orders_df = (log.read(high_watermark) for log in self._logs)
        else:
            order_ids_df = materialize_distinct_keys(
                self.added_between(low_watermark, high_watermark), "order_id"
            )
            lookup_tasks = (
                partial(log.with_ids, order_ids_df, high_watermark)
                for log in self._logs
            )
            lines_df, orders_df = run_concurrently(
                order_ids_df.sparkSession, *lookup_tasks
            )
        return (
            lines_df.withColumn("new_line", ~self.lines.is_within(low_watermark)),
            orders_df.withColumn("new_order", ~self.orders.is_within(low_watermark)),
        )
