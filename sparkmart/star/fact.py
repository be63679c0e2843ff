"""The sales fact table and its partition layout.

    load=initial-2020-12   history up to a cutoff date, by order month; rows have no folder date
    load=2021-04-19        one daily load
    load=2021-04           a month of daily loads, compacted into a few files
    load=late-2021-04      lines that arrived separately from their order, by its folder's month

A daily partition, even an empty one, overrides that day's rows in the monthly partition, so a day
can be reloaded after compaction without rewriting its month. Late-arriving lines are not part of
a daily load and are preserved when their day is reloaded.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from sparkmart.functions.dates import (
    date_key_to_date,
    month_partition_name,
    build_date_filter,
)
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.grouping import union_all
from sparkmart.operators.merge import get_affected_partitions
from sparkmart.sources.lake import AlreadyLoadedError, PartitionFolders, Table

PATH_DATE = "sales_order_path_date"

FACT_COLUMNS = {
    "customer_key": "bigint",
    "order_date_key": "int",
    "stock_item_key": "bigint",
    "supplier_key": "bigint",
    "order_id": "bigint",
    "order_line_id": "bigint",
    "sales_order_quantity": "int",
    "sales_order_unit_price": "decimal(18,2)",
}
FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()
)
# Load metadata columns, stored only when they cannot be derived from the partition name.
LOAD_SCHEMA = f"{PATH_DATE} date, days_late int, load string"

INITIAL_PREFIX = "initial-"
LATE_PREFIX = "late-"
_DAY_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}")
_MONTH_PATTERN = re.compile(r"\d{4}-\d{2}")


class SalesFact:
    """A fact table with one row per order and order line, and surrogate keys to four dimensions."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(
            spark, root, f"{FACT_SCHEMA}, {LOAD_SCHEMA}", partition_by="load"
        )

    @property
    def initial_through(self) -> date | None:
        """The last folder date included in the initial load."""
        day = self.table.notes.get("initial_through")
        return date.fromisoformat(day) if day else None

    @property
    def initial_sources(self) -> dict[date, int]:
        """The number of orders and lines that the initial load read from each source folder."""
        counts = self.table.notes.get("initial_sources", {})
        return {date.fromisoformat(day): count for day, count in counts.items()}

    @property
    def initial_loads(self) -> list[str]:
        return [
            load for load in self.table.partitions if load.startswith(INITIAL_PREFIX)
        ]

    @property
    def days(self) -> list[date]:
        """The dates that have a daily partition."""
        return [
            date.fromisoformat(load)
            for load in filter(_DAY_PATTERN.fullmatch, self.table.partitions)
        ]

    @property
    def monthly_loads(self) -> list[str]:
        return list(filter(_MONTH_PATTERN.fullmatch, self.table.partitions))

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read the fact columns from the given loads, or from all loads by default."""
        return self.read_with_load(loads).select(*FACT_COLUMNS)

    def read_ordered(self, start_key: int | None, end_key: int | None) -> DataFrame:
        """Read an inclusive order date key range, without listing initial partitions outside it."""
        if start_key is None or end_key is None:
            return self.read([])
        months = (
            divmod(month, 100) for month in range(start_key // 100, end_key // 100 + 1)
        )
        in_range = {f"{INITIAL_PREFIX}{year:04d}-{month:02d}" for year, month in months}
        rows = self.read(
            in_range.union(self.table.partitions) - (set(self.initial_loads) - in_range)
        )
        return rows.filter(col("order_date_key").between(start_key, end_key))

    def read_dated(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the fact columns and source folder date, optionally filtered to `days`."""
        if days is None:
            return self.read_with_load().select(*FACT_COLUMNS, PATH_DATE)
        months = {month_load(day) for day in days}
        loads = [
            *map(date.isoformat, days),
            *months,
            *(LATE_PREFIX + month for month in months),
        ]
        rows = self.read_with_load(loads).filter(build_date_filter(PATH_DATE, days))
        return rows.select(*FACT_COLUMNS, PATH_DATE)

    def read_with_load(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read the fact and load metadata columns. A folder date filter prunes daily partitions."""
        existing = set(self.table.partitions)
        loads = sorted(existing if loads is None else existing.intersection(loads))
        dfs = [self.table.read(load for load in loads if load.startswith(LATE_PREFIX))]
        if initial := [load for load in loads if load.startswith(INITIAL_PREFIX)]:
            dfs.append(
                self.table.read(initial).withColumn(PATH_DATE, lit(None).cast("date"))
            )
        if days := list(filter(_DAY_PATTERN.fullmatch, loads)):
            dfs.append(
                self.table.read(days).withColumn(PATH_DATE, col("load").cast("date"))
            )
        if months := list(filter(_MONTH_PATTERN.fullmatch, loads)):
            reloaded_days = (day for day in self.days if month_load(day) in months)
            dfs.append(
                self.table.read(months).filter(
                    ~build_date_filter(PATH_DATE, reloaded_days)
                )
            )
        return union_all(dfs)

    def require_empty(self) -> None:
        if self.table.published:
            raise AlreadyLoadedError(f"{self.table.root} has already been loaded")

    def replace_all(
        self, rows: DataFrame, through: date | None, source_counts: Mapping[date, int]
    ) -> None:
        """Replace all loads with a new initial load, keeping them until it is fully written."""
        self.table.publish(
            self._stage_initial(rows),
            replacing=self.table.partitions,
            initial_through=through.isoformat() if through else None,
            initial_sources=_key_by_iso_date(source_counts),
            days_in_months=[],
        )

    def replace_initial_orders(
        self, rows: DataFrame, order_ids: DataFrame, source_counts: Mapping[date, int]
    ) -> None:
        """Replace these orders in the initial load with `rows`, rewriting only affected months."""
        order_ids = broadcast_if_small(order_ids)
        matched = self.table.read(self.initial_loads).join(
            order_ids, "order_id", "semi"
        )
        affected_months = get_affected_partitions(matched, self.table)
        unchanged = self.read(affected_months).join(order_ids, "order_id", "anti")
        self.table.publish(
            self._stage_initial(unchanged.unionByName(rows)),
            replacing=affected_months,
            initial_sources=_key_by_iso_date({**self.initial_sources, **source_counts}),
        )

    def replace_days(self, rows: DataFrame, days: Sequence[date], **notes: Any) -> None:
        """Overwrite the partitions for `days`. A day without rows gets an empty partition."""
        self.require_after_initial(days)
        loads = [day.isoformat() for day in days]
        if len(loads) == 1:
            staged = self.table.stage_partition(rows.select(*FACT_COLUMNS), loads[0])
        else:
            staged = self.table.stage(
                rows.selectExpr(*FACT_COLUMNS, f"{PATH_DATE} AS load")
            )
        self.table.publish(
            {load: staged.get(load, []) for load in loads}, loads, **notes
        )

    def add_days_to_months(
        self, rows: DataFrame, days: Sequence[date], **notes: Any
    ) -> None:
        """Append days not yet loaded to their monthly partitions without rewriting any data."""
        if len(self.not_loaded(days)) < len(days):
            raise AlreadyLoadedError(
                f"{self.table.root} holds some of these days already"
            )
        compacted_days = self._days_in_months_with(map(date.isoformat, days))
        self.table.publish(
            self.stage_months(rows), days_in_months=compacted_days, **notes
        )

    def scattered_loads(self) -> list[str]:
        """Return the daily and monthly loads of months not compacted into one monthly folder."""
        months = set(map(month_load, self.days))
        fragmented = (
            m
            for m in self.monthly_loads
            if m in months or len(self.table.paths([m])) > 1
        )
        return [*map(date.isoformat, self.days), *fragmented]

    def stage_months(self, rows: DataFrame) -> PartitionFolders:
        """Stage rows in monthly partitions, sorted by folder date to enable data skipping."""
        monthly = rows.select(
            *FACT_COLUMNS, PATH_DATE, month_partition_name(PATH_DATE).alias("load")
        )
        return self.table.stage(monthly, sort_by=[PATH_DATE])

    def replace_by_months(self, staged: PartitionFolders, loads: Sequence[str]) -> None:
        """Replace the given daily and monthly loads with the staged monthly partitions."""
        compacted_days = self._days_in_months_with(
            filter(_DAY_PATTERN.fullmatch, loads)
        )
        self.table.publish(staged, replacing=loads, days_in_months=compacted_days)

    def add_late(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append late-arriving rows with their folder date and days_late; return them as stored."""
        load = concat(lit(LATE_PREFIX), month_partition_name(PATH_DATE)).alias("load")
        late_rows = rows.select(*FACT_COLUMNS, PATH_DATE, "days_late", load)
        staged = self.table.stage(late_rows, sort_by=[PATH_DATE])
        self.table.publish(staged, **notes)
        return self.table.read_staged(staged).drop("load")

    def rewrite(self, rows: DataFrame, loads: Sequence[str]) -> None:
        """Overwrite `loads` with corrected rows in the schema returned by `read_with_load`."""
        staged = self.table.stage(
            rows.to(self.table.schema), [PATH_DATE, "order_date_key"]
        )
        self.table.publish(staged, replacing=loads)

    def after_initial(self, days: Iterable[date]) -> list[date]:
        """Return the dates in `days` that the initial load does not cover."""
        cutoff = self.initial_through
        return [day for day in days if cutoff is None or day > cutoff]

    def loaded(self, days: Iterable[date]) -> list[date]:
        """Return the dates in `days` already loaded into a daily or monthly partition."""
        completed_loads = {
            *self.table.partitions,
            *self.table.notes.get("days_in_months", ()),
        }
        return [day for day in days if day.isoformat() in completed_loads]

    def not_loaded(self, days: Sequence[date]) -> list[date]:
        """Return the dates in `days` that no load covers yet."""
        return self.after_initial(sorted(set(days) - set(self.loaded(days))))

    def require_after_initial(self, days: Sequence[date]) -> None:
        if len(self.after_initial(days)) < len(days):
            raise AlreadyLoadedError(
                f"The initial load holds the days through {self.initial_through}; "
                f"loading {min(days)} would count its sales twice"
            )

    def _stage_initial(self, rows: DataFrame) -> PartitionFolders:
        load = concat(
            lit(INITIAL_PREFIX),
            month_partition_name(date_key_to_date("order_date_key")),
        )
        monthly = rows.select(*FACT_COLUMNS, load.alias("load"))
        return self.table.stage(monthly, sort_by=["order_date_key"])

    def _days_in_months_with(self, days: Iterable[str]) -> list[str]:
        return sorted({*self.table.notes.get("days_in_months", ()), *days})


def month_load(day: date) -> str:
    """Return the name of the monthly partition for `day`."""
    return day.isoformat()[: len("yyyy-MM")]


def _key_by_iso_date(counts: Mapping[date, int]) -> dict[str, int]:
    return {day.isoformat(): count for day, count in counts.items()}
