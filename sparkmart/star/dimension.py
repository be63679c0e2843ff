"""A dimension table stored as numbered, append-only batches with dense surrogate keys."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from sparkmart.functions.dates import build_date_filter
from sparkmart.operators.grouping import aggregate_for_skew_join, union_all
from sparkmart.operators.history import periods_by_key
from sparkmart.operators.ordering import add_row_numbers_and_count
from sparkmart.sources.extracts import count_rows_per_folder
from sparkmart.sources.lake import AlreadyLoadedError, Table

# The effective date assigned to members of the initial extract.
INITIAL_VALID_FROM = date(2013, 1, 1)

# Number of change folders keyed and written per step. An interrupted run loses at most one step.
FOLDERS_PER_STEP = 32

# Change feeds: a typed extract or landed text files. Both can have a folder for the same date.
EXTRACT, LANDED = "extract", "landed"


@dataclass(frozen=True)
class DimensionSpec:
    """`key` is the surrogate key; `member` is the business key shared by a member's versions."""

    name: str
    key: str
    member: str
    schema: str


class ChangeBatch(NamedTuple):
    """Source metadata for an incremental batch. `folder` is an ISO-formatted date."""

    number: int
    feed: str
    folder: str
    rows: int


class Dimension:
    """Batch 01 is the initial extract. Later batches add versions and continue the key sequence."""

    def __init__(self, spark: SparkSession, root: str, spec: DimensionSpec):
        self.spec = spec
        self.table = Table(
            spark, root, f"{spec.schema}, batch string", partition_by="batch"
        )
        self.columns = self.table.schema.fieldNames()[:-1]

    @property
    def batches(self) -> list[int]:
        return sorted(map(int, self.table.partitions))

    @property
    def change_batches(self) -> list[ChangeBatch]:
        return [
            ChangeBatch(*batch) for batch in self.table.notes.get("change_batches", ())
        ]

    def batches_of(self, day: date) -> list[int]:
        """Return the numbers of the batches loaded from the change folders for `day`."""
        return [
            batch.number
            for batch in self.change_batches
            if batch.folder == day.isoformat()
        ]

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the stored versions from the given batches, or from all batches by default."""
        return self.read_numbered(batches).drop("batch_number")

    def read_numbered(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the stored versions with their batch_number.

        Columns are resolved by name against the declared schema, so batches written with narrower
        integer types or a different column order can be read as one table.
        """
        partitions = None if batches is None else map(batch_folder, batches)
        return self.table.read(partitions).selectExpr(
            *self.columns, "int(batch) AS batch_number"
        )

    def known_on(self, day: date) -> DataFrame:
        """Read the stored versions as of `day`, excluding later change folders."""
        later = {
            batch.number
            for batch in self.change_batches
            if batch.folder > day.isoformat()
        }
        return self.read(batch for batch in self.batches if batch not in later)

    def with_known_from(self, feed: str) -> DataFrame:
        """Read each version with `known_from`, the feed's latest folder date as of its batch."""
        folders = {b.number: b.folder for b in self.change_batches if b.feed == feed}
        running_max = accumulate(
            (folders.get(batch, str(date.min)) for batch in self.batches), max
        )
        return self._dated(
            dict(zip(self.batches, running_max, strict=True)), "known_from"
        )

    def history(self, known_on: date = date.max) -> DataFrame:
        """Return SCD Type 2 versions with validity periods, excluding folders after `known_on`."""
        versions = self.known_on(known_on)
        return periods_by_key(
            versions, self.spec.member, self.spec.key, self.highest_key()
        )

    def first_keys(self, versions: DataFrame | None = None) -> DataFrame:
        """Return each member with its first surrogate key, so that lookup joins never fan out.

        Pass the stored `versions` of a subset of members to limit the result to those members.
        """
        business_key = self.spec.member
        surrogate_key = self.spec.key
        versions = self.read() if versions is None else versions
        if self.batches == [1]:
            return versions.select(business_key, surrogate_key)
        return aggregate_for_skew_join(
            versions, [business_key], F.min(surrogate_key).alias(surrogate_key)
        )

    def highest_key(self) -> int:
        """Return the maximum surrogate key, which equals the version count, or 0 if empty."""
        batch_count, max_key = self.table.notes.get("highest_key", (0, 0))
        if batch_count == len(self.batches):
            return max_key
        # The recorded maximum is stale because another tool has added a batch.
        return self.read().agg(F.max(self.spec.key)).first()[0] or 0

    def load_first_batch(self, members: DataFrame) -> None:
        """Write batch 01 from one row per member, assigning keys 1..n in business key order."""
        self.require_empty()
        self.append_batch(members)

    def require_empty(self) -> None:
        if self.table.published:
            raise AlreadyLoadedError(f"{self.table.root} already holds its first batch")

    def append_batch(self, members: DataFrame) -> int:
        """Append one row per new member in business key order and return the new batch number."""
        batch = len(self.batches) + 1
        max_key = self.highest_key()
        keyed, count = add_row_numbers_and_count(
            members, [self.spec.member], self.spec.key, max_key + 1
        )
        staged = self.table.stage_partition(
            keyed.select(*self.columns), batch_folder(batch)
        )
        self.table.publish(staged, highest_key=(batch, max_key + count))
        return batch

    def append_changes(
        self,
        changes: DataFrame,
        order_by: Sequence[str],
        folders_per_step: int = FOLDERS_PER_STEP,
        feed: str = EXTRACT,
        delivered: Mapping[date, int] | None = None,
    ) -> None:
        """Append one batch for each folder_date in `changes` that has unapplied rows.

        Surrogate keys are assigned by folder, then business key, then `order_by`. Late-arriving
        rows in an applied folder go into a new batch, so existing keys never change. Pass the row
        counts per folder as `delivered` if they have already been computed.
        """
        if not self.table.published:
            raise RuntimeError(
                f"{self.table.root} needs its first batch before any changes"
            )
        applied_counts = Counter()
        for batch in self.change_batches:
            applied_counts[batch.feed, date.fromisoformat(batch.folder)] += batch.rows
        delivered = count_rows_per_folder(changes) if delivered is None else delivered
        new_counts = {
            day: total - applied_counts[feed, day] for day, total in delivered.items()
        }
        for days in batched(
            sorted(day for day in new_counts if new_counts[day] > 0), folders_per_step
        ):
            new_batches = [
                ChangeBatch(number, feed, day.isoformat(), new_counts[day])
                for number, day in enumerate(days, len(self.batches) + 1)
            ]
            pending = self._not_stored(
                changes.filter(build_date_filter("folder_date", days)),
                order_by,
                new_batches,
            )
            max_key = self.highest_key()
            sort_columns = ["folder_date", self.spec.member, *order_by]
            keyed, count = add_row_numbers_and_count(
                pending, sort_columns, self.spec.key, max_key + 1
            )
            entries = ", ".join(
                f"DATE'{b.folder}', '{batch_folder(b.number)}'" for b in new_batches
            )
            versions = keyed.selectExpr(
                *self.columns, f"map({entries})[folder_date] AS batch"
            )
            self.table.publish(
                self.table.stage(versions, sort_by=[self.spec.key], shuffle=False),
                change_batches=[*self.change_batches, *new_batches],
                highest_key=(new_batches[-1].number, max_key + count),
            )

    def _not_stored(
        self,
        changes: DataFrame,
        order_by: Sequence[str],
        new_batches: Sequence[ChangeBatch],
    ) -> DataFrame:
        """Subtract versions already loaded from the same folder, with EXCEPT ALL semantics."""
        sources = {(batch.feed, batch.folder) for batch in new_batches}
        prior_batch_dates = {
            b.number: b.folder
            for b in self.change_batches
            if (b.feed, b.folder) in sources
        }
        if not prior_batch_dates:
            return changes
        existing = self._dated(prior_batch_dates, "folder_date").drop(self.spec.key)
        has_prior_batch = build_date_filter(
            "folder_date", map(date.fromisoformat, prior_batch_dates.values())
        )
        incoming = changes.filter(has_prior_batch).withColumn("surplus", lit(1))
        sort_aggs = (
            F.max(name).alias(name) for name in order_by if name not in existing.columns
        )
        late_changes = (
            union_all([incoming, existing.withColumn("surplus", lit(-1))])
            .groupBy(existing.columns)
            .agg(F.sum("surplus").alias("surplus"), *sort_aggs)
            .filter("surplus > 0")
            .withColumn("surplus", expr("explode(sequence(1, surplus))"))
        )
        return union_all([changes.filter(~has_prior_batch), late_changes])

    def _dated(self, batch_dates: Mapping[int, str], column_name: str) -> DataFrame:
        """Read the batches in `batch_dates`, adding each batch's date as `column_name`."""
        entries = ", ".join(
            f"{batch}, DATE'{day}'" for batch, day in batch_dates.items()
        )
        date_expr = f"map({entries})[batch_number] AS {column_name}"
        return self.read_numbered(batch_dates).selectExpr(*self.columns, date_expr)


def batch_folder(batch: int) -> str:
    return f"{batch:02d}"
