"""Join the order line stream to the order stream.

Spark's stream-stream join keeps all rows of an order id in one task's state, and emits unmatched
lines only when newer data arrives. Here pending rows are stored in the lake and joined per
micro-batch instead, so hot keys are salted as in any other join and state can be flushed when the
feeds end.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, isnotnull, lit, when

from sparkmart.operators.grouping import union_all
from sparkmart.operators.skew import find_hot_values, salted_join
from sparkmart.session import run_concurrently
from sparkmart.star.warehouse import Warehouse
from sparkmart.streaming.batches import process_available_batches, store_batch

# A line and an order match if their folder dates are at most this far apart, in either direction.
MATCH_WINDOW = timedelta(days=7)

MATCHES_SCHEMA = """
    order_line_id bigint, order_id bigint, quantity int, line_folder_date date, matched boolean,
    customer_id bigint, order_date date, order_folder_date date, batch string"""
# Lines and orders share one table: a row has either a line_folder_date or an order_folder_date.
PENDING_SCHEMA = """
    order_line_id bigint, order_id bigint, quantity int, line_folder_date date,
    customer_id bigint, order_date date, order_folder_date date"""

LINE_COLUMNS = ("order_line_id", "order_id", "quantity", "line_folder_date")
ORDER_COLUMNS = ("customer_id", "order_date", "order_folder_date")


class FeedsEndedError(RuntimeError):
    """Raised when files arrive after the feeds were declared ended. The files are not ingested."""


def stream_order_line_match(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    files_per_batch: int | None = None,
    feeds_ended: bool = True,
) -> DataFrame:
    """Left join incoming order lines to orders delivered within a week of them.

    Each feed must arrive in folder order, but one may run ahead of the other. A match is emitted as
    soon as both rows have arrived, and an unmatched line once no matching order can arrive. Pass
    `feeds_ended=False` while more data is expected; otherwise pending lines are flushed too, and
    later files are rejected because they might have matched those lines.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    matcher = OrderLineMatcher(warehouse)
    lines = warehouse.extracts.stream("sales_order_lines", files_per_batch)
    orders = warehouse.extracts.stream("sales_orders", files_per_batch)
    combined_stream = union_all(
        [
            lines.withColumnRenamed("folder_date", "line_folder_date").select(
                *LINE_COLUMNS
            ),
            orders.withColumnRenamed("folder_date", "order_folder_date").select(
                "order_id", *ORDER_COLUMNS
            ),
        ]
    )
    process_available_batches(combined_stream, matcher.held, matcher.match_batch)
    if feeds_ended:
        matcher.give_up_waiting()
    return matcher.matches.read().drop("batch")


class OrderLineMatcher:
    """Micro-batch join backed by an output table and a state table of rows that may still match."""

    def __init__(self, warehouse: Warehouse):
        self.matches = warehouse.table(
            "matching/order_line_matches", MATCHES_SCHEMA, "batch"
        )
        self.held = warehouse.table("matching/held_rows", PENDING_SCHEMA)

    def match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit new matches and expired unmatched lines, and keep pending rows in state."""
        if self.held.notes.get("ended"):
            raise FeedsEndedError(
                f"{self.matches.root} is final; later files need a new lake"
            )
        latest_line_folder, latest_order_folder = self._newest_folders(batch_df)
        # Lines on or after this date may still match a future order.
        line_cutoff = _match_window_start(latest_order_folder)
        # Retain orders to match future lines and to detect pending lines that already matched.
        order_cutoff = _match_window_start(min(line_cutoff, latest_line_folder))

        rows = union_all([self.held.read(), batch_df.withColumn("is_new", lit(True))])
        is_pending = expr(f"line_folder_date >= DATE'{line_cutoff}'")
        results = _build_match_results(rows, given_up=~is_pending)
        next_state = rows.filter(
            is_pending | expr(f"order_folder_date >= DATE'{order_cutoff}'")
        )
        _, staged = run_concurrently(
            rows.sparkSession,
            lambda: store_batch(self.matches, results, batch_id),
            lambda: self.held.stage(next_state.drop("is_new")),
        )
        self.held.publish(
            staged,
            replacing=self.held.partitions,
            last_batch=batch_id,
            newest_folders=[
                latest_line_folder.isoformat(),
                latest_order_folder.isoformat(),
            ],
        )

    def give_up_waiting(self) -> None:
        """Emit the pending lines that never matched and clear the join state."""
        if not self.held.partitions:
            return
        rows = self.held.read().withColumn("is_new", lit(False))
        unmatched = _build_match_results(rows, given_up=lit(True))
        store_batch(self.matches, unmatched, f"{self.held.notes['last_batch']}-end")
        self.held.publish({}, replacing=self.held.partitions, ended=True)

    def _newest_folders(self, batch_df: DataFrame) -> list[date]:
        """Return the latest folder dates of the line and order feeds, including this batch."""
        stored_dates = self.held.notes.get("newest_folders", [date.min.isoformat()] * 2)
        batch_dates = batch_df.agg(
            F.max("line_folder_date"), F.max("order_folder_date")
        ).first()
        return [
            max(date.fromisoformat(stored_date), batch_date or date.min)
            for stored_date, batch_date in zip(stored_dates, batch_dates, strict=True)
        ]


def _build_match_results(rows: DataFrame, given_up: Column) -> DataFrame:
    """Return matches where either side is new, plus unmatched lines where `given_up` is true."""
    lines = rows.filter("line_folder_date IS NOT NULL").select(*LINE_COLUMNS, "is_new")
    orders = rows.filter("order_folder_date IS NOT NULL").selectExpr(
        "order_id", *ORDER_COLUMNS, "is_new AS order_is_new"
    )
    is_matched = isnotnull("order_folder_date")
    return (
        _join_orders_in_window(lines, orders)
        .filter(when(is_matched, expr("is_new OR order_is_new")).otherwise(given_up))
        .select(*LINE_COLUMNS, is_matched.alias("matched"), *ORDER_COLUMNS)
    )


def _join_orders_in_window(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join lines to orders within the match window, salting hot keys."""
    left_hot, right_hot = find_hot_values(
        lines.select("order_id"), orders.select("order_id")
    )
    in_window = (
        F.abs(datediff("line_folder_date", "order_folder_date")) <= MATCH_WINDOW.days
    )
    if not right_hot:
        return salted_join(
            lines, orders, ["order_id"], "left", left_hot, also=in_window
        )
    # A left join cannot salt right-side hot keys, so unmatched lines need a separate anti join.
    matched = salted_join(
        lines, orders, ["order_id"], "inner", left_hot, right_hot, also=in_window
    )
    order_days = orders.select("order_id", "order_folder_date").distinct()
    unmatched = salted_join(
        lines, order_days, ["order_id"], "anti", left_hot, also=in_window
    )
    return union_all([matched, unmatched])


def _match_window_start(day: date) -> date:
    return max(day, date.min + MATCH_WINDOW) - MATCH_WINDOW
