"""Test streaming jobs with incremental input, restarts and replayed micro-batches."""

import os
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from sparkmart.plans import fact_repairs
from sparkmart.star.warehouse import Warehouse
from sparkmart.streaming import line_totals, order_matching, star_streams
from tests import awkward
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    stopping_before_publish,
    write_extracts,
)

STREAMED = ("sales_orders", "sales_order_lines", "supplier_changes", "landing_lines")


@pytest.fixture
def source(tmp_path) -> str:
    """Write the edge-case extracts, leaving the streaming sources empty."""
    return write_extracts(
        tmp_path / "source", awkward.TABLES | dict.fromkeys(STREAMED, ())
    )


def split_in_folder_order(extract: str, *fractions: float) -> list[list[tuple]]:
    """Sort an extract by folder date and split it at the given fractions of its row count.

    A split point may fall within a date partition.
    """
    rows = sorted(awkward.TABLES[extract], key=lambda row: row[-1])
    return [
        rows[int(a * len(rows)) : int(b * len(rows))]
        for a, b in pairwise([0, *fractions, 1])
    ]


def drop_last_checkpoint_commit(lake: str) -> None:
    """Simulate a crash after the last batch was processed but before its checkpoint commit."""
    (commits_dir,) = Path(lake).rglob("_stream/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_fact_stream_loads_out_of_order_files_exactly_once(spark, source, lake):
    orders = awkward.TABLES["sales_orders"]
    lines = awkward.TABLES["sales_order_lines"]
    write_extracts(
        source, {"sales_order_lines": lines[:400], "sales_orders": orders[:20]}
    )
    star_streams.stream_fact_load(spark, source, lake)
    drop_last_checkpoint_commit(lake)
    star_streams.stream_fact_load(spark, source, lake)
    write_extracts(source, {"sales_orders": orders[20:]})
    with stopping_before_publish(lambda table: True):
        star_streams.stream_fact_load(spark, source, lake)
    write_extracts(source, {"sales_order_lines": lines[400:]})
    star_streams.stream_fact_load(spark, source, lake)
    mtimes_before = get_data_file_mtimes(lake)

    fact_df = star_streams.stream_fact_load(spark, source, lake)
    assert_matches_sql(fact_df, source, "stream_fact_load")
    assert get_data_file_mtimes(lake) == mtimes_before


def test_small_and_large_batches_use_same_layout_without_rewrites(spark, source, lake):
    def load_and_verify(days: range) -> None:
        orders = [(day, 1, None, None, None, date(2021, 3, day)) for day in days]
        lines = [(day, day, 1, 1, None, None, date(2021, 3, day)) for day in days]
        write_extracts(source, {"sales_orders": orders, "sales_order_lines": lines})
        fact_df = star_streams.stream_fact_load(spark, source, lake)
        assert_matches_sql(fact_df, source, "stream_fact_load")

    for days in (range(1, 3), range(5, 32), range(9, 10)):
        paths_before = Warehouse(spark, source, lake).fact.table.paths()
        load_and_verify(days)
        fact = Warehouse(spark, source, lake).fact
        assert set(paths_before) < set(fact.table.paths()) and fact.monthly_loads == [
            "2021-03"
        ]
    assert fact.days == [date(2021, 3, 9)]

    fact_repairs.compact(fact)
    assert len(fact.table.paths()) == 1
    assert_matches_sql(fact.read_dated(), source, "stream_fact_load")


def test_supplier_history_keys_are_stable_across_replays(spark, source, lake):
    first, *middle, last = awkward.CHANGE_FOLDER_DATES
    for folder_dates in ([first], middle, [last]):
        changes = [
            row for row in awkward.TABLES["supplier_changes"] if row[-1] in folder_dates
        ]
        write_extracts(source, {"supplier_changes": changes})
        history_df = star_streams.stream_supplier_history(spark, source, lake)
        drop_last_checkpoint_commit(lake)
    assert_matches_sql(history_df, source, "stream_supplier_history")


def test_landed_files_are_counted_once(spark, source, lake):
    lines = awkward.TABLES["landing_lines"]
    write_extracts(
        source, {"landing_lines": [row for row in lines if "/1.csv" in row[0]]}
    )
    line_totals.stream_landed_line_totals(spark, source, lake)
    drop_last_checkpoint_commit(lake)
    write_extracts(
        source, {"landing_lines": [row for row in lines if "/1.csv" not in row[0]]}
    )
    with stopping_before_publish(lambda table: "summaries" in table.root):
        line_totals.stream_landed_line_totals(spark, source, lake)

    totals_df = line_totals.stream_landed_line_totals(spark, source, lake)
    assert_matches_sql(totals_df, source, "stream_landed_line_totals")
    rejected_df = line_totals.rejected_lines(Warehouse(spark, source, lake)).read()
    assert rejected_df.filter("file_path_date IS NOT NULL").count() == sum(
        row.rejected_lines for row in totals_df.collect()
    )


def test_deduplicates_across_batches_and_keeps_late_rows(spark, source, lake):
    first, second, third, fourth = split_in_folder_order(
        "sales_order_lines", 0.3, 0.55, 0.8
    )
    for lines in (first, second):
        write_extracts(source, {"sales_order_lines": lines})
        line_totals.stream_daily_line_totals(spark, source, lake)
    drop_last_checkpoint_commit(lake)
    write_extracts(source, {"sales_order_lines": [second[-1], *third]})
    with stopping_before_publish(lambda table: "summaries" in table.root):
        line_totals.stream_daily_line_totals(spark, source, lake)
    write_extracts(source, {"sales_order_lines": [third[-1], *fourth]})

    totals_df = line_totals.stream_daily_line_totals(spark, source, lake)
    assert_matches_sql(totals_df, source, "stream_daily_line_totals")
    late_df = line_totals.late_lines(Warehouse(spark, source, lake)).read()
    assert late_df.count() == sum(row.late_lines for row in totals_df.collect()) > 0


def test_totals_are_independent_of_file_order_and_mtime(spark, source, lake):
    oldest, middle, newest = split_in_folder_order("sales_order_lines", 0.3, 0.6)
    for lines in (newest, middle):
        write_extracts(source, {"sales_order_lines": lines})
    line_totals.stream_daily_line_totals(spark, source, lake, files_per_batch=1)
    existing_files = get_data_file_mtimes(source)
    write_extracts(source, {"sales_order_lines": oldest + newest[:9]})
    for file in get_data_file_mtimes(source).keys() - existing_files:
        os.utime(file, (10**9, 10**9))

    totals_df = line_totals.stream_daily_line_totals(spark, source, lake)
    assert_matches_sql(totals_df, source, "stream_daily_line_totals")


def test_raises_on_new_files_after_feeds_end(spark, source, lake):
    write_extracts(
        source, {"sales_orders": [(1, 1, None, None, None, date(2021, 3, 1))]}
    )
    order_matching.stream_order_line_match(spark, source, lake)
    write_extracts(
        source, {"sales_order_lines": [(1, 1, 1, 1, None, None, date(2021, 3, 2))]}
    )
    with pytest.raises(Exception, match="FeedsEndedError"):
        order_matching.stream_order_line_match(spark, source, lake)


@pytest.mark.parametrize(
    "line_cuts, order_cuts",
    [((0.3, 0.5), (0.35, 0.5)), ((0.6, 1), (0, 0.45)), ((0, 0.45), (0.6, 1))],
    ids=["in step", "lines ahead", "orders ahead"],
)
def test_matches_are_independent_of_batch_boundaries(
    spark, source, lake, line_cuts, order_cuts
):
    batches = zip(
        split_in_folder_order("sales_order_lines", *line_cuts),
        split_in_folder_order("sales_orders", *order_cuts),
        strict=True,
    )
    for lines, orders in batches:
        write_extracts(source, {"sales_order_lines": lines, "sales_orders": orders})
        order_matching.stream_order_line_match(spark, source, lake, feeds_ended=False)
        drop_last_checkpoint_commit(lake)
    with stopping_before_publish(lambda table: "held" in table.root):
        order_matching.stream_order_line_match(spark, source, lake)

    matches_df = order_matching.stream_order_line_match(spark, source, lake)
    assert_matches_sql(matches_df, source, "stream_order_line_match")


@pytest.mark.parametrize(
    "job",
    [
        star_streams.stream_fact_load,
        line_totals.stream_daily_line_totals,
        order_matching.stream_order_line_match,
    ],
)
def test_processes_backlog_in_multiple_batches(spark, tmp_path, lake, job):
    source = tmp_path / "source"
    halves = {
        name: split_in_folder_order(name, 0.5)
        for name in ("sales_orders", "sales_order_lines")
    }
    write_extracts(source, awkward.TABLES | {name: halves[name][0] for name in halves})
    write_extracts(source, {name: halves[name][1] for name in halves})

    assert_matches_sql(
        job(spark, str(source), lake, files_per_batch=1), source, job.__name__
    )
    assert len(list(Path(lake).rglob("_stream/commits/[0-9]"))) == 2


def test_evicts_expired_rows_from_join_state(spark, small_dir, lake):
    order_matching.stream_order_line_match(spark, small_dir, lake, feeds_ended=False)
    state_rows = (
        order_matching.OrderLineMatcher(Warehouse(spark, small_dir, lake))
        .held.read()
        .collect()
    )
    days = {row.line_folder_date or row.order_folder_date for row in state_rows}
    assert days and max(days) - min(days) <= timedelta(21)
