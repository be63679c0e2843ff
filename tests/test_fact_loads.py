"""Tests for fact loads: reruns, failure recovery, repairs and partition pruning."""

from datetime import date, datetime
from unittest import mock

import pytest

from sparkmart.plans import fact_loads, fact_repairs, fact_upsert, runs, summary
from sparkmart.plans.deliveries import SalesLog, read_delivery
from sparkmart.quality import control_totals
from sparkmart.reports import star_reports
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.lake import AlreadyLoadedError
from sparkmart.sources.sales import Sales
from sparkmart.star import keying
from sparkmart.star.fact import PATH_DATE, SalesFact
from sparkmart.star.keying import FactKeys
from sparkmart.star.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_file_mtimes,
    executed_plans,
    corrupt_files_except,
    stopping_before_publish,
    find_disallowed_operators,
    write_extracts,
)

SUNDAY = date(2021, 4, 18)
MONDAY = date(2021, 4, 19)
DAILY_EXTRACTS = ("sales_orders", "sales_order_lines")


def is_fact(table) -> bool:
    return table.root.endswith("fact_sales")


def open_sales_fact(spark, lake: str) -> SalesFact:
    return SalesFact(spark, f"{lake}/star/fact_sales")


def test_initial_build_resumes_after_failure(spark, awkward_dir, lake):
    with stopping_before_publish(is_fact):
        runs.star_initial_build(spark, awkward_dir, lake)
    customer_files = get_data_file_mtimes(f"{lake}/star/dim_customer")

    report_df = runs.star_initial_build(spark, awkward_dir, lake)
    assert_matches_sql(report_df, awkward_dir, "star_initial_build")
    assert_matches_sql(
        spark.table("fact_sales"), awkward_dir, "fact_sales_initial_load"
    )
    assert get_data_file_mtimes(f"{lake}/star/dim_customer") == customer_files


def test_data_in_initial_load_cannot_be_reloaded(spark, awkward_dir, lake):
    fact_loads.fact_sales_initial_load(spark, awkward_dir, lake)
    with pytest.raises(AlreadyLoadedError):
        fact_loads.fact_sales_initial_load(spark, awkward_dir, lake)
    with pytest.raises(AlreadyLoadedError, match="twice"):
        fact_loads.fact_sales_day_load(spark, awkward_dir, lake, MONDAY)


def test_day_rerun_overwrites_only_its_partition(
    spark, tmp_path, awkward_dir, empty_dir, lake
):
    partial_lines = {"sales_order_lines": awkward.TABLES["sales_order_lines"][::2]}
    incomplete_dir = write_extracts(
        tmp_path / "incomplete", awkward.TABLES | partial_lines
    )
    partial_rows = to_multiset(
        fact_loads.fact_sales_day_load(spark, incomplete_dir, lake, MONDAY)
    )
    sunday_rows = to_multiset(
        fact_loads.fact_sales_day_load(spark, awkward_dir, lake, SUNDAY)
    )
    sunday_paths = open_sales_fact(spark, lake).table.paths([str(SUNDAY)])

    with stopping_before_publish(is_fact):
        fact_loads.fact_sales_day_load(spark, awkward_dir, lake, MONDAY)
    assert (
        to_multiset(open_sales_fact(spark, lake).read()) == sunday_rows + partial_rows
    )

    monday_df = fact_loads.fact_sales_day_load(spark, awkward_dir, lake, MONDAY)
    assert_matches_sql(monday_df, awkward_dir, "fact_sales_day_load")
    assert to_multiset(
        open_sales_fact(spark, lake).read()
    ) == sunday_rows + to_multiset(monday_df)

    fact_loads.fact_sales_day_load(spark, empty_dir, lake, MONDAY)
    assert to_multiset(open_sales_fact(spark, lake).read()) == sunday_rows
    assert open_sales_fact(spark, lake).table.paths([str(SUNDAY)]) == sunday_paths


def test_day_load_prunes_source_partitions(spark, tmp_path, awkward_dir):
    for name in DAILY_EXTRACTS:
        writer = (
            Extracts(spark, awkward_dir).read(name).write.partitionBy("folder_date")
        )
        writer.parquet(str(tmp_path / f"{name}.parquet"))
    corrupt_files_except(tmp_path, f"folder_date={MONDAY}")
    other_tables = {
        name: rows
        for name, rows in awkward.TABLES.items()
        if name not in DAILY_EXTRACTS
    }
    loaded_df = fact_loads.fact_sales_day_load(
        spark, write_extracts(tmp_path, other_tables)
    )
    assert_matches_sql(loaded_df, awkward_dir, "fact_sales_day_load")
    orders_df = read_delivery(Warehouse(spark, str(tmp_path)), "sales_orders", MONDAY)
    assert {order.folder_date for order in orders_df.collect()} == {MONDAY}


def test_folder_date_filter_prunes_fact_partitions(spark, awkward_dir, lake):
    fact_loads.fact_sales_all_loads(spark, awkward_dir, lake)
    corrupt_files_except(lake, f"load={MONDAY}")
    monday_df = spark.sql(
        f"SELECT * FROM fact_sales_all_loads WHERE {PATH_DATE} = DATE'{MONDAY}'"
    )
    assert_matches_sql(monday_df.drop(PATH_DATE), awkward_dir, "fact_sales_day_load")


def test_daily_run_resumes_between_steps_and_ignores_later_data(
    spark, awkward_dir, lake
):
    with stopping_before_publish(is_fact):
        runs.warehouse_daily_run(spark, awkward_dir, lake)
    supplier_files = get_data_file_mtimes(f"{lake}/star/dim_supplier")
    report_df = runs.warehouse_daily_run(spark, awkward_dir, lake)
    assert_matches_sql(report_df, awkward_dir, "warehouse_daily_run")
    assert get_data_file_mtimes(f"{lake}/star/dim_supplier") == supplier_files

    day_without_changes = date(2021, 12, 31)
    assert not runs.warehouse_daily_run(
        spark, awkward_dir, lake, day_without_changes
    ).isEmpty()
    assert to_multiset(
        runs.warehouse_daily_run(spark, awkward_dir, lake)
    ) == to_multiset(report_df)


def test_backfill_resumes_and_preserves_other_partitions(spark, awkward_dir, lake):
    fact_loads.fact_sales_day_load(spark, awkward_dir, lake, date(2022, 1, 1))
    with stopping_before_publish(lambda table: str(MONDAY) in table.partitions):
        fact_loads.fact_sales_backfill(spark, awkward_dir, lake)
    published_paths = set(open_sales_fact(spark, lake).table.paths())
    assert len(published_paths) > 1

    report_df = fact_loads.fact_sales_backfill(spark, awkward_dir, lake)
    assert_matches_sql(report_df, awkward_dir, "fact_sales_backfill")
    assert published_paths < set(open_sales_fact(spark, lake).table.paths())


def test_landed_fact_load_is_idempotent(spark, awkward_dir, lake):
    for _ in range(2):
        fact_loads.landed_fact_load(spark, awkward_dir, lake)
    assert_matches_sql(
        open_sales_fact(spark, lake).read_dated(), awkward_dir, "landed_fact_load"
    )


def test_late_lines_are_added_once_without_duplicating_initial_load(
    spark, awkward_dir, lake
):
    rows_before = to_multiset(fact_loads.fact_sales_all_loads(spark, awkward_dir, lake))
    added_rows = to_multiset(
        fact_repairs.fact_late_line_repair(spark, awkward_dir, lake).drop("days_late")
    )
    assert (
        added_rows
        and fact_repairs.fact_late_line_repair(spark, awkward_dir, lake).isEmpty()
    )

    fact = open_sales_fact(spark, lake)
    assert to_multiset(fact.read_dated()) == rows_before + added_rows
    assert to_multiset(fact.read()) <= to_multiset(
        fact_loads.fact_sales_initial_load(spark, awkward_dir)
    )


def test_control_totals_detect_sales_dropped_by_daily_loads(spark, awkward_dir, lake):
    loaded_count = fact_loads.fact_sales_all_loads(spark, awkward_dir, lake).count()
    months = control_totals.fact_control_totals(spark, awkward_dir, lake).collect()
    assert sum(month.fact_rows for month in months) == loaded_count
    assert {month.balanced for month in months} == {True, False}
    assert all(
        month.balanced == (month.fact_rows == month.source_rows) for month in months
    )


def test_rekeying_changes_only_supplier_keys_and_is_idempotent(
    spark, awkward_dir, lake
):
    fact_loads.fact_sales_all_loads(
        spark, awkward_dir, lake, first_daily_load=date(2020, 1, 1)
    )
    fact_repairs.fact_late_line_repair(spark, awkward_dir, lake)
    fact_repairs.fact_folder_compaction(spark, awkward_dir, lake)
    fact_loads.fact_sales_day_load(spark, awkward_dir, lake, MONDAY)
    before_df = open_sales_fact(spark, lake).read_with_load()

    changes_df = fact_repairs.fact_supplier_rekey(spark, awkward_dir, lake)
    after_df = open_sales_fact(spark, lake).read_with_load()
    assert to_multiset(after_df.drop("supplier_key")) == to_multiset(
        before_df.drop("supplier_key")
    )
    line_key = ["order_id", "order_line_id", "order_date_key"]
    old_rows, new_rows = (
        to_multiset(changes_df.select(*line_key, f"{prefix}_supplier_key"))
        for prefix in ("old", "new")
    )
    assert old_rows
    assert to_multiset(after_df.select(*line_key, "supplier_key")) == (
        to_multiset(before_df.select(*line_key, "supplier_key")) - old_rows + new_rows
    )

    files_before = get_data_file_mtimes(f"{lake}/star")
    assert fact_repairs.fact_supplier_rekey(spark, awkward_dir, lake).isEmpty()
    assert get_data_file_mtimes(f"{lake}/star") == files_before


def test_compaction_preserves_rows_even_if_interrupted(spark, awkward_dir, lake):
    rows_before = to_multiset(fact_loads.fact_sales_all_loads(spark, awkward_dir, lake))
    with stopping_before_publish(is_fact):
        fact_repairs.fact_folder_compaction(spark, awkward_dir, lake)
    assert to_multiset(open_sales_fact(spark, lake).read_dated()) == rows_before

    report_df = fact_repairs.fact_folder_compaction(spark, awkward_dir, lake)
    assert_matches_sql(
        report_df.drop("file_count"), awkward_dir, "monthly_fact_figures"
    )
    fact = open_sales_fact(spark, lake)
    assert to_multiset(fact.read_dated()) == rows_before and not fact.days
    file_count = sum(
        len(get_data_file_mtimes(path)) for path in fact.table.paths(fact.monthly_loads)
    )
    assert sum(row.file_count for row in report_df.collect()) == file_count


def test_day_can_be_reloaded_after_compaction(spark, awkward_dir, empty_dir, lake):
    fact_repairs.fact_folder_compaction(spark, awkward_dir, lake)
    compacted_df = open_sales_fact(spark, lake).read_dated()
    fact_loads.fact_sales_day_load(spark, awkward_dir, lake, SUNDAY)
    fact_loads.fact_sales_day_load(spark, empty_dir, lake, MONDAY)
    expected = to_multiset(compacted_df.filter(compacted_df[PATH_DATE] != MONDAY))
    assert to_multiset(open_sales_fact(spark, lake).read_dated()) == expected

    fact_repairs.fact_folder_compaction(spark, awkward_dir, lake)
    assert to_multiset(open_sales_fact(spark, lake).read_dated()) == expected


def test_compaction_that_loses_rows_is_not_published(spark, awkward_dir, lake):
    fact_loads.fact_sales_day_load(spark, awkward_dir, lake, MONDAY)
    fact = open_sales_fact(spark, lake)
    stage_months = fact.stage_months
    with mock.patch.object(fact, "stage_months", lambda df: stage_months(df.limit(1))):
        with pytest.raises(fact_repairs.CompactionError):
            fact_repairs.compact(fact)
    assert open_sales_fact(spark, lake).days == [MONDAY]


def test_upsert_is_independent_of_delivery_batching(spark, awkward_dir, lake):
    warehouse = Warehouse(spark, awkward_dir, lake)
    keys = FactKeys.first_versions(warehouse)
    fact = fact_upsert.get_current_fact_table(warehouse)
    for cutoff_date in awkward.FOLDER_DATES[2::3]:
        fact_upsert.merge_deliveries(SalesLog(warehouse), keys, fact, cutoff_date)
    fact_upsert.fact_sales_upsert(spark, awkward_dir, lake)
    files_before = get_data_file_mtimes(lake)

    rerun_df = fact_upsert.fact_sales_upsert(spark, awkward_dir, lake)
    assert_matches_sql(rerun_df, awkward_dir, "fact_sales_upsert")
    assert get_data_file_mtimes(lake) == files_before


def test_summary_refresh_rewrites_only_affected_months(spark, tmp_path, lake):
    old_order = (5000, 1, date(2017, 2, 16), None, None, date(2017, 2, 16))
    source_dir = write_extracts(tmp_path / "source", awkward.TABLES)
    write_extracts(source_dir, {"sales_orders": [old_order]})
    summary.monthly_summary_refresh(spark, source_dir, lake)
    files_before = get_data_file_mtimes(f"{lake}/summaries")

    late_line = (9000, 5000, 1, 2, None, None, date(2022, 2, 1))
    write_extracts(source_dir, {"sales_order_lines": [late_line]})
    summary.monthly_summary_refresh(spark, source_dir, lake)
    (new_file,) = get_data_file_mtimes(f"{lake}/summaries").keys() - files_before.keys()
    assert "/month=2017-02/" in new_file

    rerun_df = summary.monthly_summary_refresh(spark, source_dir, lake)
    assert_matches_sql(rerun_df, source_dir, "monthly_summary_refresh")


def test_backfill_overlapping_initial_load_is_rejected(spark, awkward_dir, lake):
    fact_loads.fact_sales_initial_load(spark, awkward_dir, lake)
    with pytest.raises(AlreadyLoadedError, match="twice"):
        fact_loads.fact_sales_backfill(spark, awkward_dir, lake)


def test_initial_load_is_unaffected_by_supplier_changes(spark, small_dir, lake):
    Warehouse(spark, small_dir, lake).apply_supplier_changes()
    fact_df = fact_loads.fact_sales_initial_load(spark, small_dir, lake)
    assert_matches_sql(fact_df, small_dir, "fact_sales_initial_load")


def test_quarterly_report_prunes_partitions_outside_quarter(
    spread_spark, small_dir, lake
):
    runs.get_or_build_star(spread_spark, small_dir, lake)
    quarter_partitions = [f"load=initial-2021-0{month}" for month in (4, 5, 6)]
    corrupt_files_except(f"{lake}/star/fact_sales", *quarter_partitions)
    report_df = star_reports.quarter_sales_by_weekday(spread_spark, small_dir, lake)
    assert_matches_sql(report_df, small_dir, "quarter_sales_by_weekday")


def test_rekeying_does_not_rewrite_months_before_change(spark, tmp_path, lake):
    change = (5, "Renamed", None, None, datetime(2021, 8, 1), date(2021, 8, 3))
    source_dir = write_extracts(
        tmp_path / "source", awkward.TABLES | {"supplier_changes": [change]}
    )
    fact_loads.fact_sales_initial_load(spark, source_dir, lake)
    before = open_sales_fact(spark, lake).table

    assert not fact_repairs.fact_supplier_rekey(spark, source_dir, lake).isEmpty()
    after = open_sales_fact(spark, lake).table
    unchanged = {
        load
        for load in before.partitions
        if before.paths([load]) == after.paths([load])
    }
    # Sales before 2013 lose their supplier key because no supplier version was effective yet.
    pre_change = {
        load for load in before.partitions if "initial-2013" < load < "initial-2021-08"
    }
    assert pre_change and pre_change <= unchanged and "initial-2021-08" not in unchanged


def test_day_rerun_preserves_repaired_late_lines(spark, awkward_dir, empty_dir, lake):
    late_df = fact_repairs.fact_late_line_repair(spark, awkward_dir, lake).drop(
        "days_late"
    )
    fact_loads.fact_sales_day_load(spark, empty_dir, lake, MONDAY)
    remaining_rows = to_multiset(open_sales_fact(spark, lake).read_dated([MONDAY]))
    assert remaining_rows and remaining_rows == to_multiset(
        late_df.filter(late_df[PATH_DATE] == MONDAY)
    )


@pytest.mark.parametrize(
    "load", [fact_loads.fact_sales_day_load, fact_loads.fact_sales_day_load_asof]
)
def test_day_load_filters_large_dimensions_with_semi_joins(
    spark, awkward_dir, monkeypatch, load
):
    monkeypatch.setattr(keying, "SMALL_DIMENSION", 0)
    with executed_plans(spark) as plans:
        assert_matches_sql(load(spark, awkward_dir), awkward_dir, load.__name__)
    semi_joins = [
        line for plan in plans for line in plan.splitlines() if "LeftSemi" in line
    ]
    for join_key in ("customer_id", "stock_item_id", "supplier_id"):
        assert any(f"BroadcastHashJoin [{join_key}" in line for line in semi_joins)


def test_plan_check_detects_cross_join_in_load(spread_spark, awkward_dir, monkeypatch):
    def cross_join_orders(sales: Sales):
        return sales.lines.crossJoin(sales.orders.drop("order_id"))

    monkeypatch.setattr(
        fact_loads,
        "Sales",
        type("CrossedSales", (Sales,), {"pairs": cross_join_orders}),
    )
    with executed_plans(spread_spark) as plans:
        fact_loads.fact_sales_initial_load(spread_spark, awkward_dir)
    assert find_disallowed_operators(plans) == {"CartesianProduct"}
