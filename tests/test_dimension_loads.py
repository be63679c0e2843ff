"""Tests for dimension loads: overwrite protection, idempotency, recovery and incremental writes."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from sparkmart.plans import dimension_history, dimension_loads, fact_loads, item_history
from sparkmart.sources.lake import AlreadyLoadedError
from sparkmart.star import members
from sparkmart.star.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_file_mtimes,
    stopping_before_publish,
    write_extracts,
)


@pytest.mark.parametrize(
    "load",
    [
        dimension_loads.dim_customer_load,
        dimension_loads.dim_stock_item_load,
        dimension_loads.dim_supplier_load,
        dimension_loads.dim_date_load,
    ],
)
def test_completed_initial_batch_is_not_overwritten(spark, small_dir, lake, load):
    load(spark, small_dir, lake)
    files_before = get_data_file_mtimes(lake)
    with pytest.raises(AlreadyLoadedError):
        load(spark, small_dir, lake)
    assert get_data_file_mtimes(lake) == files_before


def test_batch_is_written_sorted_by_id(spread_spark, medium_dir, lake):
    dimension_loads.dim_customer_load(spread_spark, medium_dir, lake)
    files = sorted(get_data_file_mtimes(lake))
    ids = [
        id_
        for file in files
        for id_ in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    ]
    assert len(files) > 1 and all("/batch=01/" in file for file in files)
    assert ids == sorted(ids)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_load_fails_on_integer_overflow(spark, tmp_path, lake, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    overflow_row = (
        20210101,
        datetime(2021, 1, 1),
        1,
        5,
        "Friday",
        1,
        "January",
        1,
        70_000,
    )
    source_dir = write_extracts(tmp_path / "source", {"calendar_days": [overflow_row]})
    with pytest.raises(Exception, match="year_number does not fit smallint: 70000"):
        dimension_loads.dim_date_load(spark, source_dir, lake)
    assert not Warehouse(spark, source_dir, lake).dates.published


def test_change_folder_is_appended_only_once(spark, awkward_dir, lake):
    dimension_loads.dim_supplier_load(spark, awkward_dir, lake)
    files_before = get_data_file_mtimes(lake)
    batch = to_multiset(
        dimension_loads.dim_supplier_change_load(spark, awkward_dir, lake)
    )
    files_after = get_data_file_mtimes(lake)
    assert files_before.items() < files_after.items()
    assert all(
        "/batch=02/" in file for file in files_after.keys() - files_before.keys()
    )

    assert (
        to_multiset(dimension_loads.dim_supplier_change_load(spark, awkward_dir, lake))
        == batch
    )
    day_without_changes = date(2021, 6, 23)
    assert dimension_loads.dim_supplier_change_load(
        spark, awkward_dir, lake, day_without_changes
    ).isEmpty()
    assert get_data_file_mtimes(lake) == files_after


def test_catch_up_resumes_after_failure(spark, awkward_dir, lake):
    warehouse = Warehouse(spark, awkward_dir, lake)
    warehouse.load_dimension("dim_supplier")
    extracts = warehouse.extracts
    changes_df = members.build_supplier_versions(
        extracts, extracts.read("supplier_changes")
    )
    with stopping_before_publish(lambda table: "03" in table.partitions):
        warehouse.suppliers.append_changes(changes_df, members.SUPPLIER_CHANGE_ORDER, 1)
    published_paths = warehouse.suppliers.table.paths()

    dimension_df = dimension_loads.dim_supplier_catch_up(spark, awkward_dir, lake)
    assert_matches_sql(dimension_df, awkward_dir, "dim_supplier_catch_up")
    assert (
        Warehouse(spark, awkward_dir, lake).suppliers.table.paths()[:3]
        == published_paths
    )


def test_reads_batches_with_different_integer_widths_and_column_orders(
    spark, empty_dir
):
    suppliers = Warehouse(spark, empty_dir).suppliers
    narrow_df = spark.sql(
        "SELECT 1Y AS supplier_key, 300S AS supplier_id, 'a' AS supplier_name"
    )
    wide_df = spark.sql(
        f"SELECT 'b' AS supplier_name, {2**40} AS supplier_id, 2L AS supplier_key"
    )
    table = suppliers.table
    table.publish(
        table.stage_partition(narrow_df, "01") | table.stage_partition(wide_df, "02")
    )
    assert to_multiset(suppliers.read_numbered()) == {
        (1, 300, "a", None, None, 1): 1,
        (2, 2**40, "b", None, None, 2): 1,
    }


def test_inferred_members_are_added_once_and_referenced_by_facts(
    spark, awkward_dir, lake
):
    initial_batch = to_multiset(
        dimension_loads.dim_customer_load(spark, awkward_dir, lake)
    )
    inferred = dimension_loads.dim_customer_inferred_members(
        spark, awkward_dir, lake
    ).collect()
    assert dimension_loads.dim_customer_inferred_members(
        spark, awkward_dir, lake
    ).isEmpty()

    customers = Warehouse(spark, awkward_dir, lake).customers
    assert customers.batches == [1, 2]
    assert to_multiset(customers.read([1])) == initial_batch
    assert {row[2:-1] for row in to_multiset(customers.read([2]))} == {(None,) * 11}
    fact_df = fact_loads.fact_sales_initial_load(spark, awkward_dir, lake)
    assert {row.customer_key for row in inferred} < {
        row.customer_key for row in fact_df.collect()
    }


def test_customer_scd2_writes_one_batch_per_folder_without_fact_fanout(
    spark, awkward_dir, lake
):
    dimension_history.dim_customer_scd2(spark, awkward_dir, lake)
    history_df = dimension_history.dim_customer_scd2(spark, awkward_dir, lake)
    assert_matches_sql(history_df, awkward_dir, "dim_customer_scd2")
    batches = Warehouse(spark, awkward_dir, lake).customers.change_batches
    assert {batch.number: batch.folder for batch in batches} == {
        2: "2022-01-03",
        3: "2022-01-04",
    }

    fact_df = fact_loads.fact_sales_initial_load(spark, awkward_dir, lake)
    assert (
        fact_df.count()
        == fact_loads.fact_sales_initial_load(spark, awkward_dir).count()
    )


def test_supplier_upsert_is_independent_of_merge_order(spark, tmp_path, lake):
    source_dir = write_extracts(
        tmp_path / "source", awkward.TABLES | {"supplier_changes": []}
    )
    for folder_date in reversed(awkward.CHANGE_FOLDER_DATES):
        changes = [
            row for row in awkward.TABLES["supplier_changes"] if row[-1] == folder_date
        ]
        write_extracts(source_dir, {"supplier_changes": changes})
        dimension_history.dim_supplier_current_upsert(spark, source_dir, lake)
    files_before = get_data_file_mtimes(lake)

    current_df = dimension_history.dim_supplier_current_upsert(spark, source_dir, lake)
    assert_matches_sql(current_df, source_dir, "dim_supplier_current_upsert")
    assert get_data_file_mtimes(lake) == files_before


def test_item_scd2_is_consistent_across_incremental_runs_and_failures(
    spark, tmp_path, lake
):
    source_dir = write_extracts(
        tmp_path / "source", awkward.TABLES | {"stock_item_changes": []}
    )
    for folder_dates in (
        awkward.CHANGE_FOLDER_DATES[:1],
        awkward.CHANGE_FOLDER_DATES[1:],
    ):
        files_before = get_data_file_mtimes(lake)
        changes = [
            row
            for row in awkward.TABLES["stock_item_changes"]
            if row[-1] in folder_dates
        ]
        write_extracts(source_dir, {"stock_item_changes": changes})
        with stopping_before_publish(lambda table: table.published):
            item_history.dim_stock_item_scd2(spark, source_dir, lake)
        item_history.dim_stock_item_scd2(spark, source_dir, lake)
        assert files_before.items() < get_data_file_mtimes(lake).items()
    assert_matches_sql(
        spark.table("dim_stock_item_scd2"), source_dir, "dim_stock_item_scd2"
    )
    assert Warehouse(spark, source_dir, lake).item_history.batches == [1, 2, 3, 4, 5]
