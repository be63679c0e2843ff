"""Late-arriving files must still be loaded after a job has processed their folder date."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from sparkmart.jobs import JOBS
from sparkmart.plans import dimension_loads, fact_loads
from sparkmart.plans.deliveries import NewFiles
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import SALES_EXTRACTS
from sparkmart.star.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_file_mtimes,
    corrupt_files_except,
    write_extracts,
)


def every_other_row(start: int, *extracts: str) -> dict[str, list[tuple]]:
    return {name: awkward.TABLES[name][start::2] for name in extracts}


def write_partial_extracts(folder: Path, *extracts: str) -> str:
    """Write the edge-case extracts, omitting every other row from the named ones."""
    return write_extracts(
        folder / "source", awkward.TABLES | every_other_row(0, *extracts)
    )


@pytest.mark.parametrize(
    "job", ["fact_sales_upsert", "monthly_summary_refresh", "orders_by_year_one_folder"]
)
def test_late_files_in_either_feed_match_full_load(spark, tmp_path, lake, job):
    source = write_partial_extracts(tmp_path, *SALES_EXTRACTS)
    JOBS[job](spark, source, lake)
    write_extracts(source, every_other_row(1, "sales_orders"))
    with mock.patch.object(NewFiles, "mark_seen", side_effect=OSError), pytest.raises(
        OSError
    ):
        JOBS[job](spark, source, lake)
    JOBS[job](spark, source, lake)
    write_extracts(source, every_other_row(1, "sales_order_lines"))
    assert_matches_sql(JOBS[job](spark, source, lake), source, job)


def test_redelivered_rows_are_not_double_counted(spark, tmp_path, awkward_dir, lake):
    JOBS["monthly_summary_refresh"](spark, awkward_dir, lake)
    rerun_df = JOBS["monthly_summary_refresh"](
        spark, write_extracts(tmp_path, awkward.TABLES), lake
    )
    assert_matches_sql(rerun_df, awkward_dir, "monthly_summary_refresh")


def test_incremental_late_line_repairs_match_single_repair(spark, tmp_path, lake):
    source = write_partial_extracts(tmp_path, "sales_order_lines")
    first_run_df = JOBS["fact_late_line_repair"](spark, source, lake)
    write_extracts(source, every_other_row(1, "sales_order_lines"))
    second_run_df = JOBS["fact_late_line_repair"](spark, source, lake)
    assert_matches_sql(
        first_run_df.union(second_run_df), source, "fact_late_line_repair"
    )


@pytest.mark.parametrize("job", ["stream_fact_load", "fact_late_line_repair"])
def test_late_files_backfill_initial_load(spark, tmp_path, lake, job):
    source = write_partial_extracts(tmp_path, *SALES_EXTRACTS)
    fact_loads.fact_sales_initial_load(spark, source, lake)
    mtimes_before = get_data_file_mtimes(f"{lake}/star")
    JOBS[job](spark, source, lake)
    assert get_data_file_mtimes(f"{lake}/star") == mtimes_before

    JOBS[job](spark, write_extracts(source, every_other_row(1, *SALES_EXTRACTS)), lake)
    fact = Warehouse(spark, source, lake).fact
    assert_matches_sql(fact.read(), source, "fact_sales_initial_load")


@pytest.mark.parametrize(
    "job", ["fact_sales_upsert", "monthly_summary_refresh", "fact_late_line_repair"]
)
def test_incremental_run_reads_only_new_source_partition(spark, tmp_path, lake, job):
    def append_partitioned_extracts(tables: dict) -> None:
        unpartitioned = Extracts(
            spark, write_extracts(tmp_path / f"flat-{len(tables)}", tables)
        )
        for name in SALES_EXTRACTS:
            writer = (
                unpartitioned.read(name).write.mode("append").partitionBy("folder_date")
            )
            writer.parquet(f"{source}/{name}.parquet")

    source = str(tmp_path / "source")
    append_partitioned_extracts(awkward.TABLES)
    write_extracts(
        source, {n: awkward.TABLES[n] for n in awkward.TABLES.keys() - SALES_EXTRACTS}
    )
    before_df = JOBS[job](spark, source, lake)
    for name in SALES_EXTRACTS:
        corrupt_files_except(Path(source, f"{name}.parquet"))

    old_order_id = awkward.TABLES["sales_orders"][0][0]
    new_day = {
        "sales_order_lines": [
            (9000, old_order_id, 1, 2, Decimal(3), None, date(2022, 2, 1))
        ]
    }
    append_partitioned_extracts(new_day)
    after_df = JOBS[job](spark, source, lake)
    full_source = write_extracts(
        write_extracts(tmp_path / "all", awkward.TABLES), new_day
    )
    assert_matches_sql(
        before_df.union(after_df) if "repair" in job else after_df, full_source, job
    )


def test_late_supplier_change_file_creates_new_batch(spark, tmp_path, lake):
    day = date(2021, 6, 22)

    def load_changes(*changes: tuple[str, int]) -> list[tuple]:
        rows = [
            (1, name, None, None, datetime(2021, 6, 22, hour), day)
            for name, hour in changes
        ]
        source = write_extracts(tmp_path / "source", {"supplier_changes": rows})
        dim_df = dimension_loads.dim_supplier_catch_up(spark, source, lake)
        return sorted(
            to_multiset(dim_df.select("supplier_key", "supplier_name", "batch_number"))
        )

    assert load_changes(("Oak", 8)) == [(1, "Oak", 2)]
    expected = [(1, "Oak", 2), (2, "Oak", 3), (3, "Yew", 3), (4, "Ash", 3)]
    assert load_changes(("Ash", 10), ("Oak", 8), ("Yew", 9)) == expected
    assert load_changes() == expected


def test_current_supplier_upsert_loads_late_files_in_merged_partitions(
    spark, tmp_path, lake
):
    job = "dim_supplier_current_upsert"
    source = write_partial_extracts(tmp_path, "supplier_changes")
    JOBS[job](spark, source, lake)
    write_extracts(source, every_other_row(1, "supplier_changes"))
    assert_matches_sql(JOBS[job](spark, source, lake), source, job)
