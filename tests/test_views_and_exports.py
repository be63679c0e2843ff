"""Tests for views, exports, and the scans and joins that reports perform."""

from datetime import date
from pathlib import Path

import pytest

from sparkmart import cli
from sparkmart.jobs import JOBS
from sparkmart.plans import exports, views
from sparkmart.quality import audits, profiles
from sparkmart.reports import (
    revenue_reports,
    source_reports,
    star_reports,
    supplier_reports,
)
from sparkmart.sources.delimited import write_delimited
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.schemas import LOOKUP_TABLES
from sparkmart.star.attributes import get_customer_attributes
from sparkmart.star.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_file_mtimes,
    get_executed_plan,
    corrupt_files_except,
    write_extracts,
)


@pytest.fixture(scope="module")
def delimited_dir(root_session, awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case extracts as pipe-delimited files, partitioning daily tables by date."""
    root = tmp_path_factory.mktemp("delimited")
    extracts = Extracts(root_session, awkward_dir)
    for name in (*exports.SOURCE_TABLES, *LOOKUP_TABLES):
        df = extracts.read(name)
        partition_col = "folder_date" if "folder_date" in df.columns else None
        write_delimited(df, str(root / name), partition_col)
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        "source_views_publish",
        "star_initial_build",
        "warehouse_daily_run",
        "stream_daily_line_totals",
    ],
)
def test_jobs_support_delimited_extracts(spark, delimited_dir, awkward_dir, job):
    assert_matches_sql(JOBS[job](spark, delimited_dir), awkward_dir, job)


def test_published_views_are_queryable_with_sql(spark, awkward_dir):
    views.source_views_publish(spark, awkward_dir)
    views.customers_wide(spark, awkward_dir)
    views.stock_items_wide(spark, awkward_dir)
    for view in ("color", "sales_customers", "customers_wide", "stock_items_wide"):
        assert spark.sql(f"SELECT count(*) FROM {view}").first()[0] == 10


def test_joins_only_lookups_needed_for_requested_columns(spark, small_dir):
    plan = get_executed_plan(
        get_customer_attributes(Extracts(spark, small_dir), "sales_territory")
    )
    assert plan.count("Join") == 2 and "lookup_name" not in plan


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = get_executed_plan(source_reports.order_count_on_date(spark, small_dir))
    assert (
        "EqualTo(order_date,2017-02-16)" in plan and "struct<order_date:date>" in plan
    )
    assert "In(supplier_id" in get_executed_plan(
        supplier_reports.supplier_scd_lookup(spark, small_dir)
    )


def test_top_items_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_executed_plan(revenue_reports.top_items_per_territory(spark, small_dir))
    assert "row_number(), 10, Partial" in plan


def test_single_folder_order_report_prunes_other_partitions(spark, awkward_dir, lake):
    source_reports.orders_by_year_one_folder(spark, awkward_dir, lake)
    corrupt_files_except(lake, "folder_date=2017-02-16")
    counts_df = source_reports.orders_by_year_one_folder(spark, awkward_dir, lake)
    assert_matches_sql(counts_df, awkward_dir, "orders_by_year_one_folder")
    missing_date = date(2017, 2, 17)
    assert source_reports.orders_by_year_one_folder(
        spark, awkward_dir, lake, missing_date
    ).isEmpty()


def test_star_reports_are_sorted_and_need_only_the_lake(
    spark, awkward_dir, empty_dir, lake
):
    months = [
        row[:2]
        for row in star_reports.sales_by_month(spark, awkward_dir, lake).collect()
    ]
    assert months == sorted(months, key=lambda month: [part or 0 for part in month])

    for report in (star_reports.sales_by_territory, star_reports.sales_by_supplier):
        result_df = report(spark, empty_dir, lake)
        assert_matches_sql(result_df, awkward_dir, report.__name__)
        quantities = [row.sales_order_quantity for row in result_df.collect()]
        assert quantities == sorted(quantities, reverse=True)


def test_star_schema_description_matches_stored_tables(spark, awkward_dir, lake):
    description_df = profiles.star_schema_describe(spark, awkward_dir, lake)
    expected = [
        (name, column, position, data_type, arrow_table[column].null_count)
        for name, view_df in Warehouse(spark, awkward_dir, lake).views().items()
        for arrow_table in [view_df.toArrow()]
        for position, (column, data_type) in enumerate(view_df.dtypes, start=1)
    ]
    assert len(expected) == 43 and sorted(to_multiset(description_df)) == sorted(
        expected
    )


def test_shared_name_audit_ignores_case_accents_and_padding(spark, tmp_path):
    names = [
        "Älder",
        "ALDER ",
        " alder",
        "Älder",
        "Alders",
        "Birch",
        "Birch",
        "",
        " ",
        None,
        None,
    ]
    tables = {
        "purchasing_suppliers": [
            (supplier_id, name, None, None) for supplier_id, name in enumerate(names)
        ],
        "sales_customers": [(1, "Alder", *[None] * 9)],
    }
    assert to_multiset(
        audits.shared_name_audit(spark, write_extracts(tmp_path, tables))
    ) == {
        ("purchasing_suppliers", "Älder", 0, 4, 3): 1,
        ("purchasing_suppliers", "Birch", 5, 2, 1): 1,
    }


def test_schema_export_skips_views_and_is_idempotent(spark, awkward_dir, lake):
    source_mtimes = get_data_file_mtimes(awkward_dir)
    with exports.registered_extracts(Extracts(spark, awkward_dir)) as schema:
        spark.sql(f"CREATE VIEW {schema}.some_cities AS SELECT * FROM {schema}.cities")
        spark.range(1).createTempView("scratch")
        exports.source_schema_export(spark, awkward_dir, lake, schema)
        report_df = exports.source_schema_export(spark, awkward_dir, lake, schema)
    assert_matches_sql(report_df, awkward_dir, "source_schema_export")
    assert all(
        get_data_file_mtimes(Path(lake) / row.folder) for row in report_df.collect()
    )
    assert not spark.catalog.databaseExists(schema)
    assert get_data_file_mtimes(awkward_dir) == source_mtimes


def test_schema_export_preserves_partition_dates(spark, delimited_dir, lake):
    exports.source_schema_export(spark, delimited_dir, lake)
    exports.source_schema_export(spark, delimited_dir, lake)
    source_df = Extracts(spark, delimited_dir).read("sales_order_lines")
    exported_df = spark.read.parquet(f"{lake}/sourcedata/sales/sales_order_lines")
    assert exported_df.dtypes == source_df.dtypes and to_multiset(
        exported_df
    ) == to_multiset(source_df)


def test_flat_extract_is_fully_overwritten_and_partitioned_by_year(
    spark, awkward_dir, lake
):
    exports.sales_flat_extract(spark, awkward_dir, lake)
    rerun_df = exports.sales_flat_extract(spark, awkward_dir, lake)
    assert_matches_sql(rerun_df, awkward_dir, "sales_flat_extract")
    export_dir = Path(lake, "exports/sales_flat")
    years = sorted(
        path.name.removeprefix("sales_year=") for path in export_dir.glob("*/")
    )
    assert years == ["2020", "2021", "__HIVE_DEFAULT_PARTITION__"]
    parquet_df = spark.read.parquet(str(export_dir))
    assert sorted(parquet_df.columns) == sorted(rerun_df.columns)
    assert to_multiset(parquet_df.select(rerun_df.columns)) == to_multiset(rerun_df)


def test_cli_passes_typed_options_to_job(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    supplier_args = ["--supplier-ids", "0", "2"]
    cli.main(
        ["supplier_history_lookup", awkward_dir, *supplier_args, "--output", output]
    )
    assert {row.supplier_id for row in spark.read.parquet(output).collect()} == {0, 2}

    parse = cli.build_parser().parse_args
    options = parse(["warehouse_daily_run", "in", "--process-date", "2021-06-23"])
    assert (options.process_date, options.lake_root) == (date(2021, 6, 23), None)
    assert (
        parse(["stream_order_line_match", "in", "--no-feeds-ended"]).feeds_ended
        is False
    )
    assert all(job in cli.build_parser().format_help() for job in JOBS)
