"""Small test cases with hand-calculated expected results. All rows and files are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from sparkmart.landing.snapshots import landed_snapshot_changes
from sparkmart.plans import catalog, fact_loads, fact_repairs, landed_runs
from sparkmart.plans.item_history import fact_sales_item_history_load
from sparkmart.plans.order_fact import fact_orders_load
from sparkmart.plans.views import daily_views_publish
from sparkmart.quality.audits import line_lateness_profile
from sparkmart.reports.revenue_reports import stock_item_price_history
from sparkmart.sources.delimited import write_delimited
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.lake import AlreadyLoadedError
from sparkmart.star.fact import PATH_DATE
from sparkmart.star.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_file_mtimes,
    executed_plans,
    stopping_before_publish,
    write_extracts,
)


def march(day: int) -> date:
    return date(2021, 3, day)


def make_order(
    order_id, folder_date, order_date=None, customer=None, edited=None
) -> tuple:
    return order_id, customer, order_date or folder_date, None, edited, folder_date


def line(
    line_id, order_id, folder_date, item_id=1, quantity=1, price=1, edited=None
) -> tuple:
    return line_id, order_id, item_id, quantity, Decimal(price), edited, folder_date


def item(item_id: int, supplier: int) -> tuple:
    return item_id, None, supplier, *[None] * 7


def write_landing_files(source_dir: str, files: dict[str, str]) -> None:
    for path, text in files.items():
        file = Path(source_dir, "landing_lines", path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)


def test_order_fact_has_latest_state_and_days_to_settle(spark, tmp_path):
    edited_at = datetime(2021, 3, 4, 12)
    tables = {
        "sales_customers": [(customer_id, *[None] * 10) for customer_id in (70, 80)],
        "sales_orders": [
            make_order(1, march(1), customer=70),
            make_order(1, march(4), march(1), customer=80, edited=edited_at),
            make_order(2, march(2), customer=99),
        ],
        "sales_order_lines": [
            line(10, 1, march(1), quantity=9, price=5),
            line(10, 1, march(8), quantity=2, price=5, edited=edited_at),
            line(11, 1, march(1), quantity=3, price=4),
        ],
    }
    assert sorted(
        fact_orders_load(spark, write_extracts(tmp_path, tables)).collect()
    ) == [
        (1, 2, 20210301, march(1), 7, 2, 5, 22),
        (2, None, 20210302, march(2), 0, 0, None, None),
    ]


def test_price_history_uses_most_frequent_price_per_month(spark, tmp_path):
    prices = {1: [5, 5, 9], 2: [5], 4: [6, 7, 0, 0, 0], 5: [7]}
    tables = {
        "sales_orders": [make_order(month, date(2021, month, 9)) for month in prices],
        "sales_order_lines": [
            line(0, m, march(1), price=p) for m in prices for p in prices[m]
        ],
    }
    assert sorted(
        stock_item_price_history(spark, write_extracts(tmp_path, tables)).collect()
    ) == [
        (1, 5, date(2021, 1, 1), date(2021, 3, 31), "N"),
        (1, 7, date(2021, 4, 1), date(2099, 1, 1), "Y"),
    ]


def test_lateness_profile_and_daily_views_use_partition_dates(spark, tmp_path):
    lines = [line(0, 1, march(day)) for day in (4, 5, 5, 8)] + [line(0, 2, march(9))]
    orders = [make_order(1, march(5)), make_order(1, march(7))]
    source_dir = write_extracts(
        tmp_path, {"sales_orders": orders, "sales_order_lines": lines}
    )
    profile = sorted(line_lateness_profile(spark, source_dir).collect())
    assert profile == [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0)]
    assert sorted(daily_views_publish(spark, source_dir).collect()) == [
        ("sales_order_lines", 5, 4, march(4), march(9)),
        ("sales_orders", 2, 2, march(5), march(7)),
        ("supplier_changes", 0, 0, None, None),
    ]


def test_snapshot_diff_reports_added_changed_and_missing_rows(spark, tmp_path):
    header = "StateProvinceID|StateProvinceName|CountryID\n"
    first = "stateprovinces/1.csv"
    second = "stateprovinces/2.csv"
    write_landing_files(
        tmp_path,
        {first: header + "1|A|7\n2|B|7\n3|C|7", second: header + "1|A|7\n2|b|8\n4|D|7"},
    )
    with executed_plans(spark) as plans:
        changes = sorted(landed_snapshot_changes(spark, str(tmp_path)).collect())
    assert changes == [
        *((first, province_id, "added", None) for province_id in (1, 2, 3)),
        (second, 2, "changed", "state_province_name,country_id"),
        (second, 3, "missing", None),
        (second, 4, "added", None),
    ]
    assert sum(plan.count("FileScan text") for plan in plans) == 1


def test_sales_fact_resolves_item_supplier_as_of_order_date(spark, tmp_path):
    def make_item_change(
        supplier_id: int, effective_day: int, folder_day: int
    ) -> tuple:
        return (
            1,
            None,
            supplier_id,
            None,
            None,
            None,
            None,
            datetime(2021, 3, effective_day),
            march(folder_day),
        )

    tables = {
        "stock_items": [item(1, supplier=10)],
        "purchasing_suppliers": [(10, None, None, None), (20, None, None, None)],
        "supplier_changes": [(20, None, None, None, datetime(2021, 3, 25), march(25))],
        # The second change is backdated, so versions 1 and 3 overlap from March 5 to March 9.
        "stock_item_changes": [
            make_item_change(30, effective_day=10, folder_day=10),
            make_item_change(20, effective_day=5, folder_day=17),
        ],
        "sales_orders": [make_order(day, march(day)) for day in (4, 5, 25)],
        "sales_order_lines": [line(0, day, march(day)) for day in (4, 5, 25)],
    }
    fact_df = fact_sales_item_history_load(spark, write_extracts(tmp_path, tables))
    keys_df = fact_df.select("order_id", "stock_item_key", "supplier_key")
    assert sorted(keys_df.collect()) == [(4, 1, 1), (5, 3, 2), (25, 3, 3)]


def test_incremental_and_full_landing_loads_produce_same_fact_rows(
    spark, tmp_path, lake
):
    def make_daily_files(day: int, changes: str) -> dict[str, str]:
        return {
            f"changes/2022-01-0{day}/suppliers/a.csv": f"ValidFrom|SupplierID\n{changes}",
            f"orders/OrderDatePartition=2022-01-0{day}/a.csv": (
                f"OrderID|OrderDate\n{day}1|2022-01-01\n{day}3|2022-01-03"
            ),
            f"orderlines/OrderDate=2022-01-0{day}/a.csv": (
                f"OrderID|StockItemID\n{day}1|1\n{day}3|1"
            ),
        }

    def run_load(lake_root: str | None) -> Counter:
        fact_df = landed_runs.landed_warehouse_run(spark, source_dir, lake_root)
        return to_multiset(
            fact_df.selectExpr(f"day({PATH_DATE})", "order_id", "supplier_key")
        )

    tables = {
        "stock_items": [item(1, 10)],
        "purchasing_suppliers": [(10, None, None, None)],
    }
    source_dir = write_extracts(tmp_path / "source", tables, but_not="landing_lines")
    write_landing_files(source_dir, make_daily_files(3, "2022-01-02 09:00:00|10\n|10"))
    assert run_load(lake) == Counter([(3, 31, 1), (3, 33, 2)])
    write_landing_files(source_dir, make_daily_files(4, "2022-01-03 09:00:00|10"))
    with stopping_before_publish(lambda table: table.root.endswith("fact_sales")):
        run_load(lake)

    expected = Counter([(3, 31, 1), (3, 33, 2), (4, 41, 1), (4, 43, 3)])
    assert run_load(lake) == expected == run_load(None)
    mtimes_before = get_data_file_mtimes(lake)
    assert run_load(lake) == expected and get_data_file_mtimes(lake) == mtimes_before
    assert Warehouse(spark, source_dir, lake).suppliers.batches == [1, 2, 3]
    quarantined_df = spark.read.parquet(f"{lake}/quarantine/supplier_versions")
    assert quarantined_df.select("file_path", "line_text").collect() == [
        ("changes/2022-01-03/suppliers/a.csv", "|10")
    ]


def test_customer_load_tolerates_reordered_and_extra_city_columns(
    spark, tmp_path, awkward_dir, lake
):
    source_dir = write_extracts(
        tmp_path / "my source", awkward.TABLES, but_not="cities"
    )
    cities_df = Extracts(spark, awkward_dir).read("cities")
    reordered_df = cities_df.selectExpr(
        "'x|y' AS remark", *reversed(cities_df.columns), "0 AS CityID"
    )
    write_delimited(reordered_df, f"{source_dir}/cities")
    bom_header = "\N{BYTE ORDER MARK}CityID|CityName|LatestRecordedPopulation|StateProvinceID\r\n"
    Path(source_dir, "cities/more [1].csv").write_bytes(
        f"{bom_header}77|Elm|3|4\r\n".encode()
    )

    assert to_multiset(Extracts(spark, source_dir).read("cities")) == to_multiset(
        cities_df
    ) + Counter([(77, "Elm", 4, 3)])
    dimension_df = landed_runs.landed_customer_dimension_load(spark, source_dir, lake)
    assert_matches_sql(dimension_df, awkward_dir, "landed_customer_dimension_load")
    with pytest.raises(AlreadyLoadedError):
        landed_runs.landed_customer_dimension_load(spark, source_dir, lake)

    Path(source_dir, "cities/short.csv").write_text("CityID|CityName\n78|Fir\n")
    with pytest.raises(ValueError, match="short.csv lacks state_province_id"):
        Extracts(spark, source_dir).read("cities")


def test_catalog_views_expose_committed_loads_to_other_sessions(
    spark, awkward_dir, empty_dir, lake
):
    def assert_views_are_current() -> None:
        warehouse = Warehouse(spark, awkward_dir, lake)
        expected = warehouse.views() | {
            "fact_sales": warehouse.fact.read_dated(),
            "dim_supplier_scd2": warehouse.suppliers.history(),
        }
        for name, expected_df in expected.items():
            view_df = reader_session.sql(f"SELECT * FROM {schema}.{name}")
            assert view_df.dtypes == expected_df.dtypes and to_multiset(
                view_df
            ) == to_multiset(expected_df)

    schema = catalog.generate_temp_schema_name()
    reader_session = spark.newSession()
    fact_loads.fact_sales_day_load(spark, awkward_dir, lake, date(2021, 4, 18))
    for _ in range(2):
        catalog.star_catalog_publish(spark, awkward_dir, lake, schema)
    assert_views_are_current()

    fact_loads.fact_sales_day_load_asof(spark, awkward_dir, lake, date(2021, 4, 19))
    fact_repairs.fact_folder_compaction(spark, awkward_dir, lake)
    fact_loads.fact_sales_day_load(spark, empty_dir, lake, date(2021, 4, 18))
    with stopping_before_publish(lambda table: True):
        fact_loads.fact_sales_day_load(spark, awkward_dir, lake, date(2021, 4, 25))
    assert_views_are_current()
