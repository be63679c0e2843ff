"""SCD Type 2 stock item dimension and the sales fact that references it.

It has its own surrogate keys, so both tables are stored separately from the main star schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmart.operators.intervals import PeriodIndex, resolve_overlaps
from sparkmart.operators.skew import HotKeyFinder, find_hot_links
from sparkmart.session import run_concurrently
from sparkmart.sources.extracts import count_rows_per_folder
from sparkmart.sources.sales import Sales
from sparkmart.star import members
from sparkmart.star.dimension import Dimension
from sparkmart.star.fact import SalesFact
from sparkmart.star.keying import to_fact_rows
from sparkmart.star.warehouse import Warehouse, publish_view

_PERIOD_COLUMNS = ("valid_from_date", "valid_to_date")


def dim_stock_item_scd2(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 view of stock items, tracking supplier and list price changes.

    Each pending change folder is first applied as a separate batch. Validity periods are derived
    at read time from the versions' arrival order, so stored batches are never updated.
    """
    items = _apply_item_changes(Warehouse(spark, source_dir, lake_root))
    return publish_view("dim_stock_item_scd2", items.history())


def fact_sales_item_history_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the fact with each sale's item, and that item's supplier, as of the order date.

    Overlaps resolve to the most recently received version, so the joins never duplicate or drop a
    sale. The previous version of the fact stays readable until the rebuild completes.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)

    def build_supplier_index() -> PeriodIndex:
        warehouse.apply_supplier_changes()
        return _build_non_overlapping_index(warehouse.suppliers)

    item_index, supplier_index, sales, _ = run_concurrently(
        spark,
        lambda: _build_non_overlapping_index(
            _apply_item_changes(warehouse), "supplier_id"
        ),
        build_supplier_index,
        lambda: Sales.of(warehouse.extracts),
        lambda: warehouse.ensure_dimensions("dim_customer"),
    )
    item_suppliers = (
        warehouse.item_history.read().select("stock_item_id", "supplier_id").distinct()
    )
    find_hot_suppliers = partial(
        find_hot_links, sales.lines, item_suppliers, "stock_item_id", "supplier_id"
    )
    rows = sales.with_customers(warehouse.customers.first_keys()).pairs()
    rows = _join_version_as_of_order_date(
        _join_version_as_of_order_date(rows, item_index, lambda: sales.hot_items),
        supplier_index,
        find_hot_suppliers,
    )

    fact = SalesFact(spark, f"{warehouse.root}/star/fact_sales_item_history")
    folder_counts = count_rows_per_folder(sales.lines, sales.orders)
    fact.replace_all(
        to_fact_rows(rows), max(folder_counts, default=None), folder_counts
    )
    return fact.read()


def _apply_item_changes(warehouse: Warehouse) -> Dimension:
    extracts = warehouse.extracts
    items = warehouse.item_history
    if not items.table.published:
        items.load_first_batch(members.build_initial_stock_items(extracts))
    changes = members.with_change_valid_from(extracts.read("stock_item_changes"))
    versions = members.enrich_stock_items(extracts, changes)
    items.append_changes(versions, members.STOCK_ITEM_CHANGE_ORDER)
    return items


def _build_non_overlapping_index(dimension: Dimension, *attributes: str) -> PeriodIndex:
    natural_key = dimension.spec.member
    surrogate_key = dimension.spec.key
    periods = dimension.history().select(
        natural_key, surrogate_key, *attributes, *_PERIOD_COLUMNS
    )
    return PeriodIndex(
        resolve_overlaps(periods, natural_key, surrogate_key), natural_key
    )


def _join_version_as_of_order_date(
    sales: DataFrame, period_index: PeriodIndex, find_hot: HotKeyFinder
) -> DataFrame:
    prepared = period_index.prepare(sales, find_hot)
    return period_index.join(prepared, col("order_date"), find_hot).drop(
        *_PERIOD_COLUMNS
    )
