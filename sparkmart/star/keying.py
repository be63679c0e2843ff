"""Build fact rows from orders and order lines by looking up their surrogate keys."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sparkmart.functions.dates import date_key
from sparkmart.operators.broadcasting import broadcast_if_small, prune_lookup
from sparkmart.operators.history import periods_as_known, periods_by_key
from sparkmart.operators.intervals import PeriodIndex
from sparkmart.operators.skew import balanced_lookup, find_hot_links
from sparkmart.session import run_concurrently
from sparkmart.sources.sales import Sales
from sparkmart.star.dimension import Dimension
from sparkmart.star.fact import FACT_COLUMNS, PATH_DATE
from sparkmart.star.warehouse import KEYED_DIMENSIONS, Warehouse

# Above this version count, small loads first prune a dimension to the members they reference.
SMALL_DIMENSION = 500_000

_VERSION_COLUMNS = ("supplier_key", "supplier_id", "valid_from_date")
_MEASURES = {"quantity": "sales_order_quantity", "unit_price": "sales_order_unit_price"}


class FactKeys:
    """Looks up surrogate keys in the stored dimensions. Unmatched rows are kept with a null key."""

    def __init__(
        self, warehouse: Warehouse, supplier_versions: DataFrame | None = None
    ):
        self._warehouse = warehouse
        self._supplier_versions = supplier_versions
        self._all_periods = None
        if (
            supplier_versions is not None
            and warehouse.suppliers.highest_key() <= SMALL_DIMENSION
        ):
            self._all_periods = _build_period_index(
                supplier_versions, warehouse.suppliers.highest_key()
            )

    @classmethod
    def first_versions(cls, warehouse: Warehouse) -> "FactKeys":
        """Create a lookup against the initial supplier batch, loading missing dimensions first."""
        warehouse.ensure_dimensions(*KEYED_DIMENSIONS)
        return cls(warehouse)

    @classmethod
    def valid_on_order_date(
        cls, warehouse: Warehouse, known_on: date = date.max
    ) -> "FactKeys":
        """Create a point-in-time lookup of the supplier version valid on each order date.

        Supplier changes delivered through `known_on` are applied first; later ones are ignored.
        """

        def apply_changes_and_build_keys() -> FactKeys:
            warehouse.apply_supplier_changes(through=known_on)
            return cls(
                warehouse,
                warehouse.suppliers.known_on(known_on).select(*_VERSION_COLUMNS),
            )

        keys, _ = run_concurrently(
            warehouse.spark,
            apply_changes_and_build_keys,
            lambda: warehouse.ensure_dimensions("dim_customer", "dim_stock_item"),
        )
        return keys

    @classmethod
    def valid_as_known_each_day(cls, warehouse: Warehouse, feed: str) -> "FactKeys":
        """Create a lookup for multi-day `daily_rows`, using the feed's folders as of each day."""
        warehouse.ensure_dimensions(*KEYED_DIMENSIONS)
        versions = warehouse.suppliers.with_known_from(feed)
        return cls(warehouse, versions.select(*_VERSION_COLUMNS, "known_from"))

    def fact_rows(
        self, sales: Sales, extra_columns: Sequence[str] = (), few: bool = False
    ) -> DataFrame:
        """Return the fact columns and `extra_columns` for each sale.

        Set `few` when loading a small subset of all sales, to prune large dimensions first.
        """
        return to_fact_rows(self._keyed(sales, few), *extra_columns)

    def daily_rows(self, sales: Sales, day: str = "folder_date") -> DataFrame:
        """Return dated fact rows for daily loads, joining lines only to orders of the same day."""
        rows = to_fact_rows(self._keyed(sales, few=True, day=day), day)
        return rows.withColumnRenamed(day, PATH_DATE)

    def _keyed(self, sales: Sales, few: bool, day: str | None = None) -> DataFrame:
        warehouse = self._warehouse
        versions = self._supplier_versions

        def prune_if_large(
            dimension: Dimension, lookup: DataFrame, df: DataFrame
        ) -> DataFrame:
            if few and dimension.highest_key() > SMALL_DIMENSION:
                return prune_lookup(lookup, df, dimension.spec.member)
            return lookup

        customers = warehouse.customers
        stock_items = warehouse.stock_items
        customer_keys = customers.first_keys(
            prune_if_large(customers, customers.read(), sales.orders)
        )
        customer_keys = broadcast_if_small(
            customer_keys, max_rows=customers.highest_key()
        )
        sales = sales.with_customers(customer_keys)
        item_suppliers = prune_if_large(
            stock_items, get_item_suppliers(warehouse), sales.lines
        )
        item_keys = stock_items.first_keys(
            prune_if_large(stock_items, stock_items.read(), sales.lines)
        )
        # Join the supplier data to the items first, so that the sales need only one join.
        items = item_keys.join(item_suppliers, "stock_item_id", "left")

        def join_to_sales(items: DataFrame) -> DataFrame:
            with_items = sales.with_items(items, max_rows=stock_items.highest_key())
            return with_items.pairs(day) if day else with_items.pairs()

        if versions is None:
            supplier_keys = warehouse.suppliers.read([1]).select(
                "supplier_id", "supplier_key"
            )
            max_rows = warehouse.suppliers.highest_key()
            supplier_keys = prune_if_large(
                warehouse.suppliers, supplier_keys, item_suppliers
            )
            return join_to_sales(
                balanced_lookup(
                    items, supplier_keys, "supplier_id", "left", max_rows=max_rows
                )
            )
        periods = self._all_periods or _build_period_index(
            prune_if_large(warehouse.suppliers, versions, item_suppliers)
        )
        find_hot_suppliers = partial(
            find_hot_links, sales.lines, item_suppliers, "stock_item_id", "supplier_id"
        )
        is_known = (
            expr(f"{day} BETWEEN known_from AND known_to")
            if _has_known_from(versions)
            else None
        )
        return periods.join(
            join_to_sales(periods.prepare(items)),
            col("order_date"),
            find_hot_suppliers,
            is_known,
        )


def to_fact_rows(keyed_sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Project sales with customer, item and supplier keys onto the fact and extra columns."""
    return (
        keyed_sales.withColumn("order_date_key", date_key("order_date"))
        .withColumnsRenamed(_MEASURES)
        .select(*FACT_COLUMNS, *extra_columns)
    )


def get_item_suppliers(warehouse: Warehouse) -> DataFrame:
    """Read each item's supplier_id from the extract, as the item dimension does not store it."""
    return warehouse.extracts.read("stock_items").select("stock_item_id", "supplier_id")


def _build_period_index(
    versions: DataFrame, max_rows: int | None = None
) -> PeriodIndex:
    to_periods = periods_as_known if _has_known_from(versions) else periods_by_key
    periods = to_periods(versions, "supplier_id", "supplier_key", max_rows).drop(
        "active_member"
    )
    return PeriodIndex(periods, "supplier_id")


def _has_known_from(versions: DataFrame) -> bool:
    return "known_from" in versions.columns
