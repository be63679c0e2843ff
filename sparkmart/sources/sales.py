"""Join order lines to orders, and enrich them with item and customer attributes.

A sale is one row of the inner join of delivered lines and orders on order_id. Orders are not
deduplicated, so an order delivered three times produces three sales for each of its lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sparkmart.functions.measures import MONEY_TYPE, line_amount
from sparkmart.operators.broadcasting import broadcast_if_small
from sparkmart.operators.partitioning import ROWS_PER_TASK, estimate_num_partitions
from sparkmart.operators.skew import (
    HotKeys,
    balanced_lookup,
    find_hot_values_and_size,
    salted_join,
)
from sparkmart.sources.extracts import Extracts

SALES_EXTRACTS = ("sales_order_lines", "sales_orders")
MEASURES = {
    "sale_count": "bigint",
    "quantity": "bigint",
    "unit_price": MONEY_TYPE,
    "revenue": MONEY_TYPE,
}


@dataclass(frozen=True)
class Sales:
    """Order lines and orders to be joined, with the hot keys that would skew their joins.

    The item and customer tables are unbounded, so they are broadcast only when known to be small
    enough. Otherwise the joins shuffle with hot keys salted. Inputs too large for one task are
    aggregated in `partitions` tasks, a number that scales with the row count.
    """

    lines: DataFrame
    orders: DataFrame
    hot_items: HotKeys
    large_orders: HotKeys
    hot_customers: HotKeys
    repeated_orders: HotKeys
    partitions: int | None = None

    @classmethod
    def between(cls, lines: DataFrame, orders: DataFrame) -> "Sales":
        """Build sales from the given lines and orders, sampling them once to detect hot keys."""
        hot_keys, n_rows = find_hot_values_and_size(
            lines.select("stock_item_id", "order_id"),
            orders.select("customer_id", "order_id"),
        )
        partitions = (
            estimate_num_partitions(lines.sparkSession, n_rows)
            if n_rows > ROWS_PER_TASK
            else None
        )
        return cls(lines, orders, *hot_keys, partitions)

    @classmethod
    def of(cls, extracts: Extracts, order_filter: Column | str = "true") -> "Sales":
        """Read sales for all folder dates, keeping the orders that match `order_filter`."""
        orders = extracts.read("sales_orders").filter(order_filter)
        return cls.between(extracts.read("sales_order_lines"), orders)

    @classmethod
    def delivered_on(cls, extracts: Extracts, folder_dates: Sequence[date]) -> "Sales":
        """Read sales for `folder_dates`, pruning all other partitions."""
        lines = extracts.delivered_on("sales_order_lines", folder_dates)
        return cls.between(lines, extracts.delivered_on("sales_orders", folder_dates))

    @classmethod
    def delivered_through(cls, extracts: Extracts, end_date: date | None) -> "Sales":
        """Read sales for folder dates up to and including `end_date`."""
        lines = extracts.delivered_through("sales_order_lines", end_date)
        return cls.between(lines, extracts.delivered_through("sales_orders", end_date))

    def reduced_to(self, lines: DataFrame, orders: DataFrame) -> "Sales":
        """Return a copy with a subset of the lines and orders, without resampling for hot keys."""
        return replace(self, lines=lines, orders=orders)

    def of_orders(self, order_ids: DataFrame) -> "Sales":
        """Filter the lines and orders to the given order IDs."""
        order_ids = broadcast_if_small(order_ids)
        return self.reduced_to(
            salted_join(self.lines, order_ids, ["order_id"], "semi", self.large_orders),
            salted_join(
                self.orders, order_ids, ["order_id"], "semi", self.repeated_orders
            ),
        )

    def with_items(
        self, items: DataFrame, how: str = "left", max_rows: int | None = None
    ) -> "Sales":
        """Join the lines to `items`, which must have one row per stock_item_id."""
        lines = balanced_lookup(
            self.lines,
            items,
            "stock_item_id",
            how,
            lambda: self.hot_items,
            max_rows=max_rows,
        )
        return replace(self, lines=lines)

    def with_customers(self, customers: DataFrame, how: str = "left") -> "Sales":
        """Join the orders to `customers`, which must have one row per customer_id."""
        orders = salted_join(
            self.orders, customers, ["customer_id"], how, self.hot_customers
        )
        return replace(self, orders=orders)

    def pairs(self, *extra_keys: str) -> DataFrame:
        """Join lines to orders on order_id and any `extra_keys`, returning one row per sale."""
        return self._paired(self.lines, self.orders, *extra_keys)

    def weighted(
        self, of_order: Sequence[Column | str] = (), of_line: Sequence[str] = ()
    ) -> DataFrame:
        """Return order_id, the requested attributes and the additive `MEASURES`, ready to sum.

        To avoid join fan-out, duplicate orders are counted first and the line measures are
        multiplied by that count. If `of_line` is empty, the lines are also pre-aggregated.
        `revenue` is quantity times unit price. A measure with no non-null values is null.
        """
        # Unless an order_id is hot, the count and the join can share one shuffle.
        orders = (
            self.orders
            if self.repeated_orders
            else self.spread(self.orders, "order_id")
        )
        orders = orders.groupBy("order_id", *of_order).agg(count("*").alias("copies"))
        line_measures = {"sale_count": lit(1), "revenue": line_amount()}
        if of_line:
            sales = self._paired(self.lines, orders, partitions=self.partitions)
            sales = sales.withColumns(line_measures)
        else:
            agg_exprs = (F.sum(measure).alias(measure) for measure in MEASURES)
            lines = self.lines
            if self.partitions and not self.large_orders:
                lines = self.spread(lines, "order_id")
            lines = lines.withColumns(line_measures).groupBy("order_id").agg(*agg_exprs)
            sales = self._paired(lines, orders, partitions=self.partitions)
        weighted_measures = (
            f"CAST(IF(copies = 1, {measure}, {measure} * copies) AS {data_type}) AS {measure}"
            for measure, data_type in MEASURES.items()
        )
        return sales.selectExpr(
            *orders.drop("copies").columns, *of_line, *weighted_measures
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition a DataFrame derived from these sales by `keys`, which must not be skewed."""
        if self.partitions:
            return df.repartition(self.partitions, *keys)
        return df.repartition(*keys)

    def _paired(
        self,
        lines: DataFrame,
        orders: DataFrame,
        *extra_keys: str,
        partitions: int | None = None,
    ) -> DataFrame:
        join_keys = ["order_id", *extra_keys]
        hot_keys = (self.large_orders, self.repeated_orders)
        return salted_join(
            lines, orders, join_keys, "inner", *hot_keys, partitions=partitions
        )
