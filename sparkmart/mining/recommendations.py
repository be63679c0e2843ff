"""Recommend stock items that a customer has not purchased yet.

Customers and items are co-clustered by label propagation (Barber and Clark, "Detecting network
communities by propagating labels under constraints", 2009). In alternating steps, each customer
and each item is assigned to the cluster where its purchases most exceed the expected count. An
item's score for a customer is the share of the customer's purchases in the item's cluster, times
the item's share of that cluster, plus its weighted overall popularity.

All purchases are used, and the cost is linear in their number because no item pairs are generated.
Each step shuffles one vote per customer-item pair, and only candidates that can still reach a
customer's top N are scored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
)

from sparkmart.functions.measures import safe_divide
from sparkmart.operators.grouping import aggregate_for_skew_join, union_all
from sparkmart.operators.ordering import add_row_numbers
from sparkmart.operators.partitioning import estimate_num_partitions
from sparkmart.operators.skew import SaltedPartitioner, balanced_lookup, find_hot_values
from sparkmart.session import run_concurrently, materialize
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales
from sparkmart.star.attributes import get_customer_attributes, get_stock_item_attributes

NUM_PASSES = 3
# A cluster's gain is its votes minus this multiple of the votes expected from its size alone.
RESOLUTION = 4
# Pseudo-counts added to cluster and customer purchase totals to down-weight small samples.
CLUSTER_SMOOTHING, CUSTOMER_SMOOTHING = 5, 1
POPULARITY_WEIGHT = 1.5

_CUSTOMER_ITEM_KEY = ["customer_id", "stock_item_id"]
# A cluster's head is its most popular item. These columns hold the head's popularity rank, its
# purchase count and the cluster's purchase count.
_HEAD_COLUMNS = ["head_rank", "of_head", "of_cluster"]


def item_recommendations(
    spark: SparkSession, source_dir: str, top: int = 5
) -> DataFrame:
    """Return the `top` unpurchased stock items that each customer is most likely to buy next.

    Customers with no purchase history get the most popular items. Ties are broken by popularity.
    """
    extracts = Extracts(spark, source_dir)
    return Recommender(extracts, purchases(extracts)).recommend(top)


def recommendation_accuracy(
    spark: SparkSession,
    source_dir: str,
    held_out_from: date = date(2021, 7, 1),
    top: int = 5,
) -> DataFrame:
    """Evaluate the recommender against a popularity baseline on a time-based holdout set.

    Only customers who first purchased an item on or after `held_out_from` are evaluated. A hit is
    a recommendation that matches one of those first-time purchases.
    """
    extracts = Extracts(spark, source_dir)
    is_holdout = coalesce(col("order_date") >= held_out_from, lit(False))
    purchases_df = materialize(
        purchases(extracts).select(*_CUSTOMER_ITEM_KEY, is_holdout.alias("is_later"))
    )
    is_new = bool_and("is_later").alias("is_new")
    new_items = materialize(
        purchases_df.groupBy(_CUSTOMER_ITEM_KEY).agg(is_new).filter("is_new")
    )
    recommender = Recommender(extracts, purchases_df.filter("NOT is_later"))
    recommendations = union_all(
        recommender.recommend(top, use_clusters).withColumn("method", lit(method))
        for method, use_clusters in (("clusters", True), ("popularity", False))
    )
    return (
        recommendations.join(
            aggregate_for_skew_join(new_items, ["customer_id"]), "customer_id"
        )
        .join(new_items, _CUSTOMER_ITEM_KEY, "left")
        .groupBy("method", "customer_id")
        .agg(count("is_new").alias("hits"))
        .groupBy("method")
        .agg(
            count("*").alias("customers"),
            F.sum("hits").alias("hits"),
            count_if(col("hits") > 0).alias("customers_with_hit"),
        )
        .withColumn("hit_rate", safe_divide("customers_with_hit", "customers"))
    )


def purchases(extracts: Extracts) -> DataFrame:
    """Return one row per known customer, order and known item, with the earliest order date."""
    sales = (
        Sales.of(extracts)
        .with_customers(get_customer_attributes(extracts), "inner")
        .with_items(get_stock_item_attributes(extracts), "inner")
    )
    lines, orders = sales.lines.select("order_id", "stock_item_id"), sales.orders
    # Unless order_id is skewed, a single shuffle on it serves both the deduplication and the join.
    if not (sales.large_orders or sales.repeated_orders):
        num_partitions = estimate_num_partitions(
            extracts.spark, extracts.read("sales_order_lines").count()
        )
        lines, orders = (
            df.repartition(num_partitions, "order_id") for df in (lines, orders)
        )
    first_date = F.min("order_date").alias("order_date")
    orders = orders.groupBy("order_id", "customer_id").agg(first_date)
    return sales.reduced_to(lines.distinct(), orders).pairs()


class Recommender:
    """Model of item clusters, item popularity and customer histories, fitted on `purchases`."""

    def __init__(self, extracts: Extracts, purchases_df: DataFrame):
        self._customers = get_customer_attributes(extracts)
        catalogue = get_stock_item_attributes(extracts)
        histories = materialize(
            purchases_df.groupBy(_CUSTOMER_ITEM_KEY).agg(count("*").alias("purchases"))
        )
        (total_purchases, num_pairs), (hot_customers, hot_items), self._n_items = (
            run_concurrently(
                extracts.spark,
                histories.agg(F.sum("purchases"), count("*")).first,
                lambda: find_hot_values(histories.select(_CUSTOMER_ITEM_KEY)),
                catalogue.count,
            )
        )
        self._total = total_purchases or 1
        num_partitions = estimate_num_partitions(
            extracts.spark, max(num_pairs, self._n_items)
        )
        self._by_customer = customer_partitioner = SaltedPartitioner(
            "customer_id", hot_customers, num_partitions
        )
        item_partitioner = SaltedPartitioner("stock_item_id", hot_items, num_partitions)
        with (
            customer_partitioner.kept(
                histories, parted_by="stock_item_id"
            ) as customer_histories,
            item_partitioner.kept(histories, parted_by="customer_id") as item_histories,
        ):
            purchase_count = F.sum("purchases").alias("own")
            customers = customer_histories.groupBy("customer_id").agg(purchase_count)
            items = item_histories.groupBy("stock_item_id").agg(purchase_count)
            items = items.selectExpr(
                "*", "stock_item_id AS cluster", "own AS of_cluster"
            )
            for _ in range(NUM_PASSES):
                customers = self._choose(
                    customers,
                    customer_partitioner,
                    item_partitioner.join(item_histories, items),
                )
                items = self._choose(
                    items,
                    item_partitioner,
                    customer_partitioner.join(customer_histories, customers),
                )
            self.items = self._ranked(catalogue.join(items, "stock_item_id", "left"))
            self._totals = materialize(
                customers.selectExpr("customer_id", "own AS in_all")
            )
            item_ranks = self.items.select(
                "stock_item_id", "popularity_rank", "cluster_rank", *_HEAD_COLUMNS
            )
            self._owned = materialize(
                item_partitioner.join(item_histories, item_ranks).drop(
                    *item_partitioner.columns
                )
            )

    def recommend(self, top: int, use_clusters: bool = True) -> DataFrame:
        """Return each customer's `top` highest-scoring unpurchased items in the whole catalogue.

        Scores increase with popularity within a cluster, and also across all items outside the
        customer's clusters. It is therefore enough to consider the first `top` unpurchased items
        of each cluster and of the catalogue. An item in both candidate sets gets its full score
        only as a cluster candidate.
        """
        candidate_dfs = [
            self._popular(top),
            *([self._of_own_clusters(top)] if use_clusters else []),
        ]
        score_window = Window.partitionBy("customer_id").orderBy(
            desc("score"), "popularity_rank"
        )
        scored_df = union_all(candidate_dfs).select(
            *_CUSTOMER_ITEM_KEY, "popularity_rank", _compute_score().alias("score")
        )
        return (
            self._by_customer.deal(scored_df, parted_by="stock_item_id")
            .groupBy(*self._by_customer.columns, "stock_item_id", "popularity_rank")
            .agg(F.max("score").alias("score"))
            .withColumn("item_rank", row_number().over(score_window))
            .filter(col("item_rank") <= top)
            .select("customer_id", "item_rank", "stock_item_id", "score")
        )

    def _popular(self, top: int) -> DataFrame:
        """Return each customer's `top` most popular unpurchased items, with zero affinity."""
        partitioner = self._by_customer
        purchased_df = partitioner.deal(self._owned, parted_by="popularity_rank")
        # Later ranks can be pruned: at least `top` unpurchased items always precede them.
        popular_purchases = partitioner.join(purchased_df, self._totals).filter(
            f"popularity_rank < in_all + {top}"
        )
        all_customers = union_all([self._customers, popular_purchases])
        candidates = materialize(
            _get_top_unpurchased_ranks(
                all_customers, ["customer_id"], "popularity_rank", top
            )
        )
        candidates = candidates.selectExpr(
            "customer_id", "0D AS taste", "explode(not_bought) AS popularity_rank"
        )
        return self._with_items(candidates, ["popularity_rank"], hot_as_in=candidates)

    def _of_own_clusters(self, top: int) -> DataFrame:
        """Return candidate items from the clusters that each customer has purchased from.

        No item outscores its cluster's head. Each higher-scoring unpurchased head therefore
        reduces a cluster's candidate slots by one, which prunes most clusters entirely.
        """
        partitioner = self._by_customer
        customer_clusters = _get_top_unpurchased_ranks(
            partitioner.deal(self._owned, parted_by="head_rank"),
            [*partitioner.columns, *_HEAD_COLUMNS],
            "cluster_rank",
            top,
            F.sum("purchases").alias("in_cluster"),
        )
        preceding_heads = (
            Window.partitionBy(partitioner.columns)
            .orderBy(desc("head_score"), "head_rank")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        candidates = (
            partitioner.join(customer_clusters, self._totals)
            .withColumn("taste", expr(f"in_cluster / (in_all + {CUSTOMER_SMOOTHING})"))
            .withColumns(self._shares("of_head"))
            .withColumn("head_score", _compute_score())
            .withColumn(
                "places",
                top - count_if(col("not_bought")[0] == 1).over(preceding_heads),
            )
            .filter("places > 0")
            .withColumn("cluster_rank", expr("explode(slice(not_bought, 1, places))"))
            .select("customer_id", "taste", "head_rank", "cluster_rank")
        )
        return self._with_items(
            candidates, ["head_rank", "cluster_rank"], hot_as_in=self._owned
        )

    def _with_items(
        self, candidates: DataFrame, rank_columns: list[str], hot_as_in: DataFrame
    ) -> DataFrame:
        """Join candidates to items by rank, detecting hot keys in the materialized `hot_as_in`."""
        return balanced_lookup(
            candidates,
            self.items,
            rank_columns,
            find_hot=lambda: find_hot_values(hot_as_in.select(rank_columns[0]))[0],
            max_rows=self._n_items,
            partitions=self._by_customer.partitions,
        )

    def _choose(
        self, nodes: DataFrame, partitioner: SaltedPartitioner, histories: DataFrame
    ) -> DataFrame:
        """Assign each node (customer or item) to the neighbouring cluster with the highest gain.

        `histories` must include the neighbour's `cluster` and that cluster's purchase count,
        `of_cluster`. The result has the same two columns, plus each node's purchase count, `own`.
        """
        edges = histories.select(partitioner.key, "purchases", "cluster", "of_cluster")
        votes = (
            partitioner.deal(edges, parted_by="cluster")
            .groupBy(*partitioner.columns, "cluster", "of_cluster")
            .agg(F.sum("purchases").alias("votes"))
        )
        gain = f"votes - double(own) * of_cluster * {RESOLUTION} / {self._total}"
        assignments = materialize(
            partitioner.join(votes, nodes.select(partitioner.key, "own"))
            .groupBy(partitioner.key, "own")
            .agg(expr(f"max(struct({gain}, cluster)).cluster AS cluster"))
        )
        cluster_sizes = assignments.groupBy("cluster").agg(
            F.sum("own").alias("of_cluster")
        )
        return balanced_lookup(
            assignments, cluster_sizes, "cluster", max_rows=self._n_items
        )

    def _ranked(self, items: DataFrame) -> DataFrame:
        """Rank items by popularity, both across the catalogue and within each cluster."""
        popularity_order = [desc("own"), "stock_item_id"]
        items = add_row_numbers(
            items.fillna(0, ["own"]), popularity_order, "popularity_rank"
        )
        items = add_row_numbers(items, ["cluster", "popularity_rank"], "place")
        cluster_heads = items.groupBy("cluster").agg(
            F.min("place").alias("head_place"),
            F.min("popularity_rank").alias("head_rank"),
            F.max("own").alias("of_head"),
        )
        return materialize(
            balanced_lookup(
                items, cluster_heads, "cluster", "left", max_rows=self._n_items
            )
            .withColumn("cluster_rank", expr("place - head_place + 1"))
            .withColumns(self._shares("own"))
            .drop("place", "head_place")
        )

    def _shares(self, count_column: str) -> dict[str, Column]:
        """Build columns for an item's share of all purchases and of its cluster's purchases."""
        return {
            "popularity": col(count_column) / self._total,
            "cluster_share": col(count_column)
            / (col("of_cluster") + CLUSTER_SMOOTHING),
        }


def _compute_score() -> Column:
    # Round so that tie-breaking does not depend on the order of floating-point operations.
    affinity = "coalesce(taste * cluster_share, 0)"
    return F.round(expr(f"{affinity} + {POPULARITY_WEIGHT} * popularity"), 12)


def _get_top_unpurchased_ranks(
    purchased_df: DataFrame, keys: list[str], rank: str, top: int, *measures: Column
) -> DataFrame:
    """Aggregate `measures` per key and add `not_bought`, the first `top` missing ranks (1-based).

    The nth missing rank is n plus the number of purchased items preceded by fewer than n missing
    ranks.
    """
    num_missing_before = col(rank) - row_number().over(
        Window.partitionBy(keys).orderBy(asc_nulls_last(rank))
    )
    ranks = array(*(n + count_if(col("ahead") < n) for n in range(1, top + 1)))
    unpurchased_ranks = ranks.cast("array<bigint>").alias("not_bought")
    return (
        purchased_df.withColumn("ahead", num_missing_before)
        .groupBy(keys)
        .agg(unpurchased_ranks, *measures)
    )
