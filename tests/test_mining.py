"""Test the ML models against brute-force reference results and on held-out orders."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pytest

from sparkmart.mining import baskets, demand, recommendations, segments
from sparkmart.plain_sql import load_sql
from sparkmart.sources.extracts import Extracts
from tests.support import to_multiset, count_shuffled_rows, run_sql, write_extracts

DAY = date(2021, 1, 1)


def test_item_set_counts_are_exact_for_large_and_overlapping_baskets(spark, tmp_path):
    orders = (
        [list(range(-2, 28))] * 10 + [[0, 1, 100]] * 9 + [[1, 100, 101], [5], [5, 5]]
    )
    lines = [
        (0, n, item, 1, None, None, DAY)
        for n, basket in enumerate(orders)
        for item in basket
    ]
    source = write_extracts(tmp_path, {"sales_order_lines": lines})
    counts = Counter(
        s for o in orders for n in (2, 3, 4) for s in combinations(sorted({*o}), n)
    )

    result_df = baskets.frequent_item_sets(spark, source).select(
        "item_ids", "basket_count"
    )
    expected = {",".join(map(str, items)): n for items, n in counts.items() if n >= 10}
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("extracts", ["small_dir", "awkward_dir"])
def test_forecast_matches_least_squares_fit(spark, request, extracts):
    source = request.getfixturevalue(extracts)
    sql = f"""
        SELECT supplier_category_id, date_diff('month', DATE '2017-01-01', order_date),
               coalesce(sum(quantity), 0)::BIGINT
        FROM ({load_sql("keyed_sales")}) LEFT JOIN purchasing_suppliers USING (supplier_id)
        WHERE year(order_date) BETWEEN 2017 AND 2021 GROUP BY ALL"""
    series = defaultdict(lambda: np.zeros(60))
    for category, month, quantity in to_multiset(run_sql(source, sql)):
        series[category][month] = quantity
    design_matrix = np.column_stack([np.tile(np.eye(12), (6, 1)), np.arange(1, 73)])

    rows = demand.category_demand_forecast(spark, source).collect()
    assert sorted(row.forecast_month for row in rows) == [
        date(2022, month, 1) for month in range(1, 13) for _ in series
    ]
    for category, month, *actual in rows:
        coefficients, *_ = np.linalg.lstsq(design_matrix[:60], series[category])
        rmse = np.sqrt(
            np.mean((design_matrix[:60] @ coefficients - series[category]) ** 2)
        )
        expected = [
            design_matrix[59 + month.month] @ coefficients,
            coefficients[-1],
            rmse,
        ]
        assert actual == pytest.approx(expected, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("iterations", [segments.MAX_ITERATIONS, 1])
def test_segments_are_compact_and_independent_of_partitioning(
    spark, medium_dir, monkeypatch, iterations
):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", iterations)
    result_df = segments.customer_segments(spark, medium_dir)
    sql = f"""
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date),
               count(DISTINCT order_id), coalesce(sum(amount), 0)
        FROM ({load_sql("sales")}) JOIN sales_customers USING (customer_id)
        WHERE order_date IS NOT NULL GROUP BY customer_id"""
    assert to_multiset(result_df.drop("segment")) == to_multiset(
        run_sql(medium_dir, sql)
    )

    rows = np.array(result_df.collect(), dtype=float)
    features, labels = np.log1p(rows[:, 1:4].clip(min=0)), rows[:, 4].astype(int) - 1
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    assert to_multiset(segments.customer_segments(spark, medium_dir)) == to_multiset(
        result_df
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_segment_count_equals_distinct_points_up_to_limit(
    spark, tmp_path, distinct_points
):
    quantities = [1] * 200 + [100 + step for step in range(1, distinct_points)]
    tables = {
        "sales_customers": [(n, *[None] * 10) for n in range(len(quantities))],
        "sales_orders": [(n, n, DAY, None, None, DAY) for n in range(len(quantities))],
        "sales_order_lines": [
            (n, n, 1, quantity, Decimal(1), None, DAY)
            for n, quantity in enumerate(quantities)
        ],
    }
    result_df = segments.customer_segments(spark, write_extracts(tmp_path, tables))
    assignments = set(to_multiset(result_df.select("revenue", "segment")))
    assert len(assignments) == distinct_points
    assert {segment for _, segment in assignments} == set(
        range(1, min(distinct_points, 5) + 1)
    )


@pytest.mark.parametrize("extracts", ["small_dir", "awkward_dir"])
def test_recommendations_match_brute_force_ranking(spark, request, extracts):
    source = Extracts(spark, request.getfixturevalue(extracts))
    model = recommendations.Recommender(source, recommendations.purchases(source))
    items = sorted(model.items.collect(), key=lambda item: item.popularity_rank)
    cluster_by_item = {item.stock_item_id: item.cluster for item in items}
    sql = f"""
        SELECT customer_id, stock_item_id, count(DISTINCT order_id)
        FROM ({load_sql("keyed_sales")})
        WHERE stock_item_key IS NOT NULL AND customer_key IS NOT NULL GROUP BY ALL"""
    histories = defaultdict(Counter)
    for customer, item, order_count in to_multiset(run_sql(source.root, sql)):
        histories[customer][item] = order_count
    sales = sum(histories.values(), Counter())
    cluster_sizes = Counter()
    for item, order_count in sales.items():
        cluster_sizes[cluster_by_item[item]] += order_count

    def score(history: Counter, item) -> float:
        cluster_purchases = sum(
            n for i, n in history.items() if cluster_by_item[i] == item.cluster
        )
        affinity = cluster_purchases / (
            history.total() + recommendations.CUSTOMER_SMOOTHING
        )
        popularity = (
            recommendations.POPULARITY_WEIGHT
            * sales[item.stock_item_id]
            / sales.total()
        )
        smoothed_size = cluster_sizes[item.cluster] + recommendations.CLUSTER_SMOOTHING
        return round(
            affinity * (sales[item.stock_item_id] / smoothed_size) + popularity, 12
        )

    expected = Counter()
    for (customer,) in source.read("sales_customers").select("customer_id").collect():
        history = histories[customer]
        candidates = [item for item in items if item.stock_item_id not in history]
        top_k = sorted(
            candidates, key=lambda item, history=history: -score(history, item)
        )[:5]
        expected.update(
            (customer, n, item.stock_item_id) for n, item in enumerate(top_k, start=1)
        )
    assert to_multiset(model.recommend(5).drop("score")) == expected


def test_recommendations_do_not_truncate_large_baskets(spark, tmp_path):
    other_orders = {
        customer: range(40 + customer % 20, 200, 20) for customer in range(4, 104)
    }
    orders = {1: range(40), 2: range(40), 3: range(1, 39), **other_orders}
    tables = {
        "sales_customers": [(customer, *[None] * 10) for customer in orders],
        "stock_items": [(item, *[None] * 9) for item in range(200)],
        "sales_orders": [
            (customer, customer, DAY, None, None, DAY) for customer in orders
        ],
        "sales_order_lines": [
            (0, c, i, 1, None, None, DAY) for c in orders for i in orders[c]
        ],
    }
    df = recommendations.item_recommendations(
        spark, write_extracts(tmp_path, tables), top=2
    )
    assert set(to_multiset(df.filter("customer_id = 3").select("stock_item_id"))) == {
        (0,),
        (39,),
    }


def test_recommendations_beat_popularity_baseline_on_held_out_orders(spark, medium_dir):
    rows = recommendations.recommendation_accuracy(spark, medium_dir).collect()
    accuracy = {row.method: row for row in rows}
    assert accuracy["clusters"].customers == accuracy["popularity"].customers > 100
    assert accuracy["clusters"].hits > 1.3 * accuracy["popularity"].hits


def write_long_histories(output_dir) -> int:
    """Write extracts in which 40 customers each buy 100 items from one of five item groups.

    Return the total number of purchases.
    """
    holdout_date = date(2021, 8, 1)
    sample = Random(0).sample
    purchases = [
        (c, item) for c in range(40) for item in sample(range(c % 5, 2000, 5), 100)
    ]
    tables = {
        "sales_customers": [(customer, *[None] * 10) for customer in range(41)],
        "stock_items": [(item, *[None] * 9) for item in range(2000)],
        "sales_orders": [
            (n, customer, DAY if n % 20 else holdout_date, None, None, DAY)
            for n, (customer, _) in enumerate(purchases)
        ],
        "sales_order_lines": [
            (n, n, i, 1, None, None, DAY) for n, (_, i) in enumerate(purchases)
        ],
    }
    write_extracts(output_dir, tables)
    return len(purchases)


def test_recommendations_shuffle_few_rows_per_purchase(spread_spark, tmp_path):
    n_purchases = write_long_histories(tmp_path)
    n_cached_before = spread_spark.sparkContext._jsc.getPersistentRDDs().size()
    recommendations_df = recommendations.item_recommendations(
        spread_spark, str(tmp_path)
    )
    assert count_shuffled_rows(recommendations_df) < 5 * n_purchases
    assert spread_spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


def test_splitting_hot_keys_does_not_change_recommendations(
    spark, tmp_path, monkeypatch
):
    write_long_histories(tmp_path)
    expected = to_multiset(recommendations.item_recommendations(spark, str(tmp_path)))
    hot_keys = set(range(20))
    monkeypatch.setattr(
        recommendations, "find_hot_values", lambda df: [hot_keys] * len(df.columns)
    )
    assert (
        to_multiset(recommendations.item_recommendations(spark, str(tmp_path)))
        == expected
    )


def test_accuracy_evaluation_shuffles_few_rows_per_purchase(spread_spark, tmp_path):
    n_purchases = write_long_histories(tmp_path)
    accuracy_df = recommendations.recommendation_accuracy(spread_spark, str(tmp_path))
    assert count_shuffled_rows(accuracy_df) < 5 * n_purchases
