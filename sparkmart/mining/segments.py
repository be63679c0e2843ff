"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    countDistinct,
    datediff,
    expr,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from sparkmart.functions.measures import MONEY_TYPE, sum_or_zero
from sparkmart.session import materialize
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.sales import Sales

NUM_SEGMENTS = 5
POINTS_PER_PARTITION = 50_000

# k-means stops once no centroid moves further than this, in standard deviations.
TOLERANCE = 0.004
MAX_ITERATIONS = 200
MAX_ATTEMPTS = 8
# Regardless of why k-means stopped, centroids are refined until this fraction of customers is
# nearest to the mean of their assigned cluster.
CONVERGENCE_FRACTION = 0.98


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers with sales into five segments by recency, order count and revenue.

    Features are log-transformed and standardised. Segment 1 has the highest centroid revenue.
    The result is deterministic, regardless of how the input is split into files.
    """
    customers = _compute_rfm_metrics(Extracts(spark, source_dir))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(None).cast("int"))
    features_df = customers.withColumn("point", _standardise_features(customers))
    centroids = _fit_centroids(
        features_df.groupBy("point").agg(count("*").alias("customers"))
    )
    centroids_by_revenue = sorted(
        centroids, key=lambda centre: centre[::-1], reverse=True
    )
    return features_df.select(
        *customers.columns, _assign_cluster(centroids_by_revenue).alias("segment")
    )


def _compute_rfm_metrics(extracts: Extracts) -> DataFrame:
    sales = Sales.of(extracts, "order_date IS NOT NULL").weighted(
        ["customer_id", "order_date"]
    )
    customer_metrics = materialize(
        sales.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            countDistinct("order_id").alias("order_count"),
            sum_or_zero("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
        .join(extracts.read("sales_customers").select("customer_id"), "customer_id")
    )
    (latest_order_date,) = customer_metrics.agg(F.max("last_order")).first()
    recency = datediff(lit(latest_order_date), "last_order").alias("recency_days")
    return customer_metrics.select("customer_id", recency, "order_count", "revenue")


def _standardise_features(customers: DataFrame) -> Column:
    features = [
        log1p("recency_days"),
        log1p("order_count"),
        log1p(expr("double(greatest(revenue, 0))")),
    ]
    feature_stats = customers.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled_features = (
        (
            (feature - _round_for_determinism(mean)) / _round_for_determinism(stddev)
            if has_variance
            else lit(0.0)
        )
        for feature, (mean, stddev, has_variance) in zip(
            features, feature_stats, strict=True
        )
    )
    return array(*scaled_features)


def _round_for_determinism(moment: float) -> float:
    """Round to nine significant digits, as the trailing digits depend on summation order."""
    return float(f"{moment:.9g}")


def _assign_cluster(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to each row's `point`."""
    distances = array(*map(_squared_distance_to, centroids))
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distance_to(centre: list[float]) -> Column:
    return sum(
        (col("point")[axis] - coordinate) ** 2 for axis, coordinate in enumerate(centre)
    )


def _fit_centroids(points: DataFrame) -> list[list[float]]:
    """Fit k-means on distinct points weighted by customer count, and return the centroids."""
    points = materialize(points)
    num_points = points.count()
    if num_points <= NUM_SEGMENTS:
        return [row.point for row in points.collect()]
    # Seeded initialisation samples per partition, so partitioning must depend only on the data.
    training_df = (
        points.repartition(math.ceil(num_points / POINTS_PER_PARTITION), "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector("point"))
    )
    # Initialisation can miss a rare point or leave a cluster empty; if so, retry with more steps.
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=NUM_SEGMENTS,
            weightCol="customers",
            seed=attempt,
            initSteps=2 * (attempt + 1),
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        ).fit(training_df)
        if centroids := _refine_centroids(
            points, [centre.tolist() for centre in model.clusterCenters()]
        ):
            return centroids
    raise RuntimeError(
        f"k-means left a segment empty in each of {MAX_ATTEMPTS} attempts"
    )


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]] | None:
    """Run Lloyd iterations until few customers would change segment.

    Each iteration lowers the sum of squared distances, so the loop terminates. Return None if any
    segment is empty.
    """
    weighted_mean_exprs = (
        f"sum(point[{axis}] * customers) / sum(customers)" for axis in range(3)
    )
    mean = expr(f"array({', '.join(weighted_mean_exprs)})")
    while True:
        segments = sorted(
            points.groupBy(_assign_cluster(centroids)).agg(mean).collect()
        )
        if len(segments) < NUM_SEGMENTS:
            return None
        means = [list(map(_round_for_determinism, centre)) for _, centre in segments]
        unchanged_count = when(
            _assign_cluster(means) == _assign_cluster(centroids), col("customers")
        ).otherwise(0)
        if (
            points.agg(F.sum(unchanged_count) / F.sum("customers")).first()[0]
            >= CONVERGENCE_FRACTION
        ):
            return centroids
        centroids = means
