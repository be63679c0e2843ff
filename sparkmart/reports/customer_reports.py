"""Customer reports: cohort retention, billing hierarchies and suppliers per order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, expr, isnull, trunc, year

from sparkmart.functions.dates import month_index
from sparkmart.functions.measures import safe_divide
from sparkmart.operators.grouping import union_all
from sparkmart.operators.hierarchy import find_roots
from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize
from sparkmart.sources.extracts import Extracts
from sparkmart.star.attributes import get_stock_item_attributes


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer retention by first-order month and months since that order.

    Orders are first deduplicated by customer and month to keep the window partitions small.
    """
    active_months = (
        Extracts(spark, source_dir)
        .read("sales_orders")
        .select("customer_id", trunc("order_date", "month").alias("month"))
        .dropna()
        .distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_index("month") - month_index("cohort_month")
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def suppliers_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the distribution of distinct suppliers per order for each year.

    This shows the factor by which summing per-supplier order counts overstates the total.
    """
    extracts = Extracts(spark, source_dir)
    order_years = (
        extracts.read("sales_orders")
        .groupBy("order_id")
        .agg(year(F.min("order_date")).alias("sales_year"))
    )
    item_suppliers = get_stock_item_attributes(extracts, "supplier_id")
    supplier_counts = (
        balanced_lookup(
            extracts.read("sales_order_lines"), item_suppliers, "stock_item_id"
        )
        .groupBy("order_id")
        .agg(countDistinct("supplier_id").alias("suppliers"))
    )
    yearly_order_count = F.sum("order_count").over(Window.partitionBy("sales_year"))
    return (
        order_years.join(supplier_counts, "order_id", "left")
        .groupBy(
            "sales_year", expr("int(coalesce(suppliers, 0))").alias("supplier_count")
        )
        .agg(count("*").alias("order_count"))
        .withColumn("order_share", safe_divide("order_count", yearly_order_count))
    )


def customer_billing_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each customer's root billing account, and count customers and orders per root.

    A root is a customer that is billed to itself or has no known bill-to customer. Customers whose
    billing chain leads into a cycle are flagged and belong to no group.
    """
    extracts = Extracts(spark, source_dir)
    edges = extracts.read("sales_customers").selectExpr(
        "customer_id AS node", "bill_to_customer_id AS parent"
    )
    roots = find_roots(edges).toDF("customer_id", "root_customer_id", "depth")
    resolved_customers = roots.filter("root_customer_id IS NOT NULL")
    orders = (
        balanced_lookup(
            extracts.read("sales_orders"), resolved_customers, "customer_id"
        )
        .select("root_customer_id", "order_id")
        .distinct()
    )
    group_totals = materialize(
        union_all([resolved_customers, orders])
        .groupBy("root_customer_id")
        .agg(
            count("customer_id").alias("group_size"),
            count("order_id").alias("group_orders"),
        )
    )
    return balanced_lookup(roots, group_totals, "root_customer_id", "left").select(
        *roots.columns,
        isnull("root_customer_id").alias("in_loop"),
        "group_size",
        "group_orders"
    )
