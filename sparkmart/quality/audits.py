"""Source data audits: referential integrity, duplicate ids and names, dropped lines, date gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lead,
    lit,
    min_by,
    trim,
    when,
)

from sparkmart.functions.measures import safe_divide, sum_or_zero
from sparkmart.operators.grouping import union_all
from sparkmart.operators.ordering import add_rank_and_running_total
from sparkmart.sources.extracts import Extracts

# Foreign keys used by the star load, as (table, column, referenced extract or lookup table).
FOREIGN_KEYS = (
    ("sales_order_lines", "order_id", "sales_orders"),
    ("sales_order_lines", "stock_item_id", "stock_items"),
    ("sales_orders", "customer_id", "sales_customers"),
    ("stock_items", "supplier_id", "purchasing_suppliers"),
    ("stock_items", "color_id", "color"),
    ("stock_items", "outer_package_id", "package_type"),
    ("sales_customers", "delivery_city_id", "cities"),
    ("sales_customers", "customer_category_id", "customer_category"),
    ("sales_customers", "buying_group_id", "buying_group"),
    ("sales_customers", "delivery_method_id", "delivery_method"),
    ("cities", "state_province_id", "state_provinces"),
    ("state_provinces", "country_id", "countries"),
    ("purchasing_suppliers", "supplier_category_id", "supplier_category"),
    ("supplier_changes", "supplier_category_id", "supplier_category"),
)

DAILY_EXTRACT_KEYS = {"sales_orders": "order_id", "sales_order_lines": "order_line_id"}

ENTITY_BY_TABLE = {
    "sales_customers": "customer",
    "stock_items": "stock_item",
    "purchasing_suppliers": "supplier",
}

# Delivery metadata, ignored when comparing row contents.
DELIVERY_COLUMNS = ("last_edited_when", "folder_date")


def dangling_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the null and dangling values of each foreign key used by the star load.

    Foreign and primary keys are unioned and aggregated instead of joined. This avoids join skew
    from hot keys and fan-out from duplicates in the referenced table.
    """
    extracts = Extracts(spark, source_dir)
    key_dfs = []
    for fk_index, (table, column, parent_table) in enumerate(FOREIGN_KEYS):
        child_df = extracts.read(table)
        parent_df = extracts.read(parent_table)
        key_dfs.append(
            child_df.selectExpr(f"{fk_index} AS link", f"{column} AS key", "1 AS use")
        )
        key_dfs.append(
            parent_df.selectExpr(
                f"{fk_index} AS link", f"{parent_df.columns[0]} AS key", "0 AS use"
            )
        )
    is_dangling = expr("key IS NOT NULL AND NOT known")
    counts = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(F.sum("use").alias("uses"), (F.min("use") == 0).alias("known"))
        .groupBy("link")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(when(isnull("key"), col("uses"))).alias("null_rows"),
            F.sum(when(is_dangling, col("uses"))).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_keys"),
        )
    )
    values_sql = ", ".join(
        f"({fk_index}, '{fk[0]}', '{fk[1]}')"
        for fk_index, fk in enumerate(FOREIGN_KEYS)
    )
    fk_names = spark.sql(
        f"VALUES {values_sql} AS links (link, table_name, column_name)"
    )
    return fk_names.join(counts, "link", "left").drop("link").fillna(0)


def repeated_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate order and order line ids, flagging those with conflicting contents."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        _find_duplicate_ids(table, extracts.read(table), key)
        for table, key in DAILY_EXTRACT_KEYS.items()
    )


def shared_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers, stock items and suppliers with duplicate names.

    Matching ignores case, accents and surrounding spaces. Matches may be duplicate entries, and a
    report grouped by name merges identical spellings while keeping variants separate.
    """
    extracts = Extracts(spark, source_dir)
    names = union_all(
        extracts.read(table).selectExpr(
            f"'{table}' AS table_name",
            f"{entity}_id AS id",
            f"{entity}_name AS spelling",
        )
        for table, entity in ENTITY_BY_TABLE.items()
    )
    spellings = (
        names.filter("trim(spelling) != ''")
        .groupBy("table_name", "spelling")
        .agg(count("*").alias("members"), F.min("id").alias("first_id"))
    )
    collated_name = collate(trim("spelling"), "UNICODE_CI_AI").alias("alike")
    return (
        spellings.groupBy("table_name", collated_name)
        .agg(
            min_by("spelling", "first_id").alias("name"),
            F.min("first_id").alias("first_id"),
            F.sum("members").alias("members"),
            count("*").alias("spellings"),
        )
        .filter("members > 1")
        .drop("alike")
    )


def fact_day_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the order lines that a daily load keeps, drops and duplicates, per folder date.

    A line is `loaded` if its order is in the same folder, `late` if the order arrived earlier,
    `early` if the order only arrived later, and `orphan` otherwise.
    """
    daily_counts = _count_rows_per_order_and_day(Extracts(spark, source_dir))
    folder_date = col("folder_date")
    has_order = col("orders") > 0
    first_arrival_date = F.min(when(has_order, folder_date)).over(
        Window.partitionBy("order_id")
    )
    load_status = (
        when(has_order, "loaded")
        .when(first_arrival_date < folder_date, "late")
        .when(first_arrival_date > folder_date, "early")
        .otherwise("orphan")
    )
    lines_by_status = (
        expr(f"sum(IF(fate = '{status}', lines, 0)) AS {status}_lines")
        for status in ("loaded", "late", "early", "orphan")
    )
    return (
        daily_counts.withColumn("fate", load_status)
        .filter("lines > 0")
        .groupBy("folder_date")
        .agg(
            F.sum("lines").alias("source_lines"),
            *lines_by_status,
            expr("sum(lines * orders) AS fact_rows"),
            sum_or_zero(when(~has_order, col("quantity"))).alias("dropped_quantity"),
        )
    )


def line_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count order lines by their delay in days from the first arrival of their order.

    `share_by_then` is the cumulative share of lines received within that delay. It shows how long
    to wait for a match and how far back to backfill. Orphan lines are excluded.
    """
    first_arrival_date = expr("min(IF(orders > 0, folder_date, NULL))").over(
        Window.partitionBy("order_id")
    )
    counts_by_delay = (
        _count_rows_per_order_and_day(Extracts(spark, source_dir))
        .withColumn("days_late", datediff("folder_date", first_arrival_date))
        .filter("lines > 0 AND days_late IS NOT NULL")
        .groupBy("days_late")
        .agg(F.sum("lines").alias("line_count"))
    )
    return add_rank_and_running_total(
        counts_by_delay, ["days_late"], "line_count"
    ).select(
        "days_late",
        "line_count",
        safe_divide("running_total", "grand_total").alias("share_by_then"),
    )


def missing_folder_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the date ranges with missing daily folders for orders or order lines.

    The audited period spans the folders of both tables. Sentinel dates just outside that period
    let leading and trailing gaps be detected like any other gap.
    """
    extracts = Extracts(spark, source_dir)
    folder_dates = union_all(
        extracts.read(table).select(lit(table).alias("table_name"), "folder_date")
        for table in DAILY_EXTRACT_KEYS
    ).distinct()
    sentinel_dates = (
        folder_dates.selectExpr(
            "array(min(folder_date) - 1, max(folder_date) + 1) AS fences"
        )
        .select(explode("fences").alias("folder_date"))
        .withColumn("table_name", explode(lit(list(DAILY_EXTRACT_KEYS))))
    )
    next_date = lead("folder_date").over(
        Window.partitionBy("table_name").orderBy("folder_date")
    )
    return (
        folder_dates.unionByName(sentinel_dates)
        .select(
            "table_name",
            date_add("folder_date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
        )
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .filter("missing_days > 0")
    )


def _count_rows_per_order_and_day(extracts: Extracts) -> DataFrame:
    """Count `lines` and `orders` per order id and folder, limiting each id to one row per day."""
    lines = extracts.read("sales_order_lines").select(
        "order_id", "folder_date", "quantity", lit(True).alias("is_line")
    )
    orders = extracts.read("sales_orders").select("order_id", "folder_date")
    return (
        union_all([lines, orders])
        .groupBy("order_id", "folder_date")
        .agg(
            count("is_line").alias("lines"),
            count_if(isnull("is_line")).alias("orders"),
            F.sum("quantity").alias("quantity"),
        )
    )


def _find_duplicate_ids(table: str, rows: DataFrame, key: str) -> DataFrame:
    content_columns = [
        column for column in rows.columns if column not in DELIVERY_COLUMNS
    ]
    versions = rows.groupBy(*content_columns).agg(
        count("*").alias("copies"),
        F.min("folder_date").alias("first_folder_date"),
        F.max("folder_date").alias("last_folder_date"),
    )
    return (
        versions.groupBy(col(key).alias("repeated_id"))
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_folder_date").alias("first_folder_date"),
            F.max("last_folder_date").alias("last_folder_date"),
        )
        .filter("copies > 1")
        .selectExpr(f"'{table}' AS table_name", "*", "versions > 1 AS conflicting")
    )
