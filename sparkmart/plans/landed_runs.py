"""End-to-end loads from landing zone text files into the star schema."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, regexp_extract, when, xxhash64

from sparkmart.landing import feeds, parsing
from sparkmart.landing.feeds import Feed
from sparkmart.landing.intake import IngestionResult, ingest_lines, ingest_feed
from sparkmart.operators.grouping import get_latest_per_key
from sparkmart.session import run_concurrently
from sparkmart.sources.sales import Sales
from sparkmart.star import members
from sparkmart.star.dimension import LANDED
from sparkmart.star.keying import FactKeys
from sparkmart.star.warehouse import Warehouse

DAILY_FEEDS = (feeds.SUPPLIER_VERSIONS, feeds.ORDER_LINES, feeds.ORDERS)


def landed_customer_dimension_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load batch 01 of the customer dimension with state provinces and countries from text files.

    Both feeds are repeated snapshots, deduplicated to the last valid record per ID in file and line
    order. Malformed records are quarantined. Raises an error if the batch is already loaded.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    warehouse.customers.require_empty()

    def ingest_latest_records(feed: Feed) -> DataFrame:
        snapshots = ingest_feed(warehouse, feed).accepted
        return get_latest_per_key(
            snapshots, [feed.fields[0].name], parsing.SOURCE_LOCATION_COLUMNS
        )

    provinces, countries = run_concurrently(
        spark,
        *(
            partial(ingest_latest_records, feed)
            for feed in (feeds.STATE_PROVINCES, feeds.COUNTRIES)
        ),
    )
    customers = members.build_initial_customers(
        warehouse.extracts,
        state_provinces=provinces,
        countries=countries.withColumnRenamed("country", "country_name"),
    )
    warehouse.customers.load_first_batch(customers)
    return warehouse.customers.read()


def landed_warehouse_run(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load supplier changes, then sales, for each day with new landing files.

    Supplier keys are resolved as of the order date, using only changes received by the load date.
    Loading days together or separately therefore gives the same rows, and restarts are idempotent.
    Malformed records are quarantined. Returns the fact rows for all landed days.
    """
    warehouse = Warehouse(spark, source_dir, lake_root)
    fact = warehouse.fact
    current_signatures, *_ = run_concurrently(
        spark,
        lambda: _compute_folder_signatures(warehouse),
        warehouse.apply_supplier_changes,
        lambda: warehouse.ensure_dimensions("dim_customer", "dim_stock_item"),
    )
    loaded_signatures = fact.table.notes.get("landed_folders", {})
    if pending_folders := [
        folder for folder, _ in current_signatures.items() - loaded_signatures.items()
    ]:
        ingest_tasks = (
            partial(_ingest_folders, warehouse, feed, pending_folders)
            for feed in DAILY_FEEDS
        )
        changes, lines, orders = run_concurrently(spark, *ingest_tasks)
        days = sorted({*lines.days, *orders.days})
        fact.require_after_initial(days)

        supplier_changes = changes.accepted.withColumnRenamed(
            "file_path_date", "folder_date"
        )
        versions = members.build_supplier_versions(warehouse.extracts, supplier_changes)
        warehouse.suppliers.append_changes(
            versions, members.SUPPLIER_CHANGE_ORDER, feed=LANDED
        )

        keys = FactKeys.valid_as_known_each_day(warehouse, LANDED)
        fact.replace_days(
            keys.daily_rows(
                Sales.between(lines.accepted, orders.accepted), "file_path_date"
            ),
            days,
            landed_folders=loaded_signatures | current_signatures,
            landed_days=sorted(
                {*fact.table.notes.get("landed_days", ()), *map(str, days)}
            ),
        )
    return fact.read_dated(
        [*map(date.fromisoformat, fact.table.notes.get("landed_days", ()))]
    )


def _ingest_folders(
    warehouse: Warehouse, feed: Feed, folders: list[str]
) -> IngestionResult:
    # Folders with invalid dates share one quarantine partition, so they must be written together.
    folder_filter = (
        _extract_folder_name(feed).isin(folders)
        | parsing.extract_path_date(feed).isNull()
    )
    lines = warehouse.extracts.landing_lines(feed.path_prefix(), only=folder_filter)
    return ingest_lines(warehouse, feed, lines)


def _compute_folder_signatures(warehouse: Warehouse) -> dict[str, int]:
    """Hash the file paths and sizes per dated folder of the daily feeds, for change detection."""
    folder = coalesce(*map(_extract_folder_name, DAILY_FEEDS)).alias("folder")
    signature = bit_xor(xxhash64("file_path", "length"))
    files = warehouse.extracts.landing_files()
    return dict(files.groupBy(folder).agg(signature).dropna().collect())


def _extract_folder_name(feed: Feed) -> Column:
    path = col("file_path")
    return when(
        path.rlike(feed.path_pattern), regexp_extract(path, feed.path_pattern, 1)
    )
