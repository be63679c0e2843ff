"""The warehouse: a directory of source extracts and the data lake that stores its tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmart.session import run_concurrently
from sparkmart.sources.extracts import Extracts, count_rows_per_folder
from sparkmart.sources.files import Location
from sparkmart.sources.lake import AlreadyLoadedError, Table
from sparkmart.star import members
from sparkmart.star.dimension import Dimension, DimensionSpec
from sparkmart.star.fact import SalesFact

KEYED_DIMENSIONS = ("dim_customer", "dim_stock_item", "dim_supplier")


class Warehouse:
    """Provides access to a job's source extracts and target tables.

    Without a `lake_root`, the job uses an empty lake in the shared scratch directory that lasts
    for the lifetime of the Spark application. This allows a dry run on real data without
    modifying existing tables.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, lake_root: str | None = None
    ):
        self.spark = spark
        self.extracts = Extracts(spark, source_dir)
        self.root = str(lake_root or Location.new_scratch_folder(spark).uri).rstrip("/")
        self.customers = self._dimension(members.CUSTOMER)
        self.stock_items = self._dimension(members.STOCK_ITEM)
        self.item_history = self._dimension(members.STOCK_ITEM_HISTORY)
        self.suppliers = self._dimension(members.SUPPLIER)
        self.dates = self.table("star/dim_date", members.DATE_SCHEMA)
        self.fact = SalesFact(spark, f"{self.root}/star/fact_sales")
        self.star_tables = {
            "dim_customer": self.customers.table,
            "dim_stock_item": self.stock_items.table,
            "dim_supplier": self.suppliers.table,
            "dim_date": self.dates,
            "fact_sales": self.fact.table,
        }

    def table(
        self,
        relative_path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> Table:
        """Return the table at `relative_path` under the lake root."""
        return Table(self.spark, f"{self.root}/{relative_path}", schema, partition_by)

    def load_dimension(self, name: str) -> None:
        """Run a dimension's initial load. Raise AlreadyLoadedError if it is already loaded."""
        match name:
            case "dim_customer":
                self.customers.load_first_batch(
                    members.build_initial_customers(self.extracts)
                )
            case "dim_stock_item":
                self.stock_items.load_first_batch(
                    members.build_initial_stock_items(self.extracts)
                )
            case "dim_supplier":
                self.suppliers.load_first_batch(
                    members.build_initial_suppliers(self.extracts)
                )
            case "dim_date" if self.dates.published:
                raise AlreadyLoadedError(f"{self.dates.root} has already been loaded")
            case "dim_date":
                self.dates.replace(members.build_calendar(self.extracts))
            case _:
                raise ValueError(f"There is no dimension named {name}")

    def ensure_dimensions(self, *names: str) -> None:
        """Concurrently load any of the named dimensions that are missing from the lake."""
        missing = (name for name in names if not self.star_tables[name].published)
        run_concurrently(
            self.spark, *(partial(self.load_dimension, name) for name in missing)
        )

    def apply_supplier_changes(self, through: date = date.max) -> None:
        """Apply supplier changes through the given date, one batch per pending change folder."""
        raw_changes = self.extracts.delivered_through("supplier_changes", through)
        _, counts, versions = run_concurrently(
            self.spark,
            lambda: self.ensure_dimensions("dim_supplier"),
            lambda: count_rows_per_folder(raw_changes),
            lambda: members.build_supplier_versions(self.extracts, raw_changes),
        )
        self.suppliers.append_changes(
            versions, members.SUPPLIER_CHANGE_ORDER, delivered=counts
        )

    def views(self) -> dict[str, DataFrame]:
        """Return the five star schema tables, keyed by their published view names."""
        return {
            "dim_customer": self.customers.read(),
            "dim_stock_item": self.stock_items.read(),
            "dim_supplier": self.suppliers.read(),
            "dim_date": self.dates.read(),
            "fact_sales": self.fact.read(),
        }

    def _dimension(self, spec: DimensionSpec) -> Dimension:
        return Dimension(self.spark, f"{self.root}/star/{spec.name}", spec)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as a temporary SQL view, without copying the data, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
