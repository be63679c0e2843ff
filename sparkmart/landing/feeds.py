"""Text feed definitions: file locations and the columns to read."""

from dataclasses import dataclass, replace
from datetime import date

from sparkmart.functions.values import (
    BIGINT,
    DATE,
    INT,
    PRICE,
    TEXT,
    TIMESTAMP,
    TINYINT,
    Text,
    ValueType,
)

DATE_PLACEHOLDER = "{date}"


@dataclass(frozen=True)
class Field:
    """A column to read. `source` is its header name or 1-based position."""

    name: str
    source: str | int
    type: ValueType
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """A feed of `.csv` files directly in `folder`, with `{date}` marking any delivery date."""

    name: str
    folder: str
    fields: tuple[Field, ...]

    @property
    def dated(self) -> bool:
        return DATE_PLACEHOLDER in self.folder

    @property
    def path_pattern(self) -> str:
        """Regex matching the feed's file paths. Group 1 captures the date segment, if any."""
        folder_pattern = "([^/]*)".join(
            rf"\Q{part}\E" for part in self.folder.split(DATE_PLACEHOLDER)
        )
        return rf"\A{folder_pattern}/[^/]*\.csv\z"

    def path_prefix(self, folder_date: date | None = None) -> str:
        """Return the path prefix of all the feed's files, or of those for `folder_date`."""
        if folder_date is None:
            return self.folder.partition(DATE_PLACEHOLDER)[0]
        return self.folder.replace(DATE_PLACEHOLDER, folder_date.isoformat()) + "/"


ORDERS = Feed(
    name="orders",
    folder="orders/OrderDatePartition={date}",
    fields=(
        Field("order_id", "OrderID", BIGINT),
        Field("customer_id", "CustomerID", BIGINT),
        Field("order_date", "OrderDate", DATE),
        Field("comments", "Comments", TEXT),
    ),
)

ORDER_LINES = Feed(
    name="order_lines",
    folder="orderlines/OrderDate={date}",
    fields=(
        Field("order_line_id", "OrderLineID", BIGINT),
        Field("order_id", "OrderID", BIGINT),
        Field("stock_item_id", "StockItemID", BIGINT),
        Field("quantity", "Quantity", INT),
        Field("unit_price", "UnitPrice", PRICE),
    ),
)

SUPPLIER_CHANGES = Feed(
    name="supplier_changes",
    folder="changes/{date}/suppliers",
    fields=(
        Field("supplier_id", "SupplierID", BIGINT),
        Field("supplier_name", "SupplierName", TEXT),
        Field("supplier_category_id", "SupplierCategoryID", BIGINT),
        Field("payment_days", "PaymentDays", INT),
        Field("valid_from", "ValidFrom", TIMESTAMP),
    ),
)

# The same files, read for the dimension load: each version requires supplier_id and valid_from.
SUPPLIER_VERSIONS = replace(
    SUPPLIER_CHANGES,
    name="supplier_versions",
    fields=tuple(
        replace(field, required=field.name in ("supplier_id", "valid_from"))
        for field in SUPPLIER_CHANGES.fields
    ),
)

CUSTOMER_CHANGES = Feed(
    name="customer_changes",
    folder="changes/{date}/customers",
    fields=(
        Field("customer_id", "CustomerID", BIGINT, required=True),
        Field("customer_name", "CustomerName", TEXT),
        Field("customer_category_id", "CustomerCategoryID", BIGINT),
        Field("valid_from", "ValidFrom", TIMESTAMP, required=True),
    ),
)

STATE_PROVINCES = Feed(
    name="state_provinces",
    folder="stateprovinces",
    fields=(
        Field("state_province_id", "StateProvinceID", TINYINT),
        Field("state_province_code", "StateProvinceCode", Text(2, "char")),
        Field("state_province_name", "StateProvinceName", Text(30)),
        Field("country_id", "CountryID", TINYINT),
        Field("sales_territory", "SalesTerritory", Text(14)),
        Field("latest_recorded_population", "LatestRecordedPopulation", INT),
    ),
)

# Read by position: the source often renames these columns but never reorders them.
COUNTRIES = Feed(
    name="countries",
    folder="countries",
    fields=(
        Field("country_id", 1, TINYINT),
        Field("country", 2, Text(50)),
        Field("iso_code3", 4, Text(3, "char")),
        Field("country_type", 6, Text(50)),
        Field("latest_recorded_population", 7, INT),
        Field("continent", 8, Text(50)),
        Field("region_name", 9, Text(50)),
        Field("subregion_name", 10, Text(50)),
    ),
)
