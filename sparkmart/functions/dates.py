"""Helpers for date keys and date filters."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, expr, lit

UNDATED = "undated"


def date_key(date_col: str) -> Column:
    """Convert a date to its date dimension key, the integer yyyymmdd."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def date_key_to_date(key_col: str) -> Column:
    """Convert a yyyymmdd key to a date."""
    return expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def month_index(date_col: str) -> Column:
    """Return a month index that increases by one each month, including across years."""
    return expr(f"year({date_col}) * 12 + month({date_col})")


def month_partition_name(date_col: Column | str) -> Column:
    """Return the monthly partition name for a date: yyyy-MM, or `undated` for null."""
    return coalesce(date_format(date_col, "yyyy-MM"), lit(UNDATED))


def build_date_filter(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on `dates` that supports partition and row group pruning."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
