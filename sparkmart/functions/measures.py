"""Label and measure expressions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rtrim, when

MONEY_TYPE = "decimal(38,2)"


def label(column: str) -> Column:
    """Trim trailing spaces from a manually entered name for grouping, keeping case and accents."""
    return rtrim(column).alias(column)


def line_amount(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Return quantity times unit price, exact to the cent, or null if either is null."""
    return expr(f"CAST({quantity_col} * {unit_price_col} AS {MONEY_TYPE})")


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null unless `denominator` is positive."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
