"""Casts that behave the same whether or not the session runs in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, raise_error, rpad, when
from pyspark.sql.types import DataType, TimestampNTZType


def checked_cast(column: str, data_type: DataType) -> Column:
    """Cast a column, failing the job on a value that does not fit instead of silently overflowing."""
    value = col(column)
    converted = value.try_cast(data_type)
    error_prefix = f"{column} does not fit {data_type.simpleString()}: "
    cast_error = raise_error(concat(lit(error_prefix), value.cast("string")))
    return when(value.isNotNull() & converted.isNull(), cast_error).otherwise(converted)


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast to string. NTZ timestamps get six fractional digits and ignore the session time zone."""
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        with_decimal_point = when(text.contains("."), text).otherwise(
            concat(text, lit("."))
        )
        return rpad(with_decimal_point, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    return text
