"""Declared value types, with their constraints and the rules for parsing them from raw text.

Spark's built-in casts accept more formats than the feeds allow (`+1`, `1e3`, `2022-1-3`), so each
type validates the format first. `parse` returns null for text that is invalid for the type.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, trim, when

# Accepted value formats. Leading and trailing spaces are ignored.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches `pattern`, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *{pattern} *\z")


@dataclass(frozen=True)
class PatternType:
    """A type whose values match the regex `form` and can be cast to `stored_as`."""

    form: str
    stored_as: str

    def parse(self, text: Column) -> Column:
        return when(
            matches_pattern(text, self.form), trim(text).try_cast(self.stored_as)
        )


@dataclass(frozen=True)
class Integer:
    """An integer type ranging from `lowest` to `highest`, inclusive."""

    name: str
    lowest: int
    highest: int
    stored_as: str

    def holds(self, value: Column) -> Column:
        return value.between(self.lowest, self.highest)

    def parse(self, text: Column) -> Column:
        value = when(
            matches_pattern(text, INTEGER_PATTERN), text.try_cast(self.stored_as)
        )
        return value if self.name == self.stored_as else when(self.holds(value), value)


@dataclass(frozen=True)
class Text:
    """A string type, optionally limited to `max_bytes` in UTF-8. Never truncated or padded."""

    max_bytes: int | None = None
    kind: str = "varchar"

    @property
    def name(self) -> str:
        return "string" if self.max_bytes is None else f"{self.kind}({self.max_bytes})"

    def holds(self, value: Column) -> Column:
        return (
            lit(True)
            if self.max_bytes is None
            else octet_length(value) <= self.max_bytes
        )

    def parse(self, text: Column) -> Column:
        return when(self.holds(text), text)


ValueType = PatternType | Integer | Text

# The source system's tinyint is unsigned, so it needs Spark's smallint.
TINYINT = Integer("tinyint", 0, 255, stored_as="smallint")
SMALLINT = Integer("smallint", -(2**15), 2**15 - 1, stored_as="smallint")
INT = Integer("int", -(2**31), 2**31 - 1, stored_as="int")
BIGINT = Integer("bigint", -(2**63), 2**63 - 1, stored_as="bigint")
INTEGERS_BY_WIDTH = (TINYINT, SMALLINT, INT, BIGINT)

# Prices are rounded to cents using HALF_UP (ties round away from zero).
PRICE = PatternType(DECIMAL_PATTERN, "decimal(18,2)")
DATE = PatternType(DATE_PATTERN, "date")
TIMESTAMP = PatternType(TIMESTAMP_PATTERN, "timestamp_ntz")
TEXT = Text()
