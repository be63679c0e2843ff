"""Expressions that split pipe-delimited lines into fields.

A field must either contain no pipes or quotes, or be enclosed in double quotes with inner quotes
escaped as `""`. Spark's CSV reader repairs lines that break this rule; these expressions flag them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^|"]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:\|{FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit("|")), lit(rf"({FIELD_PATTERN})\|"), 1
    )
    return when(~line.contains('"'), split(line, r"\|")).when(
        line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field. An empty field, quoted or not, becomes null."""
    unquoted = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
