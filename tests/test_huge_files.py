"""Tests for delimited files too large for one task. All data, valid or malformed, is synthetic."""

import itertools
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from sparkmart.sources import delimited
from sparkmart.sources.extracts import Extracts
from sparkmart.sources.schemas import SCHEMAS
from tests.support import to_multiset

SCHEMA = "id int, name string, note string"
VALUES = [
    "".join(chars)
    for n in range(5)
    for chars in itertools.product('é"|\n\r\\', repeat=n)
]
ROWS = [
    (n, value or None, VALUES[n * 7 % len(VALUES)] or None)
    for n, value in enumerate(VALUES)
]


@pytest.fixture(autouse=True)
def small_blocks(spark, monkeypatch):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    monkeypatch.setattr(delimited, "MAX_BYTES_PER_TASK", 4096)


def write_file(path: Path, rows, header: str = "id|name|note", tail: str = "") -> None:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set('"|\n\r') else text
        )

    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [header, *("|".join(map(format_field, row)) for row in rows), tail]
    path.write_bytes("\n".join(lines).encode())


def read_with_spark_csv(spark, directory: Path, schema: str = SCHEMA):
    return (
        spark.read.schema(schema)
        .options(**delimited.get_read_options(schema))
        .csv(str(directory))
    )


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_multiline_values_spanning_blocks_are_read_in_parallel(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    embedded_records_row = (-1, "\n".join(f"{n}|a|b" for n in range(2000)), None)
    write_file(
        tmp_path / "huge one.csv", [*ROWS, embedded_records_row, *ROWS], tail="\n"
    )
    write_file(tmp_path / "small.csv", ROWS[:20])
    df = delimited.read_delimited(spark, str(tmp_path), SCHEMA)
    assert to_multiset(df) == Counter([*ROWS * 2, embedded_records_row, *ROWS[:20]])
    assert to_multiset(df) == to_multiset(read_with_spark_csv(spark, tmp_path))
    assert df.select(spark_partition_id()).distinct().count() > 10


def test_files_with_unescaped_quotes_match_spark_csv_reader(spark, tmp_path):
    write_file(tmp_path / "a.csv", ROWS[:400], tail='1|a 5" pipe|x\n')
    write_file(tmp_path / "b.csv", ROWS[:400])
    write_file(tmp_path / "c.csv", ROWS[:400], tail='1|a 5" pipe|x\n2|y|z\n3|a 6"|x\n')
    df = delimited.read_delimited(spark, str(tmp_path), SCHEMA)
    assert to_multiset(df) == to_multiset(read_with_spark_csv(spark, tmp_path))
    assert df.count() == 1204


@pytest.mark.parametrize(
    "flaw", [{"header": "id|note|name"}, {"tail": "one|b|c"}, {"tail": "1|b"}]
)
def test_read_fails_on_invalid_header_value_or_field_count(spark, tmp_path, flaw):
    write_file(tmp_path / "a.csv", ROWS[:400], **flaw)
    with pytest.raises(Exception, match="header does not conform|MALFORMED"):
        delimited.read_delimited(spark, str(tmp_path), SCHEMA).collect()


def test_extract_round_trip_preserves_types(spark, small_dir, tmp_path):
    orders_df = Extracts(spark, small_dir).read("sales_orders")
    delimited.write_delimited(orders_df.coalesce(1), str(tmp_path / "sales_orders"))
    expected_df = read_with_spark_csv(
        spark, tmp_path / "sales_orders", SCHEMAS["sales_orders"]
    )
    actual_df = Extracts(spark, tmp_path).delivered_through(
        "sales_orders", date(2020, 1, 1)
    )
    assert actual_df.schema == expected_df.schema
    assert to_multiset(actual_df) == to_multiset(
        expected_df.filter("folder_date <= '2020-01-01'")
    )


def test_partition_filter_prunes_large_files_from_other_days(
    spark, tmp_path, monkeypatch
):
    for day in (3, 4):
        write_file(tmp_path / f"day=2022-01-0{day}" / "a.csv", ROWS[: day * 200])
    captured_dfs = []
    number_lines = delimited.number_lines
    monkeypatch.setattr(
        delimited,
        "number_lines",
        lambda lines: captured_dfs.append(lines) or number_lines(lines),
    )
    df = delimited.read_delimited(
        spark, str(tmp_path), f"{SCHEMA}, day date", "day(day) = 3"
    )
    assert to_multiset(df) == Counter((*row, date(2022, 1, 3)) for row in ROWS[:600])
    assert set(to_multiset(captured_dfs[0].select("day"))) == {(date(2022, 1, 3),)}
