"""Test field splitting, value parsing and file I/O on synthetic pipe-delimited text."""

import itertools
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id, transform

from sparkmart.functions.fields import field_text, split_fields
from sparkmart.functions.values import (
    BIGINT,
    DATE,
    INT,
    PRICE,
    TIMESTAMP,
    TINYINT,
    Text,
)
from sparkmart.landing import feeds, intake, parsing
from sparkmart.session import materialize
from sparkmart.sources.delimited import read_delimited, write_delimited
from sparkmart.sources.lake import Table
from sparkmart.sources.text_lines import read_text_lines
from sparkmart.star.warehouse import Warehouse
from sparkmart.streaming import line_totals
from tests import awkward
from tests.support import (
    assert_matches_sql,
    to_multiset,
    corrupt_files_except,
    write_extracts,
)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def split_with_python(line: str) -> list[str | None] | None:
    fields, text, state = [], "", "start"
    for character in line + "|":
        match state, character:
            case "quoted", '"':
                state = "closed"
            case "quoted", _:
                text += character
            case _, "|":
                fields = [*fields, text or None]
                text = ""
                state = "start"
            case "start", '"':
                state = "quoted"
            case "closed", '"':
                text, state = text + '"', "quoted"
            case ("closed", _) | ("plain", '"'):
                return None
            case _:
                text, state = text + character, "plain"
    return fields if state == "start" else None


def split_with_spark(spark, lines: list[str]) -> dict[str, list | None]:
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(
        df.select("line", transform(split_fields(df.line), field_text)).collect()
    )


def write_files(root: Path, files: dict[str, list[str]]) -> None:
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("".join(f"{line}\n" for line in lines))


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = generate_all_strings('a"|\\', 7)
    assert split_with_spark(spark, lines) == {
        line: split_with_python(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    many_quotes = '"' + 'a""' * 50_000 + '"|b'
    many_fields = "|".join(['"a"'] * 50_000)
    assert split_with_spark(spark, [many_quotes, many_fields, many_fields + '"']) == {
        many_quotes: ['a"' * 50_000, "b"],
        many_fields: ["a"] * 50_000,
        many_fields + '"': None,
    }


@pytest.mark.parametrize(
    "value_type, readable, unreadable",
    [
        (
            BIGINT,
            {" -007 ": -7, str(-(2**63)): -(2**63)},
            ["+1", "1.0", "1\n", "١", str(2**63)],
        ),
        (INT, {"2147483647": 2**31 - 1}, ["2147483648", " ", "-", "1 2"]),
        (TINYINT, {"255": 255, "-0": 0}, ["256", "-1", "70000"]),
        (
            PRICE,
            {
                "2.675": Decimal("2.68"),
                "-2.675": Decimal("-2.68"),
                "0.004" + "9" * 60: 0,
            },
            ["1e2", ".5", "5.", "9999999999999999.995", "9" * 60],
        ),
        (
            DATE,
            {" 2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-2-9", "2020-02-09 1"],
        ),
        (
            TIMESTAMP,
            {"2022-01-03 23:59:59.9999999": datetime(2022, 1, 3, 23, 59, 59, 999_999)},
            [
                "2022-01-03",
                "2022-01-03 24:00:00",
                "2022-01-03 10:00:00Z",
                "2022-01-32 10:00:00",
            ],
        ),
        (Text(2), {"é": "é", " a": " a"}, ["éa", "ab "]),
    ],
)
def test_parses_valid_values_and_returns_null_for_invalid(
    spark, value_type, readable, unreadable
):
    df = spark.createDataFrame(
        [(text,) for text in [*readable, *unreadable]], "text string"
    )
    parsed = dict(df.select("text", value_type.parse(df.text)).collect())
    assert parsed == readable | dict.fromkeys(unreadable)


def test_delimited_round_trip_preserves_text(spark, tmp_path):
    texts = (
        generate_all_strings('a"|\\\n\r #\t\x00﻿', 4)
        + awkward.EDGE_CASE_NAMES
        + ["null", "name", "y" * 99_999]
    )
    schema = "name string, id int, note string"
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], schema
    )
    write_delimited(df.repartition(3), str(tmp_path / "out"))
    assert to_multiset(read_delimited(spark, str(tmp_path / "out"), schema)) == Counter(
        (text or None, n, text or None) for n, text in enumerate(texts)
    )


def test_read_delimited_raises_on_header_mismatch(spark, tmp_path):
    write_files(tmp_path, {"swapped.csv": ["b|a", "1|2"]})
    with pytest.raises(Exception, match="swapped.csv"):
        read_delimited(spark, str(tmp_path), "a int, b int").collect()


def test_large_delimited_file_without_string_columns_is_read_in_parallel(
    spark, tmp_path
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    write_files(
        tmp_path, {"large.csv": ["a|b", *(f'"{n}"|{n % 3 or ""}' for n in range(3000))]}
    )
    df = read_delimited(spark, str(tmp_path), "a int, b int")
    assert df.select(spark_partition_id()).distinct().count() > 5
    assert to_multiset(df) == Counter((n, n % 3 or None) for n in range(3000))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    files = {
        "a=1/big file+1.csv": [f"row {n}" * (n % 3) for n in range(3000)],
        "b.txt": ["one"],
    }
    write_files(tmp_path / "my landing", files)
    assert to_multiset(read_text_lines(spark, str(tmp_path / "my landing"))) == Counter(
        (path, number, line)
        for path in files
        for number, line in enumerate(files[path], start=1)
    )


def test_text_files_and_landing_lines_table_produce_same_rows(
    spark, tmp_path, awkward_dir
):
    files = defaultdict(list)
    for path, _, text in awkward.TABLES["landing_lines"]:
        if "no-header" not in path:
            files[path].append(text)
    write_files(tmp_path / "landing_lines", files)
    orders_df = intake.landed_orders_read(spark, str(tmp_path))
    assert_matches_sql(orders_df, awkward_dir, "landed_orders_read")

    lines = [
        (path, *line) for path in files for line in enumerate(files[path], start=1)
    ]
    table_source = write_extracts(tmp_path / "table", {"landing_lines": lines})
    totals_df = line_totals.stream_landed_line_totals(spark, str(tmp_path))
    assert_matches_sql(totals_df, table_source, "stream_landed_line_totals")


def test_text_files_outside_prefix_are_not_opened(spark, tmp_path):
    write_files(
        tmp_path,
        {"wanted/a.csv": ["kept"], "other/not-really.gz": ["unreadable as gzip"]},
    )
    assert to_multiset(read_text_lines(spark, str(tmp_path), "wanted/")) == {
        ("wanted/a.csv", 1, "kept"): 1
    }


def test_single_large_file_is_parsed_in_parallel(spread_spark):
    lines_df = spread_spark.range(1, 40_001, numPartitions=8).selectExpr(
        "'orders/OrderDatePartition=2022-01-03/huge.csv' AS file_path",
        "id AS line_number",
        "IF(id = 1, 'OrderID', string(id)) AS line_text",
    )
    parsed_df = parsing.parse_and_validate(materialize(lines_df), feeds.ORDERS).filter(
        "order_id = line_number"
    )
    sizes = [
        size for _, size in parsed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 39_999 and max(sizes) <= 20_000


def test_every_data_line_is_accepted_or_quarantined_unchanged(spark, awkward_dir):
    input_lines = {
        line
        for line in awkward.TABLES["landing_lines"]
        if Path(line[0]).match("stateprovinces/*.csv") and line[1] > 1
    }
    result = intake.ingest_feed(Warehouse(spark, awkward_dir), feeds.STATE_PROVINCES)
    rejected_lines = set(
        to_multiset(result.rejected.select("file_path", "line_number", "line_text"))
    )
    assert rejected_lines < input_lines
    assert result.accepted.count() == len(input_lines - rejected_lines)


def test_reingested_partition_is_overwritten_and_readable_in_isolation(
    spark, awkward_dir, lake
):
    initial_df = intake.landed_orders_read(spark, awkward_dir, lake)
    reingested_rows = to_multiset(
        intake.landed_orders_read(spark, awkward_dir, lake, date(2022, 1, 4))
    )
    table = Table(spark, f"{lake}/landed/orders", initial_df.schema, "file_path_date")
    assert to_multiset(table.read()) == to_multiset(initial_df)

    corrupt_files_except(lake, "file_path_date=2022-01-04")
    assert (
        to_multiset(table.read().filter("file_path_date = '2022-01-04'"))
        == reingested_rows
    )


def test_row_count_mismatch_prevents_publish(spark, awkward_dir, lake):
    original_accepted = parsing.accepted
    with mock.patch.object(
        parsing, "accepted", lambda *args: original_accepted(*args).limit(1)
    ):
        with pytest.raises(intake.RowCountMismatchError):
            intake.landed_order_lines_validate(spark, awkward_dir, lake)
    assert not list(Path(lake).rglob("*.json"))
