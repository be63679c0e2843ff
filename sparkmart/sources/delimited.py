"""Read and write folders of pipe-delimited UTF-8 files with a header row."""

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    every,
    from_csv,
    inline,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
)
from pyspark.sql.types import StringType, StructField, StructType

from sparkmart.functions.fields import split_fields
from sparkmart.operators.grouping import union_all
from sparkmart.sources.files import without_wildcards
from sparkmart.sources.quoted_records import assemble_records
from sparkmart.sources.text_lines import number_lines

# Shared format options. An explicit lineSep preserves carriage returns inside values.
CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "quoteAll": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Fail fast on a header or value that does not match the schema, rather than mismapping columns.
_READ_OPTIONS = {
    **CSV_OPTIONS,
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "pathGlobFilter": "*.csv",
}

# In multiLine mode Spark reads each file in a single task. This cap keeps that task short.
ROWS_PER_FILE = 1_000_000
# Above this size, it is faster to read a multiline file's lines in parallel and reassemble them.
MAX_BYTES_PER_TASK = 2**30


def write_delimited(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write rows to a folder that must not exist yet. Every file gets a header."""
    if partition_by is None:
        writer = rows.write
    else:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def get_read_options(schema: str | StructType) -> dict[str, str]:
    """Return the CSV reader options for a schema.

    Only string columns can contain line breaks. Schemas without any, such as order lines, disable
    multiLine so that files stay splittable and can be read in parallel.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_string_cols = any(isinstance(field.dataType, StringType) for field in fields)
    return {**_READ_OPTIONS, "multiLine": str(has_string_cols).lower()}


def read_delimited(
    spark: SparkSession, folder: str, schema: str, only: Column | str = "true"
) -> DataFrame:
    """Read a folder with an explicit schema, filtered by `only`. Empty fields are read as null.

    If the folder is partitioned (`name=value`), `only` may reference only partition columns and is
    used for partition pruning. Oversized files are split across tasks even with multiline values,
    unless their header or quoting is irregular. The result is the same either way.
    """
    options = get_read_options(schema)
    df = spark.read.schema(schema).options(**options).csv(folder).filter(only)
    if options["multiLine"] == "false":
        return df
    scan = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=options["pathGlobFilter"]
    )
    oversized_scan = scan.filter(col("_metadata.file_size") > MAX_BYTES_PER_TASK)
    oversized_scan = (
        oversized_scan if scan.columns == ["value"] else oversized_scan.filter(only)
    )
    if oversized_scan.isEmpty():
        return df
    split_files, split_df = _read_in_blocks(oversized_scan, df.schema)
    return df.filter(~col("_metadata.file_path").isin(split_files)).union(
        split_df.filter(only)
    )


def read_by_header(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the schema's columns by name using each file's header, ignoring extra columns.

    Matching ignores case and underscores, so CityID matches city_id. For duplicate names, the
    first column is used. The read fails if a file is missing a declared column.
    """
    first_blocks = (
        spark.read.text(
            folder, lineSep="\n", pathGlobFilter=_READ_OPTIONS["pathGlobFilter"]
        )
        .filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
    )
    headers = first_blocks.groupBy("file_path").agg(
        min_by("value", "place").alias("header")
    )
    layouts = headers.groupBy("header").agg(collect_list("file_path")).collect()
    dfs = [
        _read_files_with_header(spark, header, files, schema)
        for header, files in layouts
    ]
    return union_all(dfs) if dfs else read_delimited(spark, folder, schema)


def _read_in_blocks(scan: DataFrame, schema: StructType) -> tuple[list[str], DataFrame]:
    """Return paths and parsed rows of scanned files with the expected header and valid quoting."""
    partition_cols = scan.columns[1:]
    data_schema = StructType(
        [field for field in schema if field.name not in partition_cols]
    )
    metadata_cols = "_metadata.file_path", "_metadata.file_block_start AS block"
    records = assemble_records(
        number_lines(
            scan.selectExpr(*metadata_cols, "value AS line_text", *partition_cols)
        )
    )
    text = col("line_text")
    is_header = col("line_number") == 1
    matches_header = replace(text, lit('"')) == CSV_OPTIONS["sep"].join(
        data_schema.names
    )
    is_well_formed = isnotnull(split_fields(text)) & (~is_header | matches_header)
    file_validity = records.groupBy("file_path").agg(
        every(is_well_formed).alias("is_regular")
    )
    valid_files = [
        row.file_path for row in file_validity.filter("is_regular").collect()
    ]
    options = {name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"}
    values = from_csv(
        text, data_schema.toDDL(), {**options, "mode": _READ_OPTIONS["mode"]}
    )
    data_records = records.filter(
        col("file_path").isin(valid_files) & ~is_header & (text != "")
    )
    # The generator blocks predicate pushdown, so the parser always parses the full record.
    parsed_df = data_records.select(inline(array(values)), *partition_cols)
    return valid_files, parsed_df.select(
        [col(field.name).cast(field.dataType) for field in schema]
    )


def _read_files_with_header(
    spark: SparkSession, header: str, files: list[str], schema: str
) -> DataFrame:
    declared_schema = StructType.fromDDL(schema)
    unmatched_fields = {
        _normalize_column_name(field.name): field for field in declared_schema
    }
    (header_names,) = csv.reader(
        [header.removeprefix("\N{BYTE ORDER MARK}")], delimiter=CSV_OPTIONS["sep"]
    )
    fields = [
        unmatched_fields.pop(
            _normalize_column_name(name), StructField(f"_skipped_{index}", StringType())
        )
        for index, name in enumerate(header_names)
    ]
    if unmatched_fields:
        raise ValueError(
            f"{files[0]} lacks {', '.join(field.name for field in unmatched_fields.values())}"
        )
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    options = {
        **get_read_options(StructType(fields)),
        "enforceSchema": "true",
        "lineSep": line_sep,
    }
    paths = [without_wildcards(unquote(file)) for file in files]
    df = spark.read.schema(StructType(fields)).options(**options).csv(paths)
    return df.select(declared_schema.names)


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()
