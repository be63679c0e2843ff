"""Helpers for running Python functions over batches of texts on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import sparkmart
from sparkmart.sources.files import Location

# Workers use tens of bytes of memory per input byte, so Spark's default batch size is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
ROWS_PER_RESULT_BATCH = 4096

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def make_batch_udf(
    spark: SparkSession, batch_fn: Callable[..., Sequence | pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `batch_fn`, which maps one list per column to one value per row."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = batch_fn(*(values.to_pylist() for values in columns))
        if isinstance(result, pa.Array):
            return result.cast(arrow_type)
        return pa.array(result, arrow_type)

    # Mark the UDF nondeterministic so that filter pushdown does not copy it and run it twice.
    return arrow_udf(process_batch, spark_type).asNondeterministic()


def flat_map_texts(
    texts: DataFrame,
    batch_fn: Callable[[list[bytes]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Map each (`key`, `text`) row to zero or more rows, streamed out in small batches.

    `batch_fn` yields a text's index within its batch, followed by the values for `schema_ddl`.
    """
    prepare_workers(texts.sparkSession)
    value_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(value_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(
                batch_fn(batch["text"].to_pylist()), ROWS_PER_RESULT_BATCH
            ):
                text_indices, *values = map(list, zip(*rows, strict=True))
                result = pa.record_batch(values, schema=arrow_schema)
                yield result.add_column(0, "key", batch["key"].take(text_indices))

    return texts.mapInArrow(
        process_batches, StructType([texts.schema["key"], *value_schema])
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.sparkContext not in _prepared_contexts:
        _ship_package(spark)
        _prepared_contexts.add(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    package = Path(sparkmart.__file__).parent
    if not package.is_dir():
        return  # Running from an archive that spark-submit has already shipped.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = Location.new_scratch_folder(spark).uri
    zip_location = Location(spark, f"{folder}/{Path(folder).name}.zip")
    zip_location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.absolute_uri())
