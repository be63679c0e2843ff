"""Process all available streaming data in micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sparkmart.sources.lake import Table

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream: DataFrame, table: Table, handler: BatchHandler
) -> None:
    """Pass all new micro-batches to `handler`, which updates `table`, and then stop.

    Spark replays a batch if the query stopped before committing it. A handler that appends to its
    table must therefore publish `last_batch` with its rows, so that batches up to that ID are
    skipped on replay. The checkpoint is stored in the table's directory to keep the two together.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes.get("last_batch", -1):
            handler(batch_df, batch_id)

    query = (
        stream.writeStream.foreachBatch(process_if_new)
        .option("checkpointLocation", f"{table.root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_batch(table: Table, df: DataFrame, batch_id: int | str) -> None:
    """Write a batch's side output to its own partition, overwriting it if the batch is replayed."""
    partition = str(batch_id)
    table.publish(table.stage_partition(df, partition), replacing=[partition])
