"""Helpers for writing a stream to a table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from comeback.sources.tables import UpsertTable

FILES_PER_BATCH = 1_000


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first appears. Requires update mode.

    Streaming `dropDuplicates` shuffles every duplicate of a row to the same task. An aggregation
    combines duplicates before the shuffle; a row is new if it has appeared in only one batch.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def run_available_now(writer: DataStreamWriter, job_dir: str) -> None:
    """Run a streaming query over all available input, checkpointing under `job_dir`."""
    writer = writer.option("checkpointLocation", f"{job_dir}/progress").trigger(
        availableNow=True
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def discard(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink. Spark must evaluate it to commit its state."""
    batch_df.write.format("noop").mode("append").save()


def upsert_stream(
    table: UpsertTable,
    stream: DataFrame,
    job_dir: str,
    compute_changes: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each micro-batch into a table exactly once, and return the table's contents.

    `compute_changes` maps a batch and its tag to the rows to upsert. By default, the table's
    merge function is applied to the batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.has_written(tag):
            discard(batch_df)
        else:
            table.upsert(
                (
                    compute_changes(batch_df, tag)
                    if compute_changes
                    else table.merge(batch_df)
                ),
                tag,
            )

    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch), job_dir
    )
    return table.read()
