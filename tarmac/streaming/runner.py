"""Starting stream writers and running them over the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac.operators.messages import decode_with_reason
from tarmac.schema import CORE_NAMES
from tarmac.sources.tables import read_if_there


def decoded_stream(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a message stream into accepted flight rows and rejects."""
    decoded = decode_with_reason(messages)
    accepted = decoded.where(F.col("reason").isNull()).select("topic_partition", "topic_offset",
                                                              *CORE_NAMES)
    return accepted, rejected(decoded)


def rejected(decoded: DataFrame) -> DataFrame:
    """The rejected ones of decoded messages, with their text and reason."""
    return decoded.where(F.col("reason").isNotNull()).select("topic_partition", "topic_offset", F.col("value_text").alias("value"), "reason")


def quarantine_writer(rejects: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Rejected messages appended exactly once to a Parquet quarantine table."""
    return (rejects.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def run_available(writers: list[DataStreamWriter]) -> list[StreamingQuery]:
    """Run every writer over all input available now, then stop them.  If one
    query fails, the others are stopped before the error is raised."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def write_result(batch: DataFrame, path: str) -> None:
    """Replace the result table with ``batch``; a replayed batch writes the same."""
    batch.write.mode("overwrite").parquet(path)


def ensure_result(spark: SparkSession, path: str, empty: DataFrame) -> None:
    """Write an empty result once, so the result can be read before any data."""
    if not read_if_there(spark, path, empty.schema).inputFiles():
        empty.write.mode("append").parquet(path)


def complete_mode_writer(aggregate: DataFrame, finish: Callable[[DataFrame], DataFrame],
                         result_path: str, checkpoint: str) -> DataStreamWriter:
    """Keep ``finish(aggregate)`` in ``result_path`` after every trigger.

    The aggregate is emitted whole (complete mode) from the state store; its
    size is one row per group, bounded by the number of keys, not messages.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_result(finish(batch), result_path)

    return (aggregate.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint))


def foreach_writer(result: DataFrame, callback: Callable[[object], None], checkpoint: str,
                   complete: bool = True) -> DataStreamWriter:
    """Call ``callback(row)`` on the executors for every output row of each
    trigger, as a per-row side effect."""
    return (result.writeStream.foreach(callback).option("checkpointLocation", checkpoint)
            .outputMode("complete" if complete else "append"))
