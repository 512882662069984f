"""Reading the raw feed as a stream and running a stream to completion.

The feed is a folder of Parquet files. A file stream reads it under the
declared schema and remembers in its checkpoint which files it has taken,
so a restarted stream resumes after the last committed file: nothing is
read twice and nothing is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starling.carsales import RAW_COLUMNS, RAW_SCHEMA


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed files at ``path``, a folder or a single file, as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.load(path).select(*RAW_COLUMNS)


def _finish(writer: DataStreamWriter, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def to_parquet(df: DataFrame, path: str, checkpoint: str, once: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append the stream to a Parquet folder.

    The file sink commits each trigger's files in its own log, so readers
    of ``path`` see every row exactly once, also across restarts.
    """
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _finish(writer, checkpoint, once)


def for_each_batch(
    df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True, mode: str = "append"
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch.

    A batch whose handling failed is handed over again with the same id
    after a restart, so ``handle`` must be idempotent; all handlers here
    are merges that give the same table when repeated.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(handle)
    return _finish(writer, checkpoint, once)
