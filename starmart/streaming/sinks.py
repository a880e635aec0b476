"""Restart-safe sinks for streaming jobs.

Aggregating streams run in update mode: each micro-batch emits only the
groups it changed, with their full current values. The batch is written to
``<sink>/batch_id=<n>`` with overwrite, so a batch replayed after a restart
replaces its own earlier attempt instead of adding to it. The current table
is each key's row from its latest batch. Every ``SNAPSHOT_EVERY`` batches it is
stored as a whole, so reading it takes one snapshot and the few batches after it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


#: Micro-batches from one snapshot of the current table to the next.
SNAPSHOT_EVERY = 50


def upsert_writer(sink: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch by ``keys`` into the current table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            # A replayed batch starts from the snapshot before the one that it writes again.
            current = latest_rows(batch.sparkSession, sink, keys, batch.schema, before=batch_id)
            current.write.mode("overwrite").parquet(f"{sink}/snapshots/upto={batch_id}")

    return write


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All micro-batches written to ``sink`` (with batch_id), or no rows if none was."""
    if path_exists(spark, sink):
        return spark.read.parquet(sink)
    return spark.createDataFrame([], StructType(schema.fields + [StructField("batch_id", LongType())]))


def _newest_snapshot(spark: SparkSession, sink: str, before: int | None) -> int:
    """Last micro-batch in the newest complete snapshot (of those before ``before``), or -1."""
    folder = f"{sink}/snapshots"
    if not path_exists(spark, folder):
        return -1
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    numbers = sorted((int(e.getPath().getName().removeprefix("upto=")) for e in entries), reverse=True)
    complete = (n for n in numbers if (before is None or n < before) and path_exists(spark, f"{folder}/upto={n}/_SUCCESS"))
    return next(complete, -1)


def latest_rows(
    spark: SparkSession, sink: str, keys: list[str], schema: StructType, before: int | None = None
) -> DataFrame:
    """Each key's row from the latest micro-batch that emitted it.

    Reads the newest snapshot (of those before micro-batch ``before``, if given)
    and the batches written after it.
    """
    values = [name for name in schema.names if name not in keys]
    snapshot = _newest_snapshot(spark, sink, before)
    later = []
    while path_exists(spark, path := f"{sink}/batch_id={snapshot + 1 + len(later)}"):
        later.append(path)
    parts = [spark.read.option("basePath", sink).parquet(*later)] if later else []
    if snapshot >= 0:
        parts.append(spark.read.parquet(f"{sink}/snapshots/upto={snapshot}").withColumn("batch_id", F.lit(snapshot)))
    if not parts:
        return spark.createDataFrame([], schema)
    batches = reduce(DataFrame.unionByName, parts)
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def start_continuous(writer: DataStreamWriter, checkpoint: str, interval: str = "1 minute") -> StreamingQuery:
    """Start a stream that keeps running, one micro-batch per ``interval``."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, saving progress in ``checkpoint``.

    A later call with the same checkpoint resumes after the last committed
    batch, so no input is lost or handled twice.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
