"""Streaming jobs over the case status change log.

The log lands as Parquet files in a folder, in any order and with repeated
deliveries of a change. Progress is saved in a checkpoint folder, so a job
stopped and started again resumes after its last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.model import STATUS_LOG_SCHEMA
from starmart.streaming.sinks import latest_rows, run_until_caught_up, upsert_writer

CURRENT_COLUMNS = ["change_id", "CaseStatusCode", "CaseStatusDescription", "changed_at"]


def status_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The status change log read as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(STATUS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def unique_changes(log: DataFrame) -> DataFrame:
    """Each change once, however often and however late it is delivered.

    The stream keeps the ids it has seen in its state store, with no
    watermark, since a repeated delivery may come at any time.
    """
    return log.dropDuplicates(["change_id"])


def current_status_updates(log: DataFrame) -> DataFrame:
    """Per case, the latest change so far by (changed_at, change_id)."""
    latest = unique_changes(log).groupBy("CaseID").agg(
        F.max(F.struct("changed_at", "change_id", "CaseStatusCode", "CaseStatusDescription")).alias("_latest")
    )
    return latest.select("CaseID", *[F.col(f"_latest.{c}").alias(c) for c in CURRENT_COLUMNS])


def current_status_writer(
    spark: SparkSession, source: str, sink: str, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """The current status stream, ready to start with a checkpoint and any trigger."""
    updates = current_status_updates(status_stream(spark, source, max_files_per_trigger))
    return updates.writeStream.outputMode("update").foreachBatch(upsert_writer(sink, ["CaseID"]))


def current_status_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current status table kept by the stream in ``sink``: every case's latest row."""
    schema = current_status_updates(spark.createDataFrame([], STATUS_LOG_SCHEMA)).schema
    return latest_rows(spark, sink, ["CaseID"], schema)


def dedup_writer(
    spark: SparkSession, source: str, sink: str, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """The change dedup stream into a Parquet sink, ready to start.

    The file sink commits each batch in its own log, so a replayed batch is
    never appended twice.
    """
    changes = unique_changes(status_stream(spark, source, max_files_per_trigger))
    return changes.writeStream.format("parquet").option("path", sink).outputMode("append")


def run_current_status(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the current status table up to date with the log in ``source``; return it.

    Each batch upserts the cases it changed; the table is every case's row
    from its latest batch.
    """
    run_until_caught_up(current_status_writer(spark, source, sink, max_files_per_trigger), checkpoint)
    return current_status_table(spark, sink)


def run_dedup(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each change once to a Parquet sink; return the sink's rows."""
    run_until_caught_up(dedup_writer(spark, source, sink, max_files_per_trigger), checkpoint)
    return spark.read.schema(STATUS_LOG_SCHEMA).parquet(sink)
