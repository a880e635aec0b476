"""Ingest incident delivery files as they land in a folder.

Each new file is read once, line by line in splits, numbered per file and
parsed exactly like the batch ingest (``starmart.sources.delivery``). The
file source records the files of every batch in the checkpoint, so a
restarted job neither skips nor repeats a file, and each batch's rows and
quarantine are written to their own ``batch_id`` folders with overwrite, so
a replayed batch replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.sources.delivery import (
    DELIVERY_ROWS_SCHEMA,
    QUARANTINE_SCHEMA,
    TEXT_LINE_OPTIONS,
    number_file_lines,
    parse_delivery,
    tag_file_lines,
)
from starmart.streaming.sinks import read_batches, run_until_caught_up


def delivery_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files landing in a folder, tagged with their file and split."""
    reader = spark.readStream.format("text").options(**TEXT_LINE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return tag_file_lines(reader.load(landing))


def _parse_batch(output: str):
    def parse(tagged: DataFrame, batch_id: int) -> None:
        # A micro-batch holds whole files, so lines are numbered within it.
        rows, quarantine = parse_delivery(number_file_lines(tagged))
        rows.write.mode("overwrite").parquet(f"{output}/rows/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")

    return parse


def delivery_ingest_writer(
    spark: SparkSession, landing: str, output: str, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """The delivery ingest stream, ready to start with a checkpoint and any trigger."""
    files = delivery_file_stream(spark, landing, max_files_per_trigger)
    return files.writeStream.foreachBatch(_parse_batch(output))


def ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) written so far by the delivery ingest stream."""
    rows = read_batches(spark, f"{output}/rows", DELIVERY_ROWS_SCHEMA).drop("batch_id")
    quarantine = read_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
    return rows, quarantine


def run_delivery_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest every file that landed and was not ingested yet; return (rows, quarantine)."""
    run_until_caught_up(delivery_ingest_writer(spark, landing, output, max_files_per_trigger), checkpoint)
    return ingested(spark, output)

