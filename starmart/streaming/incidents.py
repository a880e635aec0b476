"""Streaming counts over raw incident rows as they arrive.

Incident rows land as Parquet files in a folder. Counts are kept per
occurrence month, or per report day and area, with no watermark: a report
that arrives years after its incident still updates its month. The state
holds one entry per group, bounded by the calendar and the area domain, not
by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import report_day, with_incident_day
from starmart.model import RAW_INCIDENT_SCHEMA
from starmart.streaming.sinks import latest_rows, run_until_caught_up, upsert_writer


def incident_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw incident rows read as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(RAW_INCIDENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Incidents per occurrence year and month (null day gives null, null)."""
    typed = with_incident_day(rows)
    return typed.groupBy(F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def daily_area_counts(rows: DataFrame) -> DataFrame:
    """Incidents per one-day window of the report day and area code.

    Rows whose report day does not read are kept, under a null report day:
    they share a placeholder window and a flag in the grouping.
    """
    day = report_day("DateReported").cast("timestamp_ntz")
    unread = day.isNull()
    placeholder = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    counts = rows.groupBy(
        F.window(F.coalesce(day, placeholder), "1 day").alias("_window"), unread.alias("_unread"), "AreaCode"
    ).agg(F.count(F.lit(1)).alias("incidents"))
    start = F.when(~F.col("_unread"), F.to_date(F.col("_window.start")))
    return counts.select(start.alias("report_day"), "AreaCode", "incidents")


def monthly_counts_writer(
    spark: SparkSession, source: str, sink: str, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """The monthly counts stream, ready to start with a checkpoint and any trigger."""
    counts = monthly_counts(incident_stream(spark, source, max_files_per_trigger))
    return counts.writeStream.outputMode("update").foreachBatch(upsert_writer(sink, ["year", "month"]))


def daily_area_counts_writer(
    spark: SparkSession, source: str, sink: str, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """The per report day and area counts stream, ready to start."""
    counts = daily_area_counts(incident_stream(spark, source, max_files_per_trigger))
    return counts.writeStream.outputMode("update").foreachBatch(upsert_writer(sink, ["report_day", "AreaCode"]))


def monthly_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current monthly counts kept by the stream in ``sink``."""
    schema = monthly_counts(spark.createDataFrame([], RAW_INCIDENT_SCHEMA)).schema
    return latest_rows(spark, sink, ["year", "month"], schema)


def daily_area_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current per report day and area counts kept by the stream in ``sink``."""
    schema = daily_area_counts(spark.createDataFrame([], RAW_INCIDENT_SCHEMA)).schema
    return latest_rows(spark, sink, ["report_day", "AreaCode"], schema)


def run_monthly_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the monthly counts up to date with the files in ``source``; return them."""
    run_until_caught_up(monthly_counts_writer(spark, source, sink, max_files_per_trigger), checkpoint)
    return monthly_counts_table(spark, sink)


def run_daily_area_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the per report day and area counts up to date; return them."""
    run_until_caught_up(daily_area_counts_writer(spark, source, sink, max_files_per_trigger), checkpoint)
    return daily_area_counts_table(spark, sink)
