"""Loading the incident tables of a data folder for the jobs in ``starmart.plans``.

A data folder holds one Parquet table per name (``crime_incidents.parquet``,
``case_status_log.parquet``, ``incident_csv_lines.parquet``). Every job takes
the folder as an argument and reads the tables with their declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import with_incident_day
from starmart.model import DELIVERY_LINES_SCHEMA, RAW_INCIDENT_SCHEMA, STATUS_LOG_SCHEMA
from starmart.operators.star import build_star
from starmart.workspace import read_table

INCIDENTS = "crime_incidents"
STATUS_LOG = "case_status_log"
DELIVERY_LINES = "incident_csv_lines"


def raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident table, read with its declared schema."""
    return read_table(spark, data_dir, INCIDENTS, RAW_INCIDENT_SCHEMA)


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident table with Date and DateKey derived from DateOccured."""
    return with_incident_day(raw_incidents(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star schema tables of the incident table, by name (lazy plans)."""
    return build_star(incidents(spark, data_dir))


def status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case status change log, read with its declared schema."""
    return read_table(spark, data_dir, STATUS_LOG, STATUS_LOG_SCHEMA)


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the incident delivery files."""
    return read_table(spark, data_dir, DELIVERY_LINES, DELIVERY_LINES_SCHEMA)
