"""Ingest, publish and export jobs over a data folder.

Each job takes ``(spark, data_dir)``. Jobs that write put their output in a
fresh work folder under the session's shared checkpoint folder and return
what they read back. The ``*_SQL`` constants state results in plain SQL
(DuckDB dialect) where the result does not depend on parsing delimited text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import INCIDENT_DAYS_SQL
from starmart.model import DELIVERY_COLUMNS, DIMENSIONS, FACT_COLUMNS, output_folder
from starmart.operators.conflicts import conflicting_values
from starmart.operators.conformed import keyed_dimension, main_labels
from starmart.operators.star import build_star
from starmart.plans.common import INCIDENTS, delivery_lines, incidents, raw_incidents
from starmart.plans.etl import incremental_star_load as merge_delivery
from starmart.plans.etl import star_schema_etl as build_and_store
from starmart.plans.etl import write_keyed_star, write_star, write_star_and_reports
from starmart.plans.report_jobs import (
    CASE_PER_AREA_PREMIS_SQL,
    CASES_PER_YEAR_SQL,
    CRIME_CASES_STATUS_SQL,
    TOP10_CRIMES_SQL,
    VICTIM_SEX_AGE_SQL,
)
from starmart.plans.star_jobs import (
    DIM_AREA_SQL,
    DIM_CRIME_SQL,
    DIM_DATE_SQL,
    DIM_DESCENT_SQL,
    DIM_PREMIS_SQL,
    DIM_STATUS_SQL,
    DIM_WEAPON_SQL,
    FACT_CASES_SQL,
)
from starmart.sources.delivery import line_audit, parse_delivery
from starmart.sources.export import export_tables as write_tables
from starmart.sources.export import exported_row_counts, read_exported, run_together
from starmart.sources.files import read_csv_table, write_csv, write_parquet
from starmart.sources.views import publish_views as register_views
from starmart.sources.views import view_row_counts
from starmart.workspace import cut_lineage, table_path, work_folder

# DuckDB statement of every output of the star, by name.
OUTPUT_SQL = {
    "dim_date": DIM_DATE_SQL,
    "dim_area": DIM_AREA_SQL,
    "dim_crime": DIM_CRIME_SQL,
    "dim_premis": DIM_PREMIS_SQL,
    "dim_status": DIM_STATUS_SQL,
    "dim_weapon": DIM_WEAPON_SQL,
    "dim_descent": DIM_DESCENT_SQL,
    "fact_cases": FACT_CASES_SQL,
    "case_per_area_premis": CASE_PER_AREA_PREMIS_SQL,
    "top10_crimes": TOP10_CRIMES_SQL,
    "cases_per_year": CASES_PER_YEAR_SQL,
    "crime_cases_status": CRIME_CASES_STATUS_SQL,
    "victim_sex_age": VICTIM_SEX_AGE_SQL,
}


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


def star_schema_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and publish the star and reports of the incident table.

    Writes to a fresh work folder; returns (table_name, n_rows) as written.
    """
    return build_and_store(spark, table_path(data_dir, INCIDENTS), work_folder(spark, "star_schema_etl"))


STAR_SCHEMA_ETL_SQL = _union_all(
    [f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})" for name, sql in OUTPUT_SQL.items()]
)


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the thirteen outputs as a table set: Schema/<name> and Reports/<name>.

    The schema tables are written first and the reports computed from the
    stored fact. Returns (table_name, folder, n_rows) read back from each folder.
    """
    stored, folders = write_star_and_reports(spark, incidents(spark, data_dir), work_folder(spark, "export_tables"))
    return exported_row_counts(stored, folders)


EXPORT_TABLES_SQL = _union_all(
    [
        f"SELECT '{name}' AS table_name, '{output_folder(name)}' AS folder, count(*) AS n_rows FROM ({sql})"
        for name, sql in OUTPUT_SQL.items()
    ]
)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the thirteen outputs as session and global views.

    The outputs are written once (so the views read stored rows) and each
    is registered under its name in both scopes. Returns (view_name, scope,
    n_rows) as a SQL count over each view gives.
    """
    stored, _ = write_star_and_reports(spark, incidents(spark, data_dir), work_folder(spark, "publish_views"))
    return view_row_counts(spark, register_views(stored))


PUBLISH_VIEWS_SQL = _union_all(
    [
        f"SELECT '{name}' AS view_name, '{scope}' AS scope, count(*) AS n_rows FROM ({sql})"
        for name, sql in OUTPUT_SQL.items()
        for scope in ("session", "global")
    ]
)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dim_premis as one ordered CSV file with a header and read it back."""
    dim = build_star(incidents(spark, data_dir))["dim_premis"]
    folder = f"{work_folder(spark, 'csv_sink')}/dim_premis"
    write_csv(dim, folder, single_file=True)
    return read_csv_table(spark, folder, dim.schema)


CSV_SINK_SQL = f"""
SELECT PremisCode, nullif(trim(PremisDescription), '') AS PremisDescription FROM ({DIM_PREMIS_SQL})
"""


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact_cases as Parquet, replacing the folder, and read it back."""
    fact = build_star(incidents(spark, data_dir))["fact_cases"]
    folder = f"{work_folder(spark, 'parquet_sink')}/fact_cases"
    write_parquet(fact, folder)
    return spark.read.parquet(folder)


PARQUET_SINK_SQL = FACT_CASES_SQL


def csv_delivery_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed incident rows of the delivery files, with unreadable lines quarantined.

    Rows and quarantine are written as Parquet (``rows`` and ``quarantine``)
    under ``output_dir``, or else the job's work folder; the rows are returned.
    """
    rows, quarantine = parse_delivery(delivery_lines(spark, data_dir))
    folder = output_dir or work_folder(spark, "csv_delivery_ingest")
    run_together([lambda: write_parquet(rows, f"{folder}/rows"), lambda: write_parquet(quarantine, f"{folder}/quarantine")])
    return spark.read.parquet(f"{folder}/rows")


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: line counts by kind, byte-order mark and line endings."""
    return line_audit(delivery_lines(spark, data_dir))


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star of the incident table, then merge the delivery files into it.

    Returns (table_name, n_rows) of the eight stored tables after the merge.
    """
    star_dir = work_folder(spark, "incremental_star_load")
    write_star(spark, incidents(spark, data_dir), star_dir)
    rows, _ = parse_delivery(delivery_lines(spark, data_dir))
    return merge_delivery(spark, star_dir, rows.select(*DELIVERY_COLUMNS))


def conformed_dimensions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The six code dimensions with one label per code, so that reports count each incident once.

    Each dimension is stored under ``Schema/<name>`` in ``output_dir``, or else the
    job's work folder. Returns all of them as (dimension, code, label).
    """
    raw = raw_incidents(spark, data_dir)
    labels = cut_lineage(main_labels(raw))
    folder = output_dir or work_folder(spark, "conformed_dimensions")
    tables = {d.name: keyed_dimension(labels, raw, d) for d in DIMENSIONS}
    stored = read_exported(spark, tables, write_tables(tables, folder), folder)
    rows = [
        stored[d.name].select(F.lit(d.name).alias("dimension"), F.col(d.code).cast("string").alias("code"), F.col(d.label).alias("label"))
        for d in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, rows)


CONFORMED_DIMENSIONS_SQL = _union_all(
    [
        f"""SELECT '{d.name}' AS dimension, CAST(code AS VARCHAR) AS code, label FROM (
  SELECT {d.code} AS code, {d.label} AS label,
         row_number() OVER (PARTITION BY {d.code} ORDER BY {d.label} IS NULL, count(*) DESC, {d.label}) AS place
  FROM crime_incidents WHERE {d.code} IS NOT NULL GROUP BY {d.code}, {d.label}) WHERE place = 1"""
        for d in DIMENSIONS
    ]
)


def keyed_star_etl(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the star with one row per case, day and code, and its reports; returns the fact."""
    stored, _ = write_keyed_star(spark, incidents(spark, data_dir), output_dir or work_folder(spark, "keyed_star_etl"))
    return stored["fact_cases"]


KEYED_STAR_ETL_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY CaseID ORDER BY
    try_strptime(trim(DateReported), '%m/%d/%Y %I:%M:%S %p')::DATE DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in FACT_COLUMNS)}) AS place
  FROM ({INCIDENT_DAYS_SQL}) WHERE CaseID IS NOT NULL)
WHERE place = 1
"""


def delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column by column, where delivered rows differ from all stored rows of the same case."""
    rows, _ = parse_delivery(delivery_lines(spark, data_dir))
    columns = [c for c in DELIVERY_COLUMNS if c != "CaseID"]
    return conflicting_values(cut_lineage(rows), raw_incidents(spark, data_dir), "CaseID", ["file_name", "line_no"], columns)
