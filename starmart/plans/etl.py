"""End-to-end star jobs: build, refresh, merge a delivery, apply status changes.

Layout of a stored star under an output folder: ``Schema/<table>`` for the
seven dimensions and ``fact_cases``, ``Reports/<report>`` for the five
reports. Parquet is the default format (lossless); CSV with a header is
available for tools that want text.

Reports are computed from the schema tables as written, not from the raw
input: a raw Parquet table is read once per schema table (only the columns each
needs), raw text is parsed once and stored for that, and the reports read the
stored fact, which also cuts the lineage of everything downstream.

A delivery merge or a status upsert writes the changed tables to new folders
and switches readers over in one step, so a failed run leaves the star intact.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import with_incident_day
from starmart.model import DIMENSIONS, FACT_COLUMNS, RAW_INCIDENT_SCHEMA, SCHEMA_TABLES, STAR_SCHEMAS
from starmart.operators.conformed import build_keyed_star, main_labels
from starmart.operators.star import build_calendar, build_dimension, build_fact, build_star
from starmart.operators.status import current_status
from starmart.plans.reports import build_reports, stack_reports, with_display_headers
from starmart.sources.export import export_tables, exported_row_counts, read_exported
from starmart.sources.files import read_raw_csv, read_written_table, write_parquet
from starmart.sources.versions import applied, record, table_folder, write_versions
from starmart.sources.views import publish_views
from starmart.workspace import cut_lineage, stored_rows


def read_raw(spark: SparkSession, input_path: str, input_format: str = "parquet") -> DataFrame:
    """Raw incidents from Parquet or semicolon-separated files, with the declared schema."""
    if input_format == "parquet":
        return spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(input_path)
    if input_format == "csv":
        return read_raw_csv(spark, input_path)
    raise ValueError(f"Unknown input format: {input_format}")


def read_star(spark: SparkSession, star_dir: str, fmt: str = "parquet", schemas=None) -> dict[str, DataFrame]:
    """The current rows of the eight schema tables of a star folder."""
    declared = {**STAR_SCHEMAS, **(schemas or {})}
    folders = table_folder(spark, star_dir, SCHEMA_TABLES)
    return {name: read_written_table(spark, folders[name], fmt, declared[name]) for name in SCHEMA_TABLES}


def star_schema_etl(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: str = "parquet",
    fmt: str = "parquet",
    publish: bool = True,
    display_headers: bool = False,
) -> DataFrame:
    """Raw incidents to a stored star of eight tables and five reports.

    Reads the raw incidents with the declared schema, derives Date and
    DateKey, writes ``Schema/<name>`` and ``Reports/<name>`` (replacing
    earlier outputs, so a restarted run leaves the same thirteen outputs),
    publishes every output as a session and a global view, and returns
    (table_name, n_rows) as written. With ``display_headers`` the reports are
    written under their Greek display headers.
    """
    typed = with_incident_day(read_raw(spark, input_path, input_format))
    with stored_rows(typed, "parsed_input") if input_format == "csv" else nullcontext(typed) as rows:
        outputs, folders = write_star_and_reports(spark, rows, output_dir, fmt, display_headers)
    if publish:
        publish_views(outputs)
    return exported_row_counts(outputs, folders).select("table_name", "n_rows")


def write_star(
    spark: SparkSession,
    typed_raw: DataFrame,
    output_dir: str,
    fmt: str = "parquet",
    names: list[str] | None = None,
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write the schema tables (all eight, or ``names``) under ``Schema/``.

    Returns the tables as read back from their folders and each table's
    relative folder.
    """
    tables = {name: df for name, df in build_star(typed_raw).items() if names is None or name in names}
    folders = export_tables(tables, output_dir, fmt)
    record(spark, output_dir, {**folders, "built": ""})
    return read_exported(spark, tables, folders, output_dir, fmt), folders


def write_star_and_reports(
    spark: SparkSession,
    typed_raw: DataFrame,
    output_dir: str,
    fmt: str = "parquet",
    display_headers: bool = False,
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write the eight schema tables, then the five reports computed from them.

    Returns the thirteen outputs as read back from their folders, and each
    output's relative folder.
    """
    stored, folders = write_star(spark, typed_raw, output_dir, fmt)
    return _write_reports(stored, folders, output_dir, fmt, display_headers)


def _write_reports(
    stored: dict[str, DataFrame], folders: dict[str, str], output_dir: str, fmt: str, display_headers: bool = False
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write the reports of a stored star and add them to its tables and folders."""
    spark = stored["fact_cases"].sparkSession
    reports = build_reports(stored["fact_cases"], stored)
    if display_headers:
        reports = {name: with_display_headers(df) for name, df in reports.items()}
    report_folders = export_tables(reports, output_dir, fmt)
    stored_reports = read_exported(spark, reports, report_folders, output_dir, fmt)
    return {**stored, **stored_reports}, {**folders, **report_folders}


def write_keyed_star(
    spark: SparkSession, typed_raw: DataFrame, output_dir: str, fmt: str = "parquet"
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write a star with one row per day, code and case, and the five reports computed from it.

    Raw rows without a case number belong to no fact row; they are kept as they are
    under ``SetAside/incidents``. Returns the thirteen outputs as read back, and their folders.
    """
    tables = build_keyed_star(typed_raw, cut_lineage(main_labels(typed_raw)))
    folders = export_tables(tables, output_dir, fmt)
    write_parquet(typed_raw.where("CaseID is null"), f"{output_dir}/SetAside/incidents")
    record(spark, output_dir, {**folders, "built": ""})
    return _write_reports(read_exported(spark, tables, folders, output_dir, fmt), folders, output_dir, fmt)


def refresh_reports(
    spark: SparkSession, star_dir: str, output_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Rebuild the five reports from a stored star and write them under Reports/.

    Returns all reports read back as (report, k1, k2, k3, incidents).
    """
    stored = read_star(spark, star_dir, fmt)
    reports = build_reports(stored["fact_cases"], stored)
    target = output_dir or star_dir
    folders = export_tables(reports, target, fmt)
    return stack_reports(read_exported(spark, reports, folders, target, fmt))


def _row_counts(spark: SparkSession, star_dir: str) -> DataFrame:
    stored = read_star(spark, star_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _delivery_mark(delivery: DataFrame) -> str:
    """A checksum of a delivery's rows in any order."""
    total = F.sum(F.xxhash64(*delivery.columns).cast("decimal(38,0)"))
    rows, checksum = delivery.agg(F.count(F.lit(1)), total).first()
    return f"{rows}:{checksum}"


def incremental_star_load(spark: SparkSession, star_dir: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery of raw incident rows into a stored Parquet star.

    Fact rows are upserted by CaseID with the delivery winning: every stored
    fact whose CaseID is null or absent from the delivery stays, and every
    delivery row is added, so a delivered case keeps exactly its delivery
    rows. Rows without a CaseID are added only the first time a delivery is
    applied, so that applying it again changes nothing. Each dimension gains the
    delivery's new (code, label) pairs. Returns (table_name, n_rows) after the
    merge.
    """
    typed = with_incident_day(delivery)
    stored = read_star(spark, star_dir)
    mark = _delivery_mark(delivery)
    added = build_fact(typed)
    if applied(spark, star_dir, mark):
        added = added.where(F.col("CaseID").isNotNull())
    fact = stored["fact_cases"]
    has_case = F.col("CaseID").isNotNull()
    delivered_cases = typed.select("CaseID").where(has_case).distinct()
    # Rows without a case can't match, so they stay out of the join and its shuffle.
    kept = fact.where(has_case).join(delivered_cases, on="CaseID", how="left_anti").select(*FACT_COLUMNS)
    merged = {"fact_cases": kept.unionByName(fact.where(~has_case)).unionByName(added)}
    new_days = build_calendar(typed)
    merged["dim_date"] = build_calendar(stored["dim_date"].select("Date").unionByName(new_days.select("Date")))
    for dim in DIMENSIONS:
        both = stored[dim.name].unionByName(typed.select(dim.code, dim.label))
        merged[dim.name] = build_dimension(both, dim.code, dim.label)
    write_versions(spark, star_dir, merged, {"delivery": mark})
    return _row_counts(spark, star_dir)


def apply_status_changes(spark: SparkSession, star_dir: str, log: DataFrame) -> DataFrame:
    """Upsert each case's current status from a change log into a stored star.

    Fact rows whose CaseID has a current status take its code; all other
    rows, null CaseIDs included, stay. Cases of the log absent from the fact
    are not inserted. dim_status gains the (code, label) pairs of the
    winning changes. Running again with the same log changes nothing. Returns
    the updated fact rows as stored.
    """
    current = current_status(log)
    folders = table_folder(spark, star_dir, ["fact_cases", "dim_status"])
    fact, statuses = (read_written_table(spark, folders[name], "parquet") for name in ("fact_cases", "dim_status"))
    latest = current.select("CaseID", F.col("CaseStatusCode").alias("_current"))
    has_case = F.col("CaseID").isNotNull()
    status = F.coalesce(F.col("_current"), F.col("CaseStatusCode")).alias("CaseStatusCode")
    updated = fact.where(has_case).join(latest, on="CaseID", how="left")
    updated = updated.select(*[status if c == "CaseStatusCode" else F.col(c) for c in FACT_COLUMNS])
    statuses = statuses.unionByName(current.select("CaseStatusCode", "CaseStatusDescription"))
    tables = {
        "fact_cases": updated.unionByName(fact.where(~has_case)),
        "dim_status": build_dimension(statuses, "CaseStatusCode", "CaseStatusDescription"),
    }
    write_versions(spark, star_dir, tables)
    return spark.read.parquet(table_folder(spark, star_dir, ["fact_cases"])["fact_cases"])
