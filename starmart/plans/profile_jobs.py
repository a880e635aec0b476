"""Profiling and data-quality jobs over a data folder's incident table.

Each job takes ``(spark, data_dir)``. The ``*_SQL`` constants state exact
results in plain SQL (DuckDB dialect); approximate jobs have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import INCIDENT_DAYS_SQL
from starmart.model import CODE_COLUMNS, DIMENSIONS, RAW_COLUMNS, RAW_INCIDENT_SCHEMA
from starmart.operators import profiling as P
from starmart.operators import quality as Q
from starmart.operators.sketches import approx_frequent_values
from starmart.plans.common import incidents, raw_incidents
from starmart.sources.export import run_together
from starmart.sources.files import write_parquet
from starmart.workspace import cut_lineage, work_folder

_RAW_SELECT = ", ".join(RAW_COLUMNS)


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw column's Spark type and non-null count, with the row count."""
    return P.profile_columns(raw_incidents(spark, data_dir))


PROFILE_COLUMNS_SQL = _union_all(
    [
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS dtype, "
        f"count({f.name}) AS non_null, count(*) AS total_rows FROM crime_incidents"
        for f in RAW_INCIDENT_SCHEMA.fields
    ]
)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether CaseID identifies raw rows: rows, non-null and distinct keys, verdict."""
    return P.key_uniqueness(raw_incidents(spark, data_dir), "CaseID")


KEY_UNIQUENESS_SQL = """
SELECT count(*) AS total_rows, count(CaseID) AS non_null_keys, count(DISTINCT CaseID) AS distinct_keys,
       count(DISTINCT CaseID) = count(*) AS is_unique
FROM crime_incidents
"""


def _code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(raw_incidents(spark, data_dir), CODE_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of each code column."""
    return P.distinct_counts(_code_counts(spark, data_dir))


DISTINCT_COUNTS_SQL = _union_all(
    [f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM crime_incidents" for c in CODE_COLUMNS]
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value domain of each code column, null included, values as text."""
    return P.distinct_values(_code_counts(spark, data_dir))


DISTINCT_VALUES_SQL = _union_all(
    [f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM crime_incidents" for c in CODE_COLUMNS]
)

_VALUE_COUNTS_SQL = _union_all(
    [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n "
        f"FROM crime_incidents WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in CODE_COLUMNS
    ]
)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full frequency table of non-null values of each code column."""
    return P.value_distribution(_code_counts(spark, data_dir))


VALUE_DISTRIBUTION_SQL = _VALUE_COUNTS_SQL


def top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent non-null values of each code column."""
    return P.top_values(_code_counts(spark, data_dir), k)


TOP_VALUES_SQL = f"""
SELECT column_name, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rank
  FROM ({_VALUE_COUNTS_SQL}))
WHERE rank <= 10
"""


def frequent_values(spark: SparkSession, data_dir: str, above: int = 500) -> DataFrame:
    """Code values seen more than ``above`` times."""
    return P.frequent_values(_code_counts(spark, data_dir), above)


FREQUENT_VALUES_SQL = f"SELECT column_name, value, n FROM ({_VALUE_COUNTS_SQL}) WHERE n > 500"


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every raw column, in one pass."""
    return P.approx_distinct_counts(raw_incidents(spark, data_dir))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent values (over 0.1% of rows) of the code columns and Location, approximately."""
    return approx_frequent_values(raw_incidents(spark, data_dir), CODE_COLUMNS + ["Location"])


def raw_data_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The raw table's profile as one table, with two side outputs written.

    The code columns' value counts are computed once and saved; the profile,
    the ten most frequent values per code column (``top_values``) and the
    values over 500 rows (``frequent_values``) all derive from them. The side
    outputs go to Parquet folders under ``output_dir``, or else the job's work
    folder.
    """
    raw = raw_incidents(spark, data_dir)
    counts = cut_lineage(P.value_counts(raw, CODE_COLUMNS))
    folder = output_dir or work_folder(spark, "raw_data_profile")
    run_together(
        [
            lambda: write_parquet(P.top_values(counts, 10), f"{folder}/top_values", single_file=True),
            lambda: write_parquet(P.frequent_values(counts, 500), f"{folder}/frequent_values", single_file=True),
        ]
    )
    return P.raw_profile(raw, "CaseID", CODE_COLUMNS, counts)


RAW_DATA_PROFILE_SQL = _union_all(
    ["SELECT 'rows' AS \"check\", NULL::VARCHAR AS column_name, NULL::VARCHAR AS value, count(*) AS n FROM crime_incidents"]
    + [
        f"SELECT 'non_null', '{f.name}', '{f.dataType.simpleString()}', count({f.name}) FROM crime_incidents"
        for f in RAW_INCIDENT_SCHEMA.fields
    ]
    + ["SELECT 'distinct_keys', 'CaseID', NULL, count(DISTINCT CaseID) FROM crime_incidents"]
    + [f"SELECT 'distinct', '{c}', NULL, count(DISTINCT {c}) FROM crime_incidents" for c in CODE_COLUMNS]
    + [f"SELECT 'value', '{c}', CAST({c} AS VARCHAR), count(*) FROM crime_incidents GROUP BY {c}" for c in CODE_COLUMNS]
)


def validate_incidents(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check raw rows, writing passing rows on and failing rows with reasons to quarantine.

    Both tables are written as Parquet (``validated`` and ``quarantine``) under
    ``output_dir``, or else the job's work folder; the quarantine is returned.
    """
    raw = raw_incidents(spark, data_dir)
    passed, failed = Q.validate_incidents(raw, incidents(spark, data_dir))
    folder = output_dir or work_folder(spark, "validate_incidents")
    run_together(
        [lambda: write_parquet(passed, f"{folder}/validated"), lambda: write_parquet(failed, f"{folder}/quarantine")]
    )
    return spark.read.parquet(f"{folder}/quarantine")


VALIDATE_INCIDENTS_SQL = f"""
SELECT {_RAW_SELECT}, reasons FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN CaseID IS NULL THEN 'null_case_id' END,
      CASE WHEN DateOccured IS NULL OR trim(DateOccured) = '' THEN 'missing_date' END,
      CASE WHEN NOT (DateOccured IS NULL OR trim(DateOccured) = '') AND Date IS NULL THEN 'unreadable_date' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM ({INCIDENT_DAYS_SQL}))
WHERE len(reasons) > 0
"""


def case_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case numbers on several raw rows, telling exact copies from conflicting versions."""
    return Q.case_id_conflicts(raw_incidents(spark, data_dir))


CASE_ID_CONFLICTS_SQL = """
SELECT CaseID, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS copies FROM crime_incidents GROUP BY ALL)
WHERE CaseID IS NOT NULL GROUP BY CaseID HAVING sum(copies) >= 2
"""


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return Q.exact_duplicate_rows(raw_incidents(spark, data_dir))


EXACT_DUPLICATE_ROWS_SQL = "SELECT *, count(*) AS copies FROM crime_incidents GROUP BY ALL HAVING count(*) >= 2"


def dimension_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that carry more than one label in the raw data."""
    return Q.dimension_label_conflicts(raw_incidents(spark, data_dir), DIMENSIONS)


DIMENSION_LABEL_CONFLICTS_SQL = _union_all(
    [
        f"SELECT '{d.name}' AS dimension, CAST({d.code} AS VARCHAR) AS code, count(*) AS n_labels, "
        f"list_sort(list({d.label}) FILTER (WHERE {d.label} IS NOT NULL)) AS labels "
        f"FROM (SELECT DISTINCT {d.code}, {d.label} FROM crime_incidents) WHERE {d.code} IS NOT NULL "
        f"GROUP BY {d.code} HAVING count(*) >= 2"
        for d in DIMENSIONS
    ]
)


def unmatched_fact_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per code column whose null code matches no dimension row, and lost labels."""
    return Q.unmatched_fact_codes(raw_incidents(spark, data_dir), DIMENSIONS_BY_CODE_ORDER)


DIMENSIONS_BY_CODE_ORDER = sorted(DIMENSIONS, key=lambda d: CODE_COLUMNS.index(d.code))

UNMATCHED_FACT_CODES_SQL = _union_all(
    [
        f"SELECT '{d.code}' AS column_name, count(*) FILTER (WHERE {d.code} IS NULL) AS null_code_rows, "
        f"count(*) FILTER (WHERE {d.code} IS NULL AND {d.label} IS NOT NULL) AS label_lost_rows FROM crime_incidents"
        for d in DIMENSIONS_BY_CODE_ORDER
    ]
)


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence-date texts that do not read as a day, with their counts."""
    return Q.unparsed_dates(incidents(spark, data_dir))


UNPARSED_DATES_SQL = f"""
SELECT DateOccured, count(*) AS n FROM ({INCIDENT_DAYS_SQL})
WHERE DateOccured IS NOT NULL AND Date IS NULL GROUP BY DateOccured
"""


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area and those whose position is missing or unusable."""
    return Q.coordinate_outliers(raw_incidents(spark, data_dir))


COORDINATE_OUTLIERS_SQL = """
SELECT AreaCode, count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0.0 AND longitude = 0.0)
                        OR NOT (latitude BETWEEN -90.0 AND 90.0) OR NOT (longitude BETWEEN -180.0 AND 180.0))
         AS bad_position
FROM crime_incidents GROUP BY AreaCode
"""


def report_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days between occurrence and report."""
    return Q.report_lag_profile(incidents(spark, data_dir))


REPORT_LAG_PROFILE_SQL = f"""
SELECT CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n FROM (
  SELECT CAST(try_strptime(trim(DateReported), '%m/%d/%Y %I:%M:%S %p') AS DATE) - Date AS lag_days
  FROM ({INCIDENT_DAYS_SQL}))
WHERE lag_days IS NOT NULL GROUP BY lag_days
"""
