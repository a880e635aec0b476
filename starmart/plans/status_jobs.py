"""Jobs over the case status change log of a data folder.

Each job takes ``(spark, data_dir)``. The ``*_SQL`` constants state the same
results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import FACT_COLUMNS
from starmart.operators import status as S
from starmart.plans.common import incidents, raw_incidents, status_log
from starmart.plans.etl import apply_status_changes as apply_changes
from starmart.plans.etl import write_star
from starmart.plans.star_jobs import FACT_CASES_SQL
from starmart.workspace import work_folder


def current_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's current status from the change log, orphans included."""
    return S.current_status(status_log(spark, data_dir))


_CURRENT_SQL = """
SELECT CaseID, change_id, CaseStatusCode, CaseStatusDescription, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY CaseID ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM case_status_log)
WHERE rn = 1
"""

CURRENT_CASE_STATUS_SQL = _CURRENT_SQL


def status_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's ordered distinct changes with the status each one left."""
    return S.status_history(status_log(spark, data_dir))


STATUS_CHANGE_HISTORY_SQL = """
SELECT CaseID, CAST(row_number() OVER w AS INTEGER) AS seq, change_id, CaseStatusCode, changed_at,
       lag(CaseStatusCode) OVER w AS previous_code
FROM (SELECT DISTINCT * FROM case_status_log)
WINDOW w AS (PARTITION BY CaseID ORDER BY changed_at, change_id)
"""


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each case spent in each status, summed over its closed periods."""
    return S.status_durations(status_log(spark, data_dir))


STATUS_DURATIONS_SQL = """
SELECT CaseID, left_code AS CaseStatusCode, count(*) AS periods,
       CAST(sum(date_diff('second', left_at, changed_at)) AS BIGINT) AS seconds
FROM (
  SELECT CaseID, changed_at, lag(CaseStatusCode) OVER w AS left_code, lag(changed_at) OVER w AS left_at
  FROM (SELECT DISTINCT * FROM case_status_log)
  WINDOW w AS (PARTITION BY CaseID ORDER BY changed_at, change_id))
WHERE left_at IS NOT NULL
GROUP BY CaseID, left_code
"""


def status_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct status changes per UTC day and new status code."""
    return S.changes_per_day(status_log(spark, data_dir))


STATUS_CHANGES_DAILY_SQL = """
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, CaseStatusCode, count(*) AS changes
FROM (SELECT DISTINCT * FROM case_status_log) GROUP BY ALL
"""


def late_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes that reached the log more than a day after they happened."""
    return S.late_changes(status_log(spark, data_dir))


LATE_STATUS_CHANGES_SQL = """
SELECT change_id, CaseID, changed_at, logged_at, date_diff('second', changed_at, logged_at) AS delay_seconds
FROM (SELECT DISTINCT * FROM case_status_log)
WHERE date_diff('second', changed_at, logged_at) > 86400
"""


def status_log_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases of the status log that no incident row carries."""
    return S.orphan_changes(status_log(spark, data_dir), raw_incidents(spark, data_dir))


STATUS_LOG_ORPHANS_SQL = """
SELECT CaseID, count(DISTINCT change_id) AS n_changes FROM case_status_log
WHERE CaseID NOT IN (SELECT CaseID FROM crime_incidents WHERE CaseID IS NOT NULL)
GROUP BY CaseID
"""


def apply_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact and status dimension of a data folder, then upsert each case's current status.

    Returns the updated fact rows as stored.
    """
    star_dir = work_folder(spark, "apply_status_changes")
    write_star(spark, incidents(spark, data_dir), star_dir, names=["fact_cases", "dim_status"])
    return apply_changes(spark, star_dir, status_log(spark, data_dir))


_FACT_OUT = ", ".join(
    "coalesce(c.CaseStatusCode, f.CaseStatusCode) AS CaseStatusCode" if col == "CaseStatusCode" else f"f.{col}"
    for col in FACT_COLUMNS
)

APPLY_STATUS_CHANGES_SQL = f"""
SELECT {_FACT_OUT}
FROM ({FACT_CASES_SQL}) f LEFT JOIN ({_CURRENT_SQL}) c ON f.CaseID = c.CaseID
"""
