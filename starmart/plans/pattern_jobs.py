"""Jobs that find patterns over time and place in a data folder's incident tables.

Each job takes ``(spark, data_dir)``. The ``*_SQL`` constants state the same
results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import INCIDENT_DAYS_SQL
from starmart.functions.text import street_address
from starmart.operators import patterns as P
from starmart.operators.status import month_end_caseload
from starmart.plans.common import incidents, raw_incidents, status_log

# DuckDB: Location in upper case, runs of spaces reduced to one, none at either end.
_ADDRESS_SQL = "trim(regexp_replace(upper(Location), ' +', ' ', 'g'), ' ')"


def repeat_incident_series(spark: SparkSession, data_dir: str, max_gap: int = 30) -> DataFrame:
    """Addresses hit again by the same crime within ``max_gap`` days, joined into series of two cases or more."""
    rows = incidents(spark, data_dir).select("CaseID", "CrimeCode", "Date", street_address("Location").alias("address"))
    series = P.linked_series(rows.where("address <> ''"), ["address", "CrimeCode"], "Date", "CaseID", max_gap)
    return series.withColumnRenamed("members", "cases")


REPEAT_INCIDENT_SERIES_SQL = f"""
WITH hits AS (
  SELECT {_ADDRESS_SQL} AS address, CrimeCode, Date, CaseID FROM ({INCIDENT_DAYS_SQL})
  WHERE CaseID IS NOT NULL AND CrimeCode IS NOT NULL AND Date IS NOT NULL AND {_ADDRESS_SQL} <> ''),
starts AS (
  SELECT *, coalesce(Date - lag(Date) OVER (PARTITION BY address, CrimeCode ORDER BY Date) > 30, true) AS starts FROM hits),
series AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY address, CrimeCode ORDER BY Date, starts DESC ROWS UNBOUNDED PRECEDING) AS series FROM starts)
SELECT address, CrimeCode, min(Date) AS first_day, max(Date) AS last_day, count(DISTINCT CaseID) AS cases
FROM series GROUP BY address, CrimeCode, series HAVING count(DISTINCT CaseID) > 1
"""


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far incidents in and around each map cell exceed the average, the data behind hot-spot maps."""
    return P.hotspot_scores(raw_incidents(spark, data_dir))


HOTSPOT_CELLS_SQL = """
WITH cells AS (
  SELECT CAST(floor(round(latitude * 10000) / 100) AS INTEGER) AS lat_cell,
         CAST(floor(round(longitude * 10000) / 100) AS INTEGER) AS lon_cell, count(*) AS incidents
  FROM crime_incidents
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
  GROUP BY ALL),
stats AS (SELECT count(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s FROM cells),
sums AS (
  SELECT a.lat_cell, a.lon_cell, a.incidents, CAST(sum(b.incidents) AS BIGINT) AS nearby, count(*) AS w
  FROM cells a JOIN cells b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1
  GROUP BY ALL)
SELECT lat_cell, lon_cell, incidents, nearby,
       CASE WHEN n > 1 AND s > 0 AND n > w THEN (nearby - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS score
FROM sums, stats
"""


def caseload_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases standing in each status at the end of every month, the backlog series."""
    return month_end_caseload(status_log(spark, data_dir))


CASELOAD_MONTH_END_SQL = """
WITH months AS (
  SELECT CAST(unnest(range(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT changed_at::TIMESTAMP AS changed_at FROM case_status_log)
  UNION SELECT CAST(date_trunc('month', max(changed_at::TIMESTAMP)) AS DATE) FROM case_status_log),
latest AS (
  SELECT month, CaseID, max_by(CaseStatusCode, (changed_at, change_id)) AS CaseStatusCode
  FROM months JOIN case_status_log ON changed_at::TIMESTAMP < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT last_day(month) AS month_end, CaseStatusCode, count(*) AS cases FROM latest GROUP BY ALL
"""


def crime_period_comparison(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Incidents per area and crime over the last 28 days and the year to date, with the periods before."""
    rows = incidents(spark, data_dir).select("AreaCode", "CrimeCode", "Date")
    return P.compare_periods(rows, ["AreaCode", "CrimeCode"], "Date", as_of)


CRIME_PERIOD_COMPARISON_SQL = f"""
WITH rows AS (SELECT AreaCode, CrimeCode, Date FROM ({INCIDENT_DAYS_SQL}) WHERE Date IS NOT NULL),
last AS (SELECT max(Date) AS d, CAST(max(Date) - INTERVAL 1 YEAR AS DATE) AS p FROM rows),
counts AS (
  SELECT AreaCode, CrimeCode,
         count(*) FILTER (Date BETWEEN d - 27 AND d) AS last_28_days,
         count(*) FILTER (Date BETWEEN d - 55 AND d - 28) AS previous_28_days,
         count(*) FILTER (Date BETWEEN date_trunc('year', d) AND d) AS year_to_date,
         count(*) FILTER (Date BETWEEN date_trunc('year', p) AND p) AS previous_year_to_date
  FROM rows, last GROUP BY ALL)
SELECT *, CASE WHEN previous_year_to_date > 0 THEN year_to_date / previous_year_to_date - 1 END AS year_change
FROM counts WHERE last_28_days + previous_28_days + year_to_date + previous_year_to_date > 0
"""


def location_normalised_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per street address, whatever its case and spacing; null and empty addresses are apart."""
    address = street_address("Location").alias("address")
    return raw_incidents(spark, data_dir).groupBy(address).agg(F.count("*").alias("incidents"))


LOCATION_NORMALISED_COUNTS_SQL = f"SELECT {_ADDRESS_SQL} AS address, count(*) AS incidents FROM crime_incidents GROUP BY ALL"
