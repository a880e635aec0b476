"""Report jobs over a data folder's incident table.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL (DuckDB dialect)
as a literal row-level star join; the test suite compares the jobs with
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import INCIDENT_DAYS_SQL
from starmart.plans import reports as R
from starmart.plans.common import incidents, raw_incidents, star
from starmart.plans.etl import refresh_reports, write_star
from starmart.plans.sql_reports import sql_reports as run_sql_reports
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
from starmart.workspace import work_folder


def case_per_area_premis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area name and premise label."""
    t = star(spark, data_dir)
    return R.case_per_area_premis(t["fact_cases"], t["dim_area"], t["dim_premis"])


CASE_PER_AREA_PREMIS_SQL = f"""
SELECT a.Area AS area, p.PremisDescription AS premise, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f
LEFT JOIN ({DIM_AREA_SQL}) a ON f.AreaCode = a.AreaCode
LEFT JOIN ({DIM_PREMIS_SQL}) p ON f.PremisCode = p.PremisCode
GROUP BY a.Area, p.PremisDescription
"""


def top10_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent crime labels with their incident counts."""
    t = star(spark, data_dir)
    return R.top10_crimes(t["fact_cases"], t["dim_crime"])


CRIME_COUNTS_SQL = f"""
SELECT c.CrimeDescription AS crime_type, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f LEFT JOIN ({DIM_CRIME_SQL}) c ON f.CrimeCode = c.CrimeCode
GROUP BY c.CrimeDescription
"""

TOP10_CRIMES_SQL = f"""
SELECT crime_type, incidents FROM ({CRIME_COUNTS_SQL})
ORDER BY incidents DESC, crime_type ASC NULLS LAST LIMIT 10
"""


def cases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per calendar year and month of occurrence."""
    t = star(spark, data_dir)
    return R.cases_per_year(t["fact_cases"], t["dim_date"])


CASES_PER_YEAR_SQL = f"""
SELECT d.Year AS year, d.Month AS month, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f LEFT JOIN ({DIM_DATE_SQL}) d ON f.DateKey = d.DateKey
GROUP BY d.Year, d.Month
"""


def crime_cases_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per crime label and case status label."""
    t = star(spark, data_dir)
    return R.crime_cases_status(t["fact_cases"], t["dim_crime"], t["dim_status"])


CRIME_CASES_STATUS_SQL = f"""
SELECT c.CrimeDescription AS crime_type, s.CaseStatusDescription AS status, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f
LEFT JOIN ({DIM_CRIME_SQL}) c ON f.CrimeCode = c.CrimeCode
LEFT JOIN ({DIM_STATUS_SQL}) s ON f.CaseStatusCode = s.CaseStatusCode
GROUP BY c.CrimeDescription, s.CaseStatusDescription
"""


def victim_sex_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents over a rollup of victim descent label, sex and age, with total labels."""
    t = star(spark, data_dir)
    return R.victim_sex_age(t["fact_cases"], t["dim_descent"])


VICTIM_SEX_AGE_SQL = f"""
SELECT coalesce(d.VictimDescent, 'TOTAL') AS descent, coalesce(f.VictimSex, 'TOTAL') AS sex,
       coalesce(CAST(f.VictimAge AS VARCHAR), 'Total Age') AS age, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f
LEFT JOIN ({DIM_DESCENT_SQL}) d ON f.VictimDescentCode = d.VictimDescentCode
GROUP BY ROLLUP (d.VictimDescent, f.VictimSex, f.VictimAge)
"""


def relabel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area and premise report under its Greek display headers."""
    return R.with_display_headers(case_per_area_premis(spark, data_dir))


RELABEL_COLUMNS_SQL = f"""
SELECT area AS "Area", premise AS "Τύπος", incidents AS "Αριθμός_Περιστατικών" FROM ({CASE_PER_AREA_PREMIS_SQL})
"""


def area_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area code and occurrence month, the series behind area trends."""
    return R.area_month_counts(incidents(spark, data_dir))


AREA_MONTH_COUNTS_SQL = f"""
SELECT AreaCode, CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       count(*) AS incidents
FROM ({INCIDENT_DAYS_SQL}) GROUP BY AreaCode, year(Date), month(Date)
"""


def area_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area code and hour of occurrence (null hour for invalid times)."""
    return R.area_hour_counts(raw_incidents(spark, data_dir))


AREA_HOUR_COUNTS_SQL = """
SELECT AreaCode,
       CAST(CASE WHEN TimeOccured BETWEEN 0 AND 2359 AND TimeOccured % 100 < 60 THEN TimeOccured // 100 END AS INTEGER)
         AS hour,
       count(*) AS incidents
FROM crime_incidents GROUP BY ALL
"""


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per weekday of occurrence."""
    t = star(spark, data_dir)
    return R.weekday_counts(t["fact_cases"], t["dim_date"])


WEEKDAY_COUNTS_SQL = f"""
SELECT d.DayOfWeek, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f LEFT JOIN ({DIM_DATE_SQL}) d ON f.DateKey = d.DateKey
GROUP BY d.DayOfWeek
"""


def year_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year and quarter with yearly subtotals and a grand total."""
    t = star(spark, data_dir)
    return R.year_quarter_rollup(t["fact_cases"], t["dim_date"])


YEAR_QUARTER_ROLLUP_SQL = f"""
SELECT d.Year AS year, d.Quarter AS quarter, CAST(grouping_id(d.Year, d.Quarter) AS BIGINT) AS grouping_id,
       count(*) AS incidents
FROM ({FACT_CASES_SQL}) f LEFT JOIN ({DIM_DATE_SQL}) d ON f.DateKey = d.DateKey
GROUP BY ROLLUP (d.Year, d.Quarter)
"""


def area_crime_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent crime labels in each area."""
    t = star(spark, data_dir)
    return R.area_crime_top3(t["fact_cases"], t["dim_area"], t["dim_crime"])


AREA_CRIME_TOP3_SQL = f"""
SELECT area, CAST(rank AS INTEGER) AS rank, crime_type, incidents FROM (
  SELECT area, crime_type, incidents,
         row_number() OVER (PARTITION BY area ORDER BY incidents DESC, crime_type ASC NULLS LAST) AS rank
  FROM (
    SELECT a.Area AS area, c.CrimeDescription AS crime_type, count(*) AS incidents
    FROM ({FACT_CASES_SQL}) f
    LEFT JOIN ({DIM_AREA_SQL}) a ON f.AreaCode = a.AreaCode
    LEFT JOIN ({DIM_CRIME_SQL}) c ON f.CrimeCode = c.CrimeCode
    GROUP BY a.Area, c.CrimeDescription))
WHERE rank <= 3
"""


def weapon_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per weapon label and crime label."""
    t = star(spark, data_dir)
    return R.weapon_crime_counts(t["fact_cases"], t["dim_weapon"], t["dim_crime"])


WEAPON_CRIME_COUNTS_SQL = f"""
SELECT w.Weapon AS weapon, c.CrimeDescription AS crime_type, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f
LEFT JOIN ({DIM_WEAPON_SQL}) w ON f.WeaponCode = w.WeaponCode
LEFT JOIN ({DIM_CRIME_SQL}) c ON f.CrimeCode = c.CrimeCode
GROUP BY w.Weapon, c.CrimeDescription
"""


def daily_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per occurrence day at the calendar dimension's grain."""
    return R.daily_incident_counts(star(spark, data_dir)["fact_cases"])


DAILY_INCIDENT_COUNTS_SQL = f"SELECT DateKey, count(*) AS incidents FROM ({INCIDENT_DAYS_SQL}) GROUP BY DateKey"


def crime_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crime label, the share of its incidents in each status label."""
    return R.crime_status_share(crime_cases_status(spark, data_dir))


CRIME_STATUS_SHARE_SQL = f"""
SELECT crime_type, status, incidents,
       CAST(incidents AS DOUBLE) / CAST(sum(incidents) OVER (PARTITION BY crime_type) AS DOUBLE) AS share
FROM ({CRIME_CASES_STATUS_SQL})
"""


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals against the fact row count, exposing facts counted twice."""
    t = star(spark, data_dir)
    fact = t["fact_cases"]
    checked = {
        "case_per_area_premis": R.case_per_area_premis(fact, t["dim_area"], t["dim_premis"]),
        "cases_per_year": R.cases_per_year(fact, t["dim_date"]),
        "crime_cases_status": R.crime_cases_status(fact, t["dim_crime"], t["dim_status"]),
    }
    return R.report_totals_check(fact, checked)


REPORT_TOTALS_CHECK_SQL = f"""
WITH totals AS (
  SELECT 'case_per_area_premis' AS report, CAST(sum(incidents) AS BIGINT) AS total FROM ({CASE_PER_AREA_PREMIS_SQL})
  UNION ALL SELECT 'cases_per_year', CAST(sum(incidents) AS BIGINT) FROM ({CASES_PER_YEAR_SQL})
  UNION ALL SELECT 'crime_cases_status', CAST(sum(incidents) AS BIGINT) FROM ({CRIME_CASES_STATUS_SQL})
), facts AS (SELECT count(*) AS fact_rows FROM crime_incidents)
SELECT report, total, fact_rows, total = fact_rows AS balanced FROM totals, facts
"""


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports as SQL over session views of the star, as one table."""
    return run_sql_reports(spark, star(spark, data_dir))


_STACKED_REPORTS_SQL = """
SELECT 'case_per_area_premis' AS report, area AS k1, premise AS k2, CAST(NULL AS VARCHAR) AS k3, incidents
FROM ({area_premis})
UNION ALL SELECT 'top10_crimes', crime_type, NULL, NULL, incidents FROM ({top_crimes})
UNION ALL SELECT 'cases_per_year', CAST(year AS VARCHAR), CAST(month AS VARCHAR), NULL, incidents FROM ({per_year})
UNION ALL SELECT 'crime_cases_status', crime_type, status, NULL, incidents FROM ({crime_status})
UNION ALL SELECT 'victim_sex_age', descent, sex, age, incidents FROM ({victims})
"""

SQL_VICTIM_ROLLUP_SQL = f"""
SELECT coalesce(d.VictimDescent, 'Total Descent') AS descent, coalesce(f.VictimSex, 'Total Sex') AS sex,
       coalesce(CAST(f.VictimAge AS VARCHAR), 'Total Age') AS age, count(*) AS incidents
FROM ({FACT_CASES_SQL}) f
LEFT JOIN ({DIM_DESCENT_SQL}) d ON f.VictimDescentCode = d.VictimDescentCode
GROUP BY ROLLUP (d.VictimDescent, f.VictimSex, f.VictimAge)
"""

SQL_REPORTS_SQL = _STACKED_REPORTS_SQL.format(
    area_premis=CASE_PER_AREA_PREMIS_SQL,
    top_crimes=TOP10_CRIMES_SQL,
    per_year=CASES_PER_YEAR_SQL,
    crime_status=CRIME_CASES_STATUS_SQL,
    victims=SQL_VICTIM_ROLLUP_SQL,
)


def star_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star of a data folder, then rebuild the five reports from storage.

    The reports are written under Reports/<name> of the star folder and
    returned as (report, k1, k2, k3, incidents) with their own labels.
    """
    star_dir = work_folder(spark, "star_report_refresh")
    write_star(spark, incidents(spark, data_dir), star_dir)
    return refresh_reports(spark, star_dir)


STAR_REPORT_REFRESH_SQL = _STACKED_REPORTS_SQL.format(
    area_premis=CASE_PER_AREA_PREMIS_SQL,
    top_crimes=TOP10_CRIMES_SQL,
    per_year=CASES_PER_YEAR_SQL,
    crime_status=CRIME_CASES_STATUS_SQL,
    victims=VICTIM_SEX_AGE_SQL,
)
