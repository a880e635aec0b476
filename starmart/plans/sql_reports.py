"""The five reports written in Spark SQL over published star views.

SQL users of the star run these against the views that the ETL publishes. Each
counts the fact per combination of codes first, so the joins see few rows.
Unlike the DataFrame report, the victim rollup here runs no text fill
first, so each column names its own total: Total Descent, Total Sex and
Total Age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import sized_broadcasts
from starmart.sources.views import publish_views

AREA_PREMIS_REPORT = """
SELECT a.Area AS k1, p.PremisDescription AS k2, CAST(NULL AS STRING) AS k3, sum(f.cases) AS incidents
FROM (SELECT AreaCode, PremisCode, count(*) AS cases FROM fact_cases GROUP BY AreaCode, PremisCode) f
LEFT JOIN dim_area a ON f.AreaCode = a.AreaCode
LEFT JOIN dim_premis p ON f.PremisCode = p.PremisCode
GROUP BY a.Area, p.PremisDescription
"""

TOP_CRIMES_REPORT = """
SELECT c.CrimeDescription AS k1, CAST(NULL AS STRING) AS k2, CAST(NULL AS STRING) AS k3,
       sum(f.cases) AS incidents
FROM (SELECT CrimeCode, count(*) AS cases FROM fact_cases GROUP BY CrimeCode) f
LEFT JOIN dim_crime c ON f.CrimeCode = c.CrimeCode
GROUP BY c.CrimeDescription
ORDER BY incidents DESC, k1 ASC NULLS LAST
LIMIT 10
"""

YEAR_MONTH_REPORT = """
SELECT CAST(d.Year AS STRING) AS k1, CAST(d.Month AS STRING) AS k2, CAST(NULL AS STRING) AS k3,
       sum(f.cases) AS incidents
FROM (SELECT DateKey, count(*) AS cases FROM fact_cases GROUP BY DateKey) f
LEFT JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY d.Year, d.Month
"""

CRIME_STATUS_REPORT = """
SELECT c.CrimeDescription AS k1, s.CaseStatusDescription AS k2, CAST(NULL AS STRING) AS k3,
       sum(f.cases) AS incidents
FROM (SELECT CrimeCode, CaseStatusCode, count(*) AS cases FROM fact_cases GROUP BY CrimeCode, CaseStatusCode) f
LEFT JOIN dim_crime c ON f.CrimeCode = c.CrimeCode
LEFT JOIN dim_status s ON f.CaseStatusCode = s.CaseStatusCode
GROUP BY c.CrimeDescription, s.CaseStatusDescription
"""

VICTIM_ROLLUP_REPORT = """
SELECT coalesce(d.VictimDescent, 'Total Descent') AS k1,
       coalesce(f.VictimSex, 'Total Sex') AS k2,
       coalesce(CAST(f.VictimAge AS STRING), 'Total Age') AS k3,
       sum(f.cases) AS incidents
FROM (SELECT VictimDescentCode, VictimSex, VictimAge, count(*) AS cases FROM fact_cases GROUP BY VictimDescentCode, VictimSex, VictimAge) f
LEFT JOIN dim_descent d ON f.VictimDescentCode = d.VictimDescentCode
GROUP BY ROLLUP (d.VictimDescent, f.VictimSex, f.VictimAge)
"""

SQL_REPORTS = {
    "case_per_area_premis": AREA_PREMIS_REPORT,
    "top10_crimes": TOP_CRIMES_REPORT,
    "cases_per_year": YEAR_MONTH_REPORT,
    "crime_cases_status": CRIME_STATUS_REPORT,
    "victim_sex_age": VICTIM_ROLLUP_REPORT,
}


def run_sql_report(spark: SparkSession, name: str) -> DataFrame:
    """One report as (k1, k2, k3, incidents) over the session's star views."""
    return spark.sql(SQL_REPORTS[name])


def sql_reports(spark: SparkSession, star_tables: dict[str, DataFrame]) -> DataFrame:
    """Publish the star as session views and run all five SQL reports.

    Dimensions are published behind a size check: a dimension under the
    broadcast row limit carries a broadcast hint in its view, so the SQL
    joins never shuffle the fact. Returns (report, k1, k2, k3, incidents)
    with the keys as text.
    """
    dims = sized_broadcasts({name: df for name, df in star_tables.items() if name.startswith("dim_")})
    views = {name: dims.get(name, df) for name, df in star_tables.items()}
    publish_views(views, session_scope=True, global_scope=False)
    parts = [
        run_sql_report(spark, name).select(F.lit(name).alias("report"), "k1", "k2", "k3", "incidents")
        for name in SQL_REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
