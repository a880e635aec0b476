"""Jobs that build and query the star schema of a data folder's incident table.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL (DuckDB dialect)
over the raw table; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import INCIDENT_DAYS_SQL, calendar_columns, parse_day
from starmart.functions.text import fill_null_strings as fill_strings
from starmart.functions.text import label_nulls as null_label
from starmart.model import DIMENSION_BY_NAME, FACT_COLUMNS, RAW_COLUMNS
from starmart.operators.aggregates import count_by as grouped_count
from starmart.operators.aggregates import rollup_count as rolled_count
from starmart.operators.joins import sized_broadcast, sized_broadcasts
from starmart.operators.ordering import preview_rows as first_rows
from starmart.operators.ordering import sort_keys, top_k as largest, with_global_position
from starmart.operators.star import build_dimension, distinct_rows as unique_rows
from starmart.operators.star import lookup_join as attach_dimension
from starmart.plans.common import incidents, raw_incidents, star

_FACT_SELECT = ", ".join(FACT_COLUMNS)


def fact_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: twelve columns, one row per raw row, DateKey from DateOccured."""
    return star(spark, data_dir)["fact_cases"]


FACT_CASES_SQL = f"SELECT {_FACT_SELECT} FROM ({INCIDENT_DAYS_SQL})"


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension: each observed day with its key and parts."""
    return star(spark, data_dir)["dim_date"]


DIM_DATE_SQL = f"""
SELECT Date, DateKey, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
       CAST(day(Date) AS INTEGER) AS Day, dayname(Date) AS DayOfWeek, monthname(Date) AS MonthName,
       CAST(quarter(Date) AS INTEGER) AS Quarter
FROM (SELECT DISTINCT Date, DateKey FROM ({INCIDENT_DAYS_SQL}))
"""


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dim = DIMENSION_BY_NAME[name]
    return build_dimension(raw_incidents(spark, data_dir), dim.code, dim.label)


def dim_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (AreaCode, Area) pairs, nulls kept, ordered by code."""
    return _dimension(spark, data_dir, "dim_area")


def dim_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (CrimeCode, CrimeDescription) pairs, nulls kept, ordered by code."""
    return _dimension(spark, data_dir, "dim_crime")


def dim_premis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (PremisCode, PremisDescription) pairs, nulls kept, ordered by code."""
    return _dimension(spark, data_dir, "dim_premis")


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (CaseStatusCode, CaseStatusDescription) pairs, nulls kept, ordered by code."""
    return _dimension(spark, data_dir, "dim_status")


def dim_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (WeaponCode, Weapon) pairs, nulls kept, ordered by code."""
    return _dimension(spark, data_dir, "dim_weapon")


def dim_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (VictimDescentCode, VictimDescent) pairs, nulls kept, ordered by code."""
    return _dimension(spark, data_dir, "dim_descent")


DIM_AREA_SQL = "SELECT DISTINCT AreaCode, Area FROM crime_incidents"
DIM_CRIME_SQL = "SELECT DISTINCT CrimeCode, CrimeDescription FROM crime_incidents"
DIM_PREMIS_SQL = "SELECT DISTINCT PremisCode, PremisDescription FROM crime_incidents"
DIM_STATUS_SQL = "SELECT DISTINCT CaseStatusCode, CaseStatusDescription FROM crime_incidents"
DIM_WEAPON_SQL = "SELECT DISTINCT WeaponCode, Weapon FROM crime_incidents"
DIM_DESCENT_SQL = "SELECT DISTINCT VictimDescentCode, VictimDescent FROM crime_incidents"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table without repeated rows, all columns compared, nulls equal."""
    return unique_rows(raw_incidents(spark, data_dir), RAW_COLUMNS, mostly_unique=True)


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM crime_incidents"


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its crime label; unmatched and null codes get a null label."""
    tables = star(spark, data_dir)
    joined = attach_dimension(tables["fact_cases"], sized_broadcast(tables["dim_crime"]), "CrimeCode")
    return joined.select("CaseID", "CrimeCode", "CrimeDescription")


LOOKUP_JOIN_SQL = f"""
SELECT f.CaseID, f.CrimeCode, d.CrimeDescription
FROM ({FACT_CASES_SQL}) f LEFT JOIN ({DIM_CRIME_SQL}) d ON f.CrimeCode = d.CrimeCode
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its area and premise labels, unmatched facts kept."""
    tables = star(spark, data_dir)
    dims = sized_broadcasts({name: tables[name] for name in ("dim_area", "dim_premis")})
    joined = attach_dimension(tables["fact_cases"], dims["dim_area"], "AreaCode")
    joined = attach_dimension(joined, dims["dim_premis"], "PremisCode")
    return joined.select("CaseID", "AreaCode", "Area", "PremisCode", "PremisDescription")


STAR_JOIN_SQL = f"""
SELECT f.CaseID, f.AreaCode, a.Area, f.PremisCode, p.PremisDescription
FROM ({FACT_CASES_SQL}) f
LEFT JOIN ({DIM_AREA_SQL}) a ON f.AreaCode = a.AreaCode
LEFT JOIN ({DIM_PREMIS_SQL}) p ON f.PremisCode = p.PremisCode
"""


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per (AreaCode, CaseStatusCode), nulls grouped together."""
    return grouped_count(fact_cases(spark, data_dir), ["AreaCode", "CaseStatusCode"])


COUNT_BY_SQL = """
SELECT AreaCode, CaseStatusCode, count(*) AS incidents FROM crime_incidents GROUP BY AreaCode, CaseStatusCode
"""


def rollup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows at every rollup level of (AreaCode, CrimeCode, CaseStatusCode)."""
    rolled = rolled_count(fact_cases(spark, data_dir), ["AreaCode", "CrimeCode", "CaseStatusCode"])
    return rolled.select("AreaCode", "CrimeCode", "CaseStatusCode", "grouping_id", "incidents")


ROLLUP_COUNT_SQL = """
SELECT AreaCode, CrimeCode, CaseStatusCode,
       CAST(grouping_id(AreaCode, CrimeCode, CaseStatusCode) AS BIGINT) AS grouping_id,
       count(*) AS incidents
FROM crime_incidents GROUP BY ROLLUP (AreaCode, CrimeCode, CaseStatusCode)
"""


def sort_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows sorted by AreaCode asc, VictimAge desc, CaseID asc, with their position."""
    order = sort_keys([("AreaCode", "asc"), ("VictimAge", "desc"), ("CaseID", "asc")])
    keys = fact_cases(spark, data_dir).select("AreaCode", "VictimAge", "CaseID")
    return with_global_position(keys, order).select("position", "AreaCode", "VictimAge", "CaseID")


SORT_MULTI_SQL = """
SELECT row_number() OVER (ORDER BY AreaCode ASC NULLS FIRST, VictimAge DESC NULLS LAST,
                                   CaseID ASC NULLS FIRST) AS position,
       AreaCode, VictimAge, CaseID
FROM crime_incidents
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k premise codes with most fact rows, ties by code ascending, null last."""
    counts = grouped_count(fact_cases(spark, data_dir), ["PremisCode"])
    return largest(counts, "incidents", k, [F.col("PremisCode").asc_nulls_last()])


TOP_K_SQL = """
SELECT PremisCode, count(*) AS incidents FROM crime_incidents GROUP BY PremisCode
ORDER BY incidents DESC, PremisCode ASC NULLS LAST LIMIT 5
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n rows of dim_area by AreaCode then Area, nulls first."""
    return first_rows(dim_area(spark, data_dir), n, [("AreaCode", "asc"), ("Area", "asc")])


PREVIEW_ROWS_SQL = f"""
SELECT AreaCode, Area FROM ({DIM_AREA_SQL}) ORDER BY AreaCode ASC NULLS FIRST, Area ASC NULLS FIRST LIMIT 5
"""


def fill_null_strings(spark: SparkSession, data_dir: str, text: str = "TOTAL") -> DataFrame:
    """The fact table with null text values replaced by ``text``."""
    return fill_strings(fact_cases(spark, data_dir), text)


FILL_NULL_STRINGS_SQL = f"""
SELECT CaseID, DateKey, AreaCode, CrimeCode, VictimAge, coalesce(VictimSex, 'TOTAL') AS VictimSex,
       coalesce(VictimDescentCode, 'TOTAL') AS VictimDescentCode, PremisCode, WeaponCode,
       coalesce(CaseStatusCode, 'TOTAL') AS CaseStatusCode, latitude, longitude
FROM ({FACT_CASES_SQL})
"""


def label_nulls(spark: SparkSession, data_dir: str, label: str = "Total Age") -> DataFrame:
    """Each distinct VictimAge with its text label; null reads ``label``."""
    ages = unique_rows(raw_incidents(spark, data_dir), ["VictimAge"])
    return ages.select("VictimAge", null_label("VictimAge", label).alias("age_label"))


LABEL_NULLS_SQL = """
SELECT DISTINCT VictimAge, coalesce(CAST(VictimAge AS VARCHAR), 'Total Age') AS age_label FROM crime_incidents
"""


def parse_date(
    spark: SparkSession, data_dir: str, pattern: str | None = None, strict: bool = False
) -> DataFrame:
    """CaseID, DateOccured as given and the day it reads as (null if unreadable).

    ``pattern`` reads another layout, such as MM/dd/yyyy; ``strict`` fails
    the job on the first unreadable text instead of returning null.
    """
    raw = raw_incidents(spark, data_dir)
    return raw.select("CaseID", "DateOccured", parse_day("DateOccured", pattern, strict).alias("Date"))


PARSE_DATE_SQL = f"SELECT CaseID, DateOccured, Date FROM ({INCIDENT_DAYS_SQL})"


def _distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_rows(incidents(spark, data_dir), ["Date"])


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct incident day with its integer key yyyyMMdd."""
    return _distinct_days(spark, data_dir).select("Date", calendar_columns("Date")["DateKey"].alias("DateKey"))


DATE_KEY_SQL = f"SELECT DISTINCT Date, DateKey FROM ({INCIDENT_DAYS_SQL})"


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct incident day with year, month, day of month and quarter."""
    parts = calendar_columns("Date")
    return _distinct_days(spark, data_dir).select(
        "Date", *[parts[c].alias(c) for c in ("Year", "Month", "Day", "Quarter")]
    )


DATE_PARTS_SQL = f"""
SELECT DISTINCT Date, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
       CAST(day(Date) AS INTEGER) AS Day, CAST(quarter(Date) AS INTEGER) AS Quarter
FROM ({INCIDENT_DAYS_SQL})
"""


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct incident day with its full English weekday and month names."""
    parts = calendar_columns("Date")
    return _distinct_days(spark, data_dir).select(
        "Date", parts["DayOfWeek"].alias("DayOfWeek"), parts["MonthName"].alias("MonthName")
    )


DATE_NAMES_SQL = f"""
SELECT DISTINCT Date, dayname(Date) AS DayOfWeek, monthname(Date) AS MonthName FROM ({INCIDENT_DAYS_SQL})
"""
