"""Date expressions: reading incident days from text and deriving calendar parts.

All functions return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO day: year-month-day with one- or two-digit month and day, optionally
# followed by a space or 'T' and anything (a time part, which is dropped).
# Group 1 is the day part, read with ISO_DAY_FORMAT.
ISO_DAY_REGEX = r"(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*)?\z"
ISO_DAY_FORMAT = "yyyy-M-d"

# How report days are written in the raw table, such as 03/14/2021 12:00:00 AM.
REPORT_DAY_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# DuckDB form of the ISO day rule, for the SQL statements of the jobs'
# results: the column DateOccured of crime_incidents read as a DATE, or NULL.
ISO_DAY_SQL = (
    "CASE WHEN regexp_matches(trim(DateOccured), "
    "'(?s)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN try_cast("
    "regexp_extract(trim(DateOccured), '^([0-9]{4})', 1) || '-' || "
    "lpad(regexp_extract(trim(DateOccured), '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0') || '-' || "
    "lpad(regexp_extract(trim(DateOccured), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0') "
    "AS DATE) END"
)

# DuckDB: crime_incidents with the derived Date and DateKey columns.
INCIDENT_DAYS_SQL = f"""
SELECT *, CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS INTEGER) AS DateKey
FROM (SELECT *, {ISO_DAY_SQL} AS Date FROM crime_incidents)
"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(text: Column | str) -> Column:
    """Read text as an ISO day; other text or an impossible day gives null.

    One regular expression isolates the day part (empty when the text does
    not match) and a strict calendar parse rejects days such as 2021-02-30.
    """
    return F.try_to_date(F.regexp_extract(F.trim(_col(text)), ISO_DAY_REGEX, 1), ISO_DAY_FORMAT)


def patterned_day(text: Column | str, pattern: str) -> Column:
    """Read trimmed text with a datetime pattern, ignoring a trailing time part."""
    t = F.trim(_col(text))
    whole = F.try_to_date(t, pattern)
    head = F.try_to_date(F.regexp_extract(t, r"^([^ T]+)", 1), pattern)
    return F.coalesce(whole, head)


def parse_day(text: Column | str, pattern: str | None = None, strict: bool = False) -> Column:
    """Incident day of a raw occurrence text, time part dropped.

    Without ``pattern`` the text must be an ISO day. Unreadable text gives
    null, or, when ``strict``, fails the query at the first such value.
    """
    day = iso_day(text) if pattern is None else patterned_day(text, pattern)
    if not strict:
        return day
    raw = _col(text)
    failure = F.raise_error(F.concat(F.lit("Unreadable date: '"), raw, F.lit("'")))
    return F.when(raw.isNotNull() & day.isNull(), failure.cast("date")).otherwise(day)


def date_key(day: Column | str) -> Column:
    """Integer key of a day, year*10000 + month*100 + day, such as 20200229."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name, such as Saturday."""
    return F.date_format(_col(day), "EEEE")


def month_name(day: Column | str) -> Column:
    """Full English month name, such as February."""
    return F.date_format(_col(day), "MMMM")


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Calendar attributes of a day, by column name of the date dimension."""
    d = _col(day)
    return {
        "DateKey": date_key(d),
        "Year": F.year(d),
        "Month": F.month(d),
        "Day": F.dayofmonth(d),
        "DayOfWeek": weekday_name(d),
        "MonthName": month_name(d),
        "Quarter": F.quarter(d),
    }


def report_day(text: Column | str) -> Column:
    """Day of a report timestamp written as MM/dd/yyyy hh:mm:ss a, time dropped."""
    return F.try_to_date(F.trim(_col(text)), REPORT_DAY_FORMAT)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def with_incident_day(raw, pattern: str | None = None, strict: bool = False):
    """Add Date and DateKey, derived from DateOccured, to a raw incident table."""
    day = parse_day("DateOccured", pattern, strict)
    return raw.withColumn("Date", day).withColumn("DateKey", date_key("Date"))
