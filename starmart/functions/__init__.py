"""Column expressions used across the library."""

from starmart.functions.dates import (
    calendar_columns,
    date_key,
    iso_day,
    month_name,
    parse_day,
    report_day,
    utc_day,
    weekday_name,
    with_incident_day,
)
from starmart.functions.text import fill_null_strings, label_nulls, value_text

__all__ = [
    "calendar_columns",
    "date_key",
    "fill_null_strings",
    "iso_day",
    "label_nulls",
    "month_name",
    "parse_day",
    "report_day",
    "utc_day",
    "value_text",
    "weekday_name",
    "with_incident_day",
]
