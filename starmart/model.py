"""The incident model: raw table layout, star schema declaration and headers.

The star schema is declared as data. Each dimension is a (code, label) pair
of raw columns; the fact keeps the case number, the date key, the codes and
the victim and position attributes. Generic operators in
``starmart.operators`` take these declarations as arguments, so another
model only needs another declaration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw incident table as delivered (the crime_incidents table).
RAW_INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("CaseID", T.LongType()),
        T.StructField("DateReported", T.StringType()),
        T.StructField("DateOccured", T.StringType()),
        T.StructField("TimeOccured", T.IntegerType()),
        T.StructField("AreaCode", T.IntegerType()),
        T.StructField("Area", T.StringType()),
        T.StructField("CrimeCode", T.IntegerType()),
        T.StructField("CrimeDescription", T.StringType()),
        T.StructField("VictimAge", T.IntegerType()),
        T.StructField("VictimSex", T.StringType()),
        T.StructField("VictimDescentCode", T.StringType()),
        T.StructField("VictimDescent", T.StringType()),
        T.StructField("PremisCode", T.IntegerType()),
        T.StructField("PremisDescription", T.StringType()),
        T.StructField("WeaponCode", T.IntegerType()),
        T.StructField("Weapon", T.StringType()),
        T.StructField("CaseStatusCode", T.StringType()),
        T.StructField("CaseStatusDescription", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("Location", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_INCIDENT_SCHEMA.fields]

# The eighteen columns of a raw delivery file, in their usual header order.
DELIVERY_COLUMNS = [
    "CaseID",
    "DateOccured",
    "AreaCode",
    "Area",
    "CrimeCode",
    "CrimeDescription",
    "VictimAge",
    "VictimSex",
    "VictimDescentCode",
    "VictimDescent",
    "PremisCode",
    "PremisDescription",
    "WeaponCode",
    "Weapon",
    "CaseStatusCode",
    "CaseStatusDescription",
    "latitude",
    "longitude",
]

DELIVERY_SCHEMA = T.StructType([RAW_INCIDENT_SCHEMA[c] for c in DELIVERY_COLUMNS])

# Case status change log (the case_status_log table).
STATUS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("CaseID", T.LongType()),
        T.StructField("CaseStatusCode", T.StringType()),
        T.StructField("CaseStatusDescription", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

# Raw delivery lines (the incident_csv_lines table).
DELIVERY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Dimension:
    """A lookup dimension: distinct (code, label) pairs of the raw table."""

    name: str
    code: str
    label: str


DIMENSIONS = [
    Dimension("dim_area", "AreaCode", "Area"),
    Dimension("dim_crime", "CrimeCode", "CrimeDescription"),
    Dimension("dim_premis", "PremisCode", "PremisDescription"),
    Dimension("dim_status", "CaseStatusCode", "CaseStatusDescription"),
    Dimension("dim_weapon", "WeaponCode", "Weapon"),
    Dimension("dim_descent", "VictimDescentCode", "VictimDescent"),
]

DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

# Calendar dimension columns, keyed by DateKey.
DATE_DIMENSION_COLUMNS = [
    "Date",
    "DateKey",
    "Year",
    "Month",
    "Day",
    "DayOfWeek",
    "MonthName",
    "Quarter",
]

FACT_COLUMNS = [
    "CaseID",
    "DateKey",
    "AreaCode",
    "CrimeCode",
    "VictimAge",
    "VictimSex",
    "VictimDescentCode",
    "PremisCode",
    "WeaponCode",
    "CaseStatusCode",
    "latitude",
    "longitude",
]

# The six code columns that profiling looks at, in report order.
CODE_COLUMNS = [
    "AreaCode",
    "CrimeCode",
    "PremisCode",
    "WeaponCode",
    "CaseStatusCode",
    "VictimDescentCode",
]

SCHEMA_TABLES = ["dim_date"] + [d.name for d in DIMENSIONS] + ["fact_cases"]

_DATE_TYPES = {"Date": T.DateType(), "DateKey": T.IntegerType(), "DayOfWeek": T.StringType(), "MonthName": T.StringType()}

# Schemas of the stored star tables (needed to read text outputs back).
STAR_SCHEMAS = {
    "dim_date": T.StructType([T.StructField(c, _DATE_TYPES.get(c, T.IntegerType())) for c in DATE_DIMENSION_COLUMNS]),
    **{d.name: T.StructType([RAW_INCIDENT_SCHEMA[d.code], RAW_INCIDENT_SCHEMA[d.label]]) for d in DIMENSIONS},
    "fact_cases": T.StructType(
        [RAW_INCIDENT_SCHEMA[c] if c != "DateKey" else T.StructField("DateKey", T.IntegerType()) for c in FACT_COLUMNS]
    ),
}
REPORTS = [
    "case_per_area_premis",
    "top10_crimes",
    "cases_per_year",
    "crime_cases_status",
    "victim_sex_age",
]

# Greek display headers of the report columns, by our column name.
DISPLAY_HEADERS = {
    "incidents": "Αριθμός_Περιστατικών",
    "area": "Area",
    "premise": "Τύπος",
    "crime_type": "Είδος_Εγκλήματος",
    "status": "Κατάσταση_Περιστατικού",
    "year": "Year",
    "month": "Month",
    "descent": "Χώρα_Καταγωγής",
    "sex": "Φύλο",
    "age": "Ηλικία",
}

# Labels the rolled-up victim report gives to nulls. The DataFrame report
# fills text nulls with TOTAL first; the SQL report labels each column.
ROLLUP_FILL = "TOTAL"
ROLLUP_AGE_LABEL = "Total Age"
SQL_ROLLUP_LABELS = ("Total Descent", "Total Sex", "Total Age")


def output_folder(name: str) -> str:
    """Relative folder of a named output: Schema/ for star tables, else Reports/."""
    group = "Schema" if name.startswith(("dim_", "fact_")) else "Reports"
    return f"{group}/{name}"
