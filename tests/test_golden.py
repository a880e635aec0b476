"""Golden cases on a small made-up incident file, including dirty-data variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day
from starmart.model import CODE_COLUMNS, DIMENSIONS, RAW_INCIDENT_SCHEMA
from starmart.operators import profiling as P
from starmart.operators.star import build_star
from starmart.plans.reports import build_reports, with_display_headers
from starmart.sources.files import read_incident_csv
from starmart.workspace import work_folder

# Made-up incidents for the tests (not real records).
HEADER = (
    "CaseID;DateOccured;AreaCode;Area;CrimeCode;CrimeDescription;VictimAge;VictimSex;VictimDescentCode;"
    "VictimDescent;PremisCode;PremisDescription;WeaponCode;Weapon;CaseStatusCode;CaseStatusDescription;"
    "latitude;longitude"
)
ROWS = [
    "1;2020-02-29;1;North;10;Theft;9;F;A;Alpha;100;Street;;;O;Open;34.01;-118.21",
    "2;2020-02-29;1;North;10;Theft;30;F;A;Alpha;100;Street;400;Knife;C;Closed;34.02;-118.22",
    '3;2020-12-31;1;North;11;Theft;100;M;A;Alpha;101;"Shop; retail";;;O;Open;34.03;-118.23',
    "4;2021-01-01;2;South;20;Fraud;;M;B;Beta;;;;;O;Open;0.0;0.0",
    "5;2021-01-01;2;South;20;Fraud;30;;;;100;Street;;;C;Closed;34.05;-118.25",
    "6;;2;South;30;Arson;30;F;B;Beta;100;Street;401;Torch;O;Open;34.06;-118.26",
]


def load(spark, rows, name="golden"):
    folder = f"{work_folder(spark, name)}/in"
    text = spark.createDataFrame([(HEADER,)] + [(r,) for r in rows], "value string").coalesce(1)
    text.write.text(folder)
    return read_incident_csv(spark, folder)


def collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def golden(spark):
    raw = load(spark, ROWS)
    tables = build_star(raw)
    return raw, tables, build_reports(tables["fact_cases"], tables)


def test_row_counts(golden):
    _, tables, _ = golden
    counts = {n: df.count() for n, df in tables.items()}
    assert counts == {
        "fact_cases": 6, "dim_date": 4, "dim_area": 2, "dim_crime": 4, "dim_premis": 3,
        "dim_status": 2, "dim_weapon": 3, "dim_descent": 3,
    }


def test_leap_day_row(golden):
    _, tables, _ = golden
    row = tables["dim_date"].where(F.col("DateKey") == 20200229).collect()[0]
    assert tuple(row) == (dt.date(2020, 2, 29), 20200229, 2020, 2, 29, "Saturday", "February", 1)
    first = tables["dim_date"].collect()[0]
    assert tuple(first) == (None,) * 8


def test_area_premise_report(golden):
    assert collect(golden[2]["case_per_area_premis"]) == [
        ("North", "Street", 2), ("North", "Shop; retail", 1), ("South", "Street", 2), ("South", None, 1)
    ]


def test_top_crimes_merge_codes_sharing_a_label(golden):
    assert collect(golden[2]["top10_crimes"]) == [("Theft", 3), ("Fraud", 2), ("Arson", 1)]


def test_cases_per_year(golden):
    assert collect(golden[2]["cases_per_year"]) == [(None, None, 1), (2020, 2, 2), (2020, 12, 1), (2021, 1, 2)]


def test_crime_status(golden):
    assert collect(golden[2]["crime_cases_status"]) == [
        ("Arson", "Open", 1), ("Fraud", "Closed", 1), ("Fraud", "Open", 1), ("Theft", "Closed", 1), ("Theft", "Open", 2)
    ]


def test_victim_rollup_labels(golden):
    rows = collect(golden[2]["victim_sex_age"])
    assert len(rows) == 15
    totals = sorted(r[3] for r in rows if r[:3] == ("TOTAL", "TOTAL", "Total Age"))
    assert totals == [1, 1, 6]
    ages = [r[2] for r in rows if r[:2] == ("Alpha", "F")]
    assert ages == ["30", "9", "Total Age"]
    assert not any("Total Descent" in r or "Total Sex" in r for r in rows)


def test_weapon_domain(golden):
    raw = golden[0]
    counts = P.value_counts(raw, CODE_COLUMNS)
    domain = {r.value for r in P.distinct_values(counts).where(F.col("column_name") == "WeaponCode").collect()}
    assert domain == {"400", "401", None}
    n = P.distinct_counts(counts).where(F.col("column_name") == "WeaponCode").collect()[0].n_distinct
    assert n == 2


def test_display_headers(golden):
    report = with_display_headers(golden[2]["case_per_area_premis"])
    assert report.columns == ["Area", "Τύπος", "Αριθμός_Περιστατικών"]


def test_code_with_two_labels_counts_twice(spark):
    raw = load(spark, ROWS + ["6;;2;Southern;30;Arson;30;F;B;Beta;100;Street;401;Torch;O;Open;34.06;-118.26"])
    keys = P.key_uniqueness(raw, "CaseID").collect()[0]
    assert (keys.total_rows, keys.distinct_keys, keys.is_unique) == (7, 6, False)
    tables = build_star(raw)
    assert tables["dim_area"].count() == 3
    report = build_reports(tables["fact_cases"], tables)["case_per_area_premis"]
    assert report.agg(F.sum("incidents")).collect()[0][0] == 11


def test_label_without_code_never_matches(spark):
    changed = ROWS[:3] + ["4;2021-01-01;2;South;20;Fraud;;M;B;Beta;;Garage;;;O;Open;0.0;0.0"] + ROWS[4:]
    tables = build_star(load(spark, changed))
    assert (None, "Garage") in collect(tables["dim_premis"])
    report = build_reports(tables["fact_cases"], tables)["case_per_area_premis"]
    assert ("South", None, 1) in collect(report)


def test_date_formats(spark):
    df = spark.createDataFrame([("03/01/2020",), ("2021-02-30",), ("2023-6-7",), ("2021-05-04T00:00:00",)], "d string")
    assert [r[0] for r in df.select(parse_day("d")).collect()] == [None, None, dt.date(2023, 6, 7), dt.date(2021, 5, 4)]
    assert df.limit(1).select(parse_day("d", "MM/dd/yyyy")).collect()[0][0] == dt.date(2020, 3, 1)
    with pytest.raises(Exception, match="Unreadable date"):
        df.select(parse_day("d", strict=True)).collect()


def test_top_ten_of_eleven_labels(spark):
    rows = [f"{i};2020-01-01;1;North;{i};Label{chr(75 - i)};30;F;A;Alpha;100;Street;;;O;Open;1.0;1.0" for i in range(11)]
    tables = build_star(load(spark, rows))
    top = collect(build_reports(tables["fact_cases"], tables)["top10_crimes"])
    assert [t[0] for t in top] == sorted(f"Label{chr(75 - i)}" for i in range(11))[:10]


def test_frequent_values_threshold_is_strict(spark):
    rows = [(i, 1 if i < 500 else 2) for i in range(1001)]
    df = spark.createDataFrame(rows, "CaseID long, AreaCode int")
    kept = collect(P.frequent_values(P.value_counts(df, ["AreaCode"]), 500))
    assert kept == [("AreaCode", "2", 501)]


def test_header_only_gives_empty_outputs(spark):
    raw = load(spark, [], "empty")
    assert [f.name for f in raw.schema.fields][:21] == [f.name for f in RAW_INCIDENT_SCHEMA.fields]
    tables = build_star(raw)
    reports = build_reports(tables["fact_cases"], tables)
    for name, df in {**tables, **reports}.items():
        assert df.count() == 0, name
    assert len(DIMENSIONS) == 6


def test_type_inference_reads_values(spark):
    from starmart.sources.files import infer_csv_types

    folder = f"{work_folder(spark, 'infer')}/in"
    # Made-up file: a whole number, a decimal with a dot, a decimal with a comma, text.
    lines = ["CaseID;latitude;Area;VictimAge", "1;34.5;North;30", "2;34.25;South;NA", "3;34,1;East;41"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    types = {r.column_name: r.dtype for r in infer_csv_types(spark, folder).collect()}
    assert types["CaseID"] == "int"
    assert types["Area"] == "string" and types["VictimAge"] == "string" and types["latitude"] == "string"


def test_header_with_byte_order_mark_binds_by_name(spark):
    folder = f"{work_folder(spark, 'bom')}/in"
    # Made-up file whose header starts with a byte-order mark and has its columns reordered.
    lines = ["\ufeffArea;CaseID;DateOccured", "North;7;2020-02-29"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    row = read_incident_csv(spark, folder).collect()[0]
    assert (row.CaseID, row.Area, row.DateKey) == (7, "North", 20200229)
