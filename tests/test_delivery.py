"""Delivery-line parsing checked against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import io
import re
import time

from pyspark.sql import functions as F

from starmart.model import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from starmart.sources.delivery import line_audit, parse_delivery, split_fields
from starmart.plans.ingest_jobs import csv_delivery_ingest
from starmart.plans.common import delivery_lines

HEADER = ";".join(DELIVERY_COLUMNS)
REORDERED = list(reversed(DELIVERY_COLUMNS))


def data_line(values: dict) -> str:
    return ";".join(values.get(c, "") for c in DELIVERY_COLUMNS)


# Made-up delivery lines for the tests, some deliberately broken.
GOOD = {
    "CaseID": "1001", "DateOccured": "2021-03-04", "AreaCode": "0412", "Area": "NORTH ", "CrimeCode": "310",
    "CrimeDescription": "BURGLARY", "VictimAge": "-1", "VictimSex": "F", "VictimDescentCode": "W",
    "VictimDescent": "White", "PremisCode": "101", "PremisDescription": '"Shop; ""corner"""',
    "WeaponCode": "", "Weapon": "", "CaseStatusCode": "IC", "CaseStatusDescription": "Invest Cont",
    "latitude": "34.0522", "longitude": "-118.2437",
}
FILE_A = [
    "\ufeff" + HEADER + "\r",
    data_line(GOOD) + "\r",
    "\r",
    data_line({**GOOD, "CaseID": "1002", "VictimAge": "NA"}) + "\r",
    data_line({**GOOD, "CaseID": "1003", "latitude": "34,05"}) + "\r",
    ";".join(["1004"] * 17) + "\r",
    data_line({**GOOD, "CaseID": "1005", "CrimeCode": "99999999999"}) + "\r",
]
FILE_B = [
    ";".join(REORDERED),
    ";".join({**GOOD, "CaseID": "2001", "Area": " South"}[c] for c in REORDERED),
    "",
    ";".join({**GOOD, "CaseID": "2002"}[c] for c in REORDERED) + ";extra;extra",
]


def lines_df(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def brute_force(files: dict[str, list[str]]):
    """Parse with the csv module: the readable data rows and the bad line numbers."""
    rows, bad = {}, set()
    numeric = {f.name: f.dataType.simpleString() for f in DELIVERY_SCHEMA.fields if f.dataType.simpleString() != "string"}
    for name, lines in files.items():
        header = next(csv.reader(io.StringIO(lines[0].lstrip("\ufeff").rstrip("\r")), delimiter=";"))
        for no, line in enumerate(lines[1:], start=2):
            text = line.rstrip("\r")
            if text == "":
                continue
            fields = next(csv.reader(io.StringIO(text), delimiter=";"))
            if len(fields) != len(header):
                bad.add((name, no))
                continue
            record = {h: (v if v != "" else None) for h, v in zip(header, fields)}
            ok = True
            for col, kind in numeric.items():
                v = record.get(col)
                if v is None:
                    continue
                pattern = r"-?[0-9]+(\.[0-9]+)?" if kind == "double" else r"-?[0-9]+"
                limit = 2**31 if kind == "int" else 2**63
                if not re.fullmatch(pattern, v) or (kind != "double" and not -limit <= int(v) < limit):
                    ok = False
                    continue
                record[col] = float(v) if kind == "double" else int(v)
            if ok:
                rows[(name, no)] = tuple(record.get(c) for c in DELIVERY_COLUMNS)
            else:
                bad.add((name, no))
    return rows, bad


def test_parse_matches_brute_force(spark):
    rows, quarantine = parse_delivery(lines_df(spark))
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in rows.collect()}
    want_rows, want_bad = brute_force({"a.csv": FILE_A, "b.csv": FILE_B})
    assert got == want_rows
    assert {(r.file_name, r.line_no) for r in quarantine.collect()} == want_bad
    assert got[("a.csv", 2)][DELIVERY_COLUMNS.index("AreaCode")] == 412
    assert got[("a.csv", 2)][DELIVERY_COLUMNS.index("PremisDescription")] == 'Shop; "corner"'
    assert got[("b.csv", 2)][DELIVERY_COLUMNS.index("Area")] == " South"
    reasons = {r.line_no: r.reason for r in quarantine.where("file_name = 'a.csv'").collect()}
    assert reasons[4] == "unreadable VictimAge" and reasons[6] == "expected 18 fields, found 17"


def test_line_audit(spark):
    audit = {r.file_name: tuple(r)[1:] for r in line_audit(lines_df(spark)).collect()}
    assert audit["a.csv"] == (7, 1, 1, 4, True, True)
    assert audit["b.csv"] == (4, 1, 1, 1, False, False)
    for lines, data, empty, bad, _, _ in audit.values():
        assert lines == 1 + data + empty + bad


def test_real_delivery_matches_brute_force(spark, sf0001):
    lines = delivery_lines(spark, sf0001)
    files: dict[str, list[str]] = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    want_rows, _ = brute_force(files)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in csv_delivery_ingest(spark, sf0001).collect()}
    assert got == want_rows


def test_files_on_storage_parse_like_lines(spark):
    from starmart.sources.delivery import read_delivery_files
    from starmart.workspace import work_folder

    folder = work_folder(spark, "delivery_files")
    spark.createDataFrame([("\n".join(FILE_A) + "\n",)], "value string").coalesce(1).write.text(f"{folder}/a")
    rows, quarantine = read_delivery_files(spark, f"{folder}/a")
    want_rows, want_bad = brute_force({"x": FILE_A})
    assert sorted(tuple(r)[2:] for r in rows.collect()) == sorted(want_rows.values())
    assert sorted(r.line_no for r in quarantine.collect()) == sorted(no for _, no in want_bad)


def test_line_numbers_across_splits_of_one_file(spark):
    from starmart.sources.delivery import TEXT_LINE_OPTIONS, number_file_lines, tag_file_lines
    from starmart.workspace import work_folder

    folder = work_folder(spark, "split_lines")
    # Made-up file of 20,000 short lines, some empty, some ending in a carriage return.
    lines = [f"{i};{'x' * (i % 37)}" + ("\r" if i % 5 == 0 else "") if i % 97 else "" for i in range(20000)]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{folder}/f")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        text = spark.read.options(**TEXT_LINE_OPTIONS).text(f"{folder}/f")
        assert text.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, r.line) for r in number_file_lines(tag_file_lines(text)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_random_lines_match_brute_force(spark):
    import random

    rnd = random.Random(5)
    # Made-up field values for the test, including separators, quotes and spaces.
    text_pieces = ["a", "B c", ";", '"', " ", "x;y", 'say "hi"', "Ünïcode", ""]
    good = {"int": ["12", "-3", "0412", "", "7"], "bigint": ["12", "0412", "", "900000000001"], "double": ["7.5", "-0.25", "12", ""]}
    bad = ["NA", "38,7", "99999999999", "1e3", "7.5", " 1", "+2"]

    def field(name):
        kind = DELIVERY_SCHEMA[name].dataType.simpleString()
        if kind == "string":
            value = "".join(rnd.choice(text_pieces) for _ in range(rnd.randint(0, 3)))
        else:
            value = rnd.choice(good[kind]) if rnd.random() < 0.95 else rnd.choice(bad)
        if ";" in value or '"' in value:
            value = '"' + value.replace('"', '""') + '"'
        return value

    header = ";".join(DELIVERY_COLUMNS)
    lines = [header]
    for _ in range(400):
        fields = [field(c) for c in DELIVERY_COLUMNS]
        cut = rnd.random()
        if cut < 0.05:
            fields = fields[:-1]
        elif cut < 0.08:
            fields = fields + ["extra"]
        lines.append(";".join(fields) + ("\r" if rnd.random() < 0.2 else ""))
    df = spark.createDataFrame([("r.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    rows, quarantine = parse_delivery(df)
    want_rows, want_bad = brute_force({"r.csv": lines})
    assert {(r.file_name, r.line_no): tuple(r)[2:] for r in rows.collect()} == want_rows
    assert {(r.file_name, r.line_no) for r in quarantine.collect()} == want_bad
    assert want_rows and want_bad


def test_each_raw_file_is_bound_to_its_own_header(spark, tmp_path):
    from starmart.sources.files import read_raw_csv

    # Made-up files with different column orders, one with a byte-order mark.
    (tmp_path / "a.csv").write_text("CaseID;AreaCode;Area\n1;5;North\n2;x;\"a;b\"\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("\ufeffAreaCode;Other;CaseID\r\n7;?;3\r\n", encoding="utf-8")
    rows = read_raw_csv(spark, str(tmp_path)).select("CaseID", "AreaCode", "Area").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [(1, 5, "North"), (2, None, "a;b"), (3, 7, None)]


def test_lines_of_many_fields_take_time_in_proportion(spark):
    # Made-up line; looking ahead to its end at each separator would take minutes.
    line = ";".join(["7"] * 300_000)
    start = time.monotonic()
    split = spark.createDataFrame([(line,), (f'{line[:9]};"a;b"',)], "line string").select(F.size(split_fields(F.col("line"))))
    assert [n for (n,) in split.collect()] == [300_000, 6]
    assert time.monotonic() - start < 30
