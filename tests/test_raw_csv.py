"""Raw files bind their columns by each file's own header line."""

from __future__ import annotations

import gzip

from pyspark.sql import types as T

from starmart.sources.files import read_raw_csv

SCHEMA = "CaseID long, Area string, latitude double"


def _read(spark, folder):
    return sorted(map(tuple, read_raw_csv(spark, f"file://{folder}", T.StructType.fromDDL(SCHEMA)).collect()), key=str)


def test_blank_first_lines_marks_and_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\n\n"CaseID";"Area";latitude\n1;"x;""y""";2.5\n2;;z\n')
    assert _read(spark, tmp_path) == [(1, 'x;"y"', 2.5), (2, None, None)]


def test_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('\ufefflatitude;"odd;name";CaseID\r\n1.5;q;7\r\n')
    (tmp_path / "c.csv").write_text("Area;CaseID\n here ;8\n")
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"\nCaseID;Area\n9;packed\n"))
    (tmp_path / "empty.csv").write_text("")
    assert _read(spark, tmp_path) == [(7, None, 1.5), (8, " here ", None), (9, "packed", None)]
