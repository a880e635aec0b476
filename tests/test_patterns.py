"""Series, periods, caseload and conflicts on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from starmart.operators.conflicts import conflicting_values
from starmart.operators.patterns import compare_periods, hotspot_scores, linked_series
from starmart.operators.status import month_end_caseload

DAY = dt.timedelta(days=1)
FIRST = dt.date(2023, 12, 1)


def test_series_of_a_busy_key_and_of_few_cases(spark):
    rng = random.Random(4)
    rows = [("busy", 1, FIRST + DAY * rng.randrange(900), rng.randrange(700)) for _ in range(3000)]
    rows += [(rng.choice("abc"), rng.randrange(3), FIRST + DAY * rng.randrange(2000), rng.randrange(40)) for _ in range(400)]
    rows += [("one case", 1, FIRST, 5), ("one case", 1, FIRST + DAY, 5), (None, 1, FIRST, 1), ("null", 1, None, 1), ("null", 1, FIRST, None)]
    rows += [("edge", 1, FIRST, 1), ("edge", 1, FIRST + 30 * DAY, 2), ("edge", 1, FIRST + 61 * DAY, 3)]
    by_key, want = defaultdict(list), set()
    for address, crime, day, case in rows:
        if None not in (address, day, case):
            by_key[address, crime].append((day, case))
    for key, hits in by_key.items():
        series = []
        for day, case in sorted(hits):
            if not series or (day - series[-1][-1][0]).days > 30:
                series.append([])
            series[-1].append((day, case))
        want |= {(*key, s[0][0], s[-1][0], len({c for _, c in s})) for s in series if len({c for _, c in s}) > 1}
    df = spark.createDataFrame(rows, "address string, crime int, day date, case long")
    assert set(map(tuple, linked_series(df, ["address", "crime"], "day", "case", 30).collect())) == want


def test_periods_around_a_leap_day(spark):
    days = ["2024-02-29", "2024-02-02", "2024-02-01", "2024-01-05", "2024-01-04", "2023-02-28", "2023-01-01", "2023-03-01", "2022-12-31", "2024-03-01"]
    df = spark.createDataFrame([(1, dt.date.fromisoformat(d)) for d in days] + [(None, dt.date(2023, 3, 1)), (2, None)], "area int, day date")
    assert list(map(tuple, compare_periods(df, ["area"], "day", dt.date(2024, 2, 29)).collect())) == [(1, 2, 2, 5, 2, 1.5)]
    assert compare_periods(df.where("false"), ["area"], "day").count() == 0


def test_caseload_fills_months_without_changes(spark):
    at = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    rows = [(1, 1, "OP", at("2023-11-30 23:59:59")), (2, 2, "OP", at("2023-12-01 00:00:00")), (3, 1, "AA", at("2024-03-05 00:00:00")),
            (4, 1, "OP", at("2024-03-05 00:00:00")), (4, 1, "OP", at("2024-03-05 00:00:00")), (5, 2, "CX", at("2024-05-01 10:00:00"))]
    got = {(str(m), s): n for m, s, n in month_end_caseload(spark.createDataFrame(rows, "change_id long, CaseID long, CaseStatusCode string, changed_at timestamp")).collect()}
    months = ["2023-12-31", "2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"]
    assert got == {("2023-11-30", "OP"): 1, **{(m, "OP"): 2 for m in months}, ("2024-05-31", "OP"): 1, ("2024-05-31", "CX"): 1}


def test_scores_that_are_not_defined(spark):
    cells = lambda *rows: {tuple(r) for r in hotspot_scores(spark.createDataFrame(list(rows), "latitude double, longitude double")).collect()}
    assert cells((1.234, -1.234), (0.0, 0.0), (None, 1.0), (91.0, 1.0)) == {(123, -124, 1, 1, None)}
    assert cells((1.0, 1.0), (1.0, 1.01), (1.0, 1.0)) == {(100, 100, 2, 3, None), (100, 101, 1, 3, None)}


def test_conflicts_compare_by_value(spark):
    stored = [(1, "x", 10, 0.5), (1, "x", 10, 0.5), (1, "Y", None, 1e-7), (2, None, 7, -0.0), (None, "q", 1, 1.0)]
    delivered = [("f", 1, 1, "x ", None, 0.5), ("f", 2, 1, None, 11, 1e21), ("f", 3, 2, "z", 7, 0.0), ("f", 4, 3, "new", 1, 1.0), ("f", 5, None, "q", 2, 1.0)]
    schema = "name string, age int, position double"
    got = conflicting_values(
        spark.createDataFrame(delivered, f"file string, line long, id long, {schema}"),
        spark.createDataFrame(stored, f"id long, {schema}"), "id", ["file", "line"], ["name", "age", "position"],
    )
    assert {(r.line, r.column_name, r.delivered, tuple(r.stored)) for r in got.collect()} == {
        (1, "name", "x ", ("Y", "x")),
        (2, "name", None, ("Y", "x")),
        (2, "age", "11", ("10",)),
        (2, "position", "1000000000000000000000", ("0.0000001", "0.5")),
        (3, "name", "z", ()),
    }
