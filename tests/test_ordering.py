"""Global positions, top-k and previews against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.operators.ordering import preview_rows, sort_keys, top_k, with_global_position


def test_global_position_matches_sorted_list(spark):
    random.seed(7)
    rows = [(random.choice([None, 1, 2, 3]), random.choice([None, 10, 20]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, id long").repartition(13)
    order = sort_keys([("a", "asc"), ("b", "desc"), ("id", "asc")])
    got = [tuple(r) for r in with_global_position(df, order).orderBy("position").collect()]

    def key(r):
        a, b, i = r
        return (a is not None, a or 0, b is None, -(b or 0), i)

    want = sorted(rows, key=key)
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == want


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([(None, 5), (1, 5), (2, 7), (3, 1)], "code int, n long")
    got = [tuple(r) for r in top_k(df, "n", 3, [F.col("code").asc_nulls_last()]).collect()]
    assert got == [(2, 7), (1, 5), (None, 5)]


def test_preview_rows(spark):
    df = spark.createDataFrame([(2, "b"), (None, "x"), (1, None), (1, "a")], "c int, l string")
    got = [tuple(r) for r in preview_rows(df, 3, [("c", "asc"), ("l", "asc")]).collect()]
    assert got == [(None, "x"), (1, None), (1, "a")]


def test_sequence_within_groups_splits_a_hot_group(spark):
    from itertools import groupby

    from starmart.operators.sequence import sequence_within_groups

    random.seed(3)
    # Made-up rows: group 1 holds about a third of them, some keys are null.
    rows = [
        (random.choice([1] * 30 + list(range(2, 60)) + [None] * 3), random.randint(0, 50), i, random.choice(["A", "B", None]))
        for i in range(20000)
    ]
    df = spark.createDataFrame(rows, "g long, t int, id long, v string")
    split = sequence_within_groups(df, "g", ["t", "id"], "v", "seq", "prev", max_window_rows=1000)
    windowed = sequence_within_groups(df, "g", ["t", "id"], "v", "seq", "prev")
    got = {r.id: (r.seq, r.prev) for r in split.collect()}
    assert got == {r.id: (r.seq, r.prev) for r in windowed.collect()}

    def group_key(r):
        return (r[0] is not None, r[0] or 0)

    want = {}
    for _, members in groupby(sorted(rows, key=lambda r: (group_key(r), r[1], r[2])), key=group_key):
        previous = None
        for i, r in enumerate(members, 1):
            want[r[2]] = (i, previous)
            previous = r[3]
    assert got == want


def test_split_and_plain_numbering_agree_across_a_clock_change_and_for_large_ids(spark):
    from starmart.operators.status import status_durations

    # Made-up changes an hour apart, across the end of summer time, with ids that doubles can't hold.
    start, case = 1636268400, 9007199254740993
    rows = [(case + c, i + 100 * c, "AB"[i % 2], start + 3600 * i) for c in range(3) for i in range(40)] + [(None, 999, "A", start)]
    log = spark.createDataFrame(rows, "CaseID long, change_id long, CaseStatusCode string, at long")
    log = log.selectExpr("CaseID", "change_id", "CaseStatusCode", "timestamp_seconds(at) AS changed_at", "timestamp_seconds(at) AS logged_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        plain = sorted(map(tuple, status_durations(log).collect()))
        assert sorted(map(tuple, status_durations(log, max_window_rows=5).collect())) == plain
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert plain == [(case + c, code, n, n * 3600) for c in range(3) for code, n in (("A", 20), ("B", 19))]
