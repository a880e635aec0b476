"""Approximate profiles stay within their stated error bounds."""

from __future__ import annotations

import duckdb

from starmart.model import CODE_COLUMNS, RAW_COLUMNS
from starmart.plans.profile_jobs import approx_distinct_counts, approx_top_values


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = {r.column_name: r.approx_distinct for r in approx_distinct_counts(spark, sf001).collect()}
    exact = duckdb.sql(
        "SELECT " + ", ".join(f'count(DISTINCT "{c}")' for c in RAW_COLUMNS) + f" FROM '{sf001}/crime_incidents.parquet'"
    ).fetchall()[0]
    assert set(got) == set(RAW_COLUMNS)
    for column, n in zip(RAW_COLUMNS, exact):
        assert abs(got[column] - n) <= 0.05 * n, column


def test_frequent_values_bounds(spark, sf001):
    path = f"{sf001}/crime_incidents.parquet"
    total = duckdb.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
    got = {(r.column_name, r.value): r.approx_n for r in approx_top_values(spark, sf001).collect()}
    for column in CODE_COLUMNS + ["Location"]:
        truth = dict(
            duckdb.sql(
                f'SELECT CAST("{column}" AS VARCHAR), count(*) FROM \'{path}\' WHERE "{column}" IS NOT NULL GROUP BY 1'
            ).fetchall()
        )
        for value, n in truth.items():
            key = (column, value)
            if n > 0.001 * total:
                assert key in got, key
            if n < 0.0005 * total:
                assert key not in got, key
            if key in got:
                assert abs(got[key] - n) <= 0.0005 * total, key
        assert all(v in truth for c, v in got if c == column)
