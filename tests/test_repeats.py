"""Repeated rows: found without moving the rows that have no copy, and the same as by grouping all rows."""

from __future__ import annotations

import pytest

from helpers import spark_rows
from starmart.operators.quality import case_id_conflicts, exact_duplicate_rows, row_copies
from starmart.operators.repeats import split_repeats
from starmart.operators.star import distinct_rows


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows: copies, a case in two versions, nulls in changing places and both zeros.
    rows = [(n, f"text {n}", 1.5) for n in range(100)]
    rows += [(1, "text 1", 1.5), (1, "text 1", 1.5), (2, "other", 1.5), (None, None, None), (None, None, None)]
    rows += [(None, "a", 0.0), (None, "a", -0.0), (200, None, None), (None, "200", None)]
    return spark.createDataFrame(rows, "CaseID long, Area string, latitude double").repartition(5)


def test_only_rows_that_may_repeat_are_compared(table):
    unique, repeated = split_repeats(table)
    assert (unique.count(), repeated.count()) == (102, 7)
    assert split_repeats(table, ["CaseID"])[1].where("CaseID IS NOT NULL").count() == 5


def test_same_rows_as_grouping_the_whole_table(table):
    copies = row_copies(table)
    assert spark_rows(exact_duplicate_rows(table)) == spark_rows(copies.where("copies >= 2"))
    assert spark_rows(distinct_rows(table, mostly_unique=True)) == spark_rows(table.distinct())
    assert spark_rows(case_id_conflicts(table)) == {(1, 3, 1): 1, (2, 2, 2): 1}


def test_a_table_with_too_many_repeats_is_compared_as_a_whole(table):
    unique, repeated = split_repeats(table, max_hashes=1)
    assert unique.count() == 0
    assert spark_rows(repeated) == spark_rows(table)


@pytest.mark.parametrize("job", [exact_duplicate_rows, case_id_conflicts, lambda df: distinct_rows(df, mostly_unique=True)])
def test_rows_without_a_copy_are_not_shuffled(table, job):
    plan = job(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
