"""Count aggregates: grouped counts, rollups, counts through dimensions, shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _count() -> Column:
    return F.count(F.lit(1))


def count_by(df: DataFrame, keys: list[str | Column], name: str = "incidents") -> DataFrame:
    """Row count per group of ``keys``; null forms its own group.

    Planned as a partial aggregate per task and a final one after the
    shuffle, so a hot key is combined before it moves.
    """
    return df.groupBy(*keys).agg(_count().alias(name))


def rollup_count(df: DataFrame, keys: list[str | Column], name: str = "incidents") -> DataFrame:
    """Counts at every rollup level of ordered ``keys`` with their grouping id.

    For keys (a, b, c) the levels are (a, b, c), (a, b), (a) and (), with
    grouping_id 0, 1, 3 and 7, so a real null and a subtotal stay apart.
    Empty input gives no rows.
    """
    return df.rollup(*keys).agg(F.grouping_id().alias("grouping_id"), _count().alias(name))


def count_through_lookups(
    fact: DataFrame,
    lookups: list[tuple[DataFrame, str]],
    group_by: list[str | Column],
    keep: list[str] = (),
    name: str = "incidents",
    rollup: bool = False,
) -> DataFrame:
    """Count fact rows left-joined to dimensions, grouped by dimension labels.

    Equivalent to joining every fact row to each dimension on its code and
    counting the joined rows per group, but the fact is first reduced to one
    row per distinct code combination with its count. The joins then run on
    a table whose size is set by the code domains, not by the fact, and the
    counts are summed back per label. Join multiplicities (a code with
    several labels) and unmatched or null codes (a null label once) are the
    same as in the row-level join.

    ``keep`` names further fact columns to carry into the grouping.
    """
    codes = list(dict.fromkeys([code for _, code in lookups] + list(keep)))
    counted = fact.groupBy(*codes).agg(_count().alias("_n"))
    joined = counted
    for dim, code in lookups:
        joined = joined.join(dim, on=code, how="left")
    grouped = joined.rollup(*group_by) if rollup else joined.groupBy(*group_by)
    aggs = [F.sum("_n").alias(name)]
    if rollup:
        aggs.insert(0, F.grouping_id().alias("grouping_id"))
    return grouped.agg(*aggs)


def share_within(
    df: DataFrame, measure: str, partition: list[str], name: str = "share"
) -> DataFrame:
    """Each row's ``measure`` divided by the total of its partition (nulls grouped)."""
    total = F.sum(measure).over(Window.partitionBy(*partition))
    return df.withColumn(name, F.col(measure) / total)
