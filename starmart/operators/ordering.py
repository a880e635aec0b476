"""Sorting, positions, top-k and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.workspace import cut_lineage

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def sort_keys(order: list[tuple[str, str]]) -> list[Column]:
    """Sort expressions from (column, 'asc' | 'desc') pairs.

    Nulls come first in ascending keys and last in descending ones.
    """
    keys = []
    for column, direction in order:
        c = F.col(column)
        keys.append(c.asc_nulls_first() if direction == "asc" else c.desc_nulls_last())
    return keys


def sort_multi(df: DataFrame, order: list[tuple[str, str]]) -> DataFrame:
    """Global sort on several keys with mixed directions (range-partitioned)."""
    return df.orderBy(*sort_keys(order))


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "position"
) -> DataFrame:
    """Add each row's 1-based place in a global order, without one-task windows.

    A window over the whole table would move every row into one task. Here
    the table is range-partitioned and sorted by Spark, each row gets its
    partition index and local index from ``monotonically_increasing_id``,
    and the sorted rows are saved to the checkpoint folder so both passes
    below see the same order. The per-partition row counts (one row per
    partition) give each partition's offset, which is broadcast back. Rows
    equal in every sort key are told apart by an id taken before the sort,
    so even many identical rows spread over several tasks.
    """
    with_tie = df.withColumn("_tie", F.monotonically_increasing_id())
    ranked = with_tie.orderBy(*order, F.col("_tie")).drop("_tie")
    tagged = cut_lineage(ranked.withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", _PARTITION_SHIFT)
    local = F.col("_row_id").bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), on="_part")
        .select((F.col("_offset") + local + 1).alias(name), *[F.col(c) for c in df.columns])
    )


def top_k(df: DataFrame, measure: str, k: int, ties: list[Column] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``ties``.

    Planned as a per-task top-k followed by a merge of k rows per task.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), *ties).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    measure: str,
    k: int,
    ties: list[Column] = (),
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` largest rows of each group with their 1-based rank.

    Meant for aggregated input (one row per group and value), where each
    group holds at most its value domain.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last(), *ties)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def preview_rows(df: DataFrame, n: int, order: list[tuple[str, str]]) -> DataFrame:
    """The first ``n`` rows of a stated order, as a table rather than console output."""
    return df.orderBy(*sort_keys(order)).limit(n)
