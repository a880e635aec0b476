"""Numbering rows within groups in order, without gathering a hot group in one task.

A window partitioned by the group key puts each group in one task, so one
hot group (a case with a third of all changes, say) becomes one huge task.
The largest group is measured first (a partial aggregate, cheap). Under a
row limit the plain window runs. Above it the rows are sorted globally by
(group, order): range partitioning splits the hot group over several tasks.
A window per group and task numbers the rows and notes each row's previous value;
only a group that crosses a task boundary needs a correction, and that comes
from one summary row per task (the count and last value of its last group),
which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.workspace import cut_lineage

# A group of at most this many rows is numbered by a plain window in one task.
WINDOW_GROUP_ROWS = 2_000_000


def largest_group(df: DataFrame, group: str) -> int:
    """Row count of the largest group (0 for no rows)."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    return sizes.agg(F.max("_rows")).collect()[0][0] or 0


def sequence_within_groups(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str | list[str],
    seq: str = "seq",
    previous: str | list[str] = "previous",
    max_window_rows: int = WINDOW_GROUP_ROWS,
) -> DataFrame:
    """Add each row's 1-based place within its group in ``order`` and the previous row's values.

    ``value`` names one column or several, ``previous`` the matching output
    columns, null on a group's first row. Rows of a group that tie in every
    ``order`` column may take either place. Groups of up to
    ``max_window_rows`` rows use a window; a larger one switches to the
    split numbering.
    """
    values = [value] if isinstance(value, str) else list(value)
    previous_names = [previous] if isinstance(previous, str) else list(previous)
    if largest_group(df, group) <= max_window_rows:
        w = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        lagged = [F.lag(v).over(w).alias(name) for v, name in zip(values, previous_names)]
        return df.select(*df.columns, F.row_number().over(w).alias(seq), *lagged)
    return split_sequence(df, group, order, values, seq, previous_names)


def split_sequence(
    df: DataFrame, group: str, order: list[str], values: list[str], seq: str, previous: list[str]
) -> DataFrame:
    """The numbering of :func:`sequence_within_groups` on a global sort, for hot groups."""
    # An id taken before the sort breaks ties, so identical rows of a hot
    # group still spread over several tasks.
    sorted_rows = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order], F.col("_tie"))
        .drop("_tie")
    )
    tagged = cut_lineage(
        sorted_rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_idx"))
    )
    w = Window.partitionBy(group, "_part").orderBy("_idx")
    lagged = [F.lag(v).over(w).alias(f"_prev{i}") for i, v in enumerate(values)]
    numbered = tagged.select("*", F.row_number().over(w).alias("_seq"), *lagged)

    stats = numbered.groupBy("_part").agg(
        F.min_by(group, "_idx").alias("_first_key"),
        F.max_by(group, "_idx").alias("_last_key"),
        F.max_by("_seq", "_idx").alias("_last_seq"),
        *[F.max_by(v, "_idx").alias(f"_last{i}") for i, v in enumerate(values)],
    )
    # One row per task. A group crossing task boundaries holds a contiguous
    # run of tasks, so its rows before task p are the running sum of the
    # last-group counts of the tasks ending in that group.
    running = Window.partitionBy("_last_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    stats = stats.withColumn("_ending_rows", F.sum("_last_seq").over(running))
    by_part = Window.orderBy("_part")
    has_previous = F.lag("_part").over(by_part).isNotNull()
    continues = has_previous & F.lag("_last_key").over(by_part).eqNullSafe(F.col("_first_key"))
    carried = stats.select(
        "_part",
        "_first_key",
        F.coalesce(continues, F.lit(False)).alias("_continues"),
        F.lag("_ending_rows").over(by_part).alias("_carry"),
        *[F.lag(f"_last{i}").over(by_part).alias(f"_carry{i}") for i in range(len(values))],
    )
    joined = numbered.join(F.broadcast(carried), on="_part")
    in_carried_group = F.col("_continues") & F.col(group).eqNullSafe(F.col("_first_key"))
    first_of_task = in_carried_group & (F.col("_seq") == 1)
    seq_col: Column = (F.col("_seq") + F.when(in_carried_group, F.col("_carry")).otherwise(0)).cast("int")
    prev_cols = [
        F.when(first_of_task, F.col(f"_carry{i}")).otherwise(F.col(f"_prev{i}")).alias(name)
        for i, name in enumerate(previous)
    ]
    return joined.select(*df.columns, seq_col.alias(seq), *prev_cols)
