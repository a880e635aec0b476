"""Column profiling: types and non-null counts, key uniqueness, value domains and frequencies.

Frequencies of several columns are computed in one pass: the columns are
unpivoted to (column_name, value) pairs, values as text, and counted with a
partial aggregate per task, so each task ships at most one row per distinct
value however skewed the column is. Everything else (distinct counts,
domains, top values, frequent values) derives from that one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import value_text


def _count() -> Column:
    return F.count(F.lit(1))


def _stack(rows: list[Column]) -> Column:
    return F.explode(F.array(*rows)).alias("_row")


def profile_columns(df: DataFrame) -> DataFrame:
    """(column_name, dtype, non_null, total_rows) for every column, in one aggregate."""
    fields = df.schema.fields
    counts = df.agg(_count().alias("_total"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(_stack(rows), "_total").select("_row.*", F.col("_total").alias("total_rows"))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Row count, non-null and distinct keys, and whether the key identifies rows."""
    stats = df.agg(
        _count().alias("total_rows"),
        F.count(key).alias("non_null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    return stats.withColumn("is_unique", F.col("distinct_keys") == F.col("total_rows"))


def stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for each row and column, values as text, nulls kept."""
    texts = df.select(*[value_text(c).alias(c) for c in columns])
    return texts.unpivot([], columns, "column_name", "value")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every value of each column, null included."""
    return stacked_values(df, columns).groupBy("column_name", "value").agg(_count().alias("n"))


def distinct_counts(counts: DataFrame) -> DataFrame:
    """(column_name, n_distinct) of non-null values, from :func:`value_counts`."""
    return counts.groupBy("column_name").agg(F.count("value").alias("n_distinct"))


def distinct_values(counts: DataFrame) -> DataFrame:
    """(column_name, value), null included, from :func:`value_counts`."""
    return counts.select("column_name", "value")


def value_distribution(counts: DataFrame) -> DataFrame:
    """Non-null (column_name, value, n), count descending within a column."""
    return (
        counts.where(F.col("value").isNotNull())
        .select("column_name", "value", "n")
        .orderBy("column_name", F.col("n").desc(), "value")
    )


def top_values(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-null values per column, ties by value text."""
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return (
        counts.where(F.col("value").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("column_name", "value", "n")
    )


def frequent_values(counts: DataFrame, above: int = 500) -> DataFrame:
    """Non-null values seen strictly more than ``above`` times."""
    return (
        counts.where(F.col("value").isNotNull() & (F.col("n") > above))
        .select("column_name", "value", "n")
    )


def approx_distinct_counts(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) of every column, by HyperLogLog++ in one pass.

    ``relative_error`` is the sketch's relative standard deviation; a column
    with only nulls gives 0. Values are replaced by their 64-bit hash and
    unpivoted, so one sketch per column is grouped by column name: a single
    aggregate holding a sketch per column would carry thousands of buffer
    fields each through code generation.
    """
    names = [f"_c{i}" for i in range(len(df.columns))]
    hashed = df.select(
        *[F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias(n) for c, n in zip(df.columns, names)]
    )
    sketches = (
        hashed.unpivot([], names, "_name", "_hash")
        .groupBy("_name")
        .agg(F.approx_count_distinct("_hash", relative_error).cast("double").alias("approx_distinct"))
    )
    labels = F.create_map(*[x for c, n in zip(df.columns, names) for x in (F.lit(n), F.lit(c))])
    return sketches.select(labels[F.col("_name")].alias("column_name"), "approx_distinct")


def raw_profile(
    df: DataFrame, key: str, code_columns: list[str], counts: DataFrame
) -> DataFrame:
    """One table (check, column_name, value, n) of a raw table's profile.

    Checks: ``rows`` (row count), ``non_null`` per column (value = type
    name), ``distinct_keys`` of ``key``, ``distinct`` per code column and
    ``value`` per code column and value, null included. ``counts`` is
    :func:`value_counts` over ``code_columns``.
    """
    profile = profile_columns(df)
    rows = profile.limit(1).select(
        F.lit("rows").alias("check"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("value"),
        F.col("total_rows").alias("n"),
    )
    non_null = profile.select(
        F.lit("non_null").alias("check"), "column_name", F.col("dtype").alias("value"), F.col("non_null").alias("n")
    )
    keys = df.agg(F.count_distinct(key).alias("n")).select(
        F.lit("distinct_keys").alias("check"),
        F.lit(key).alias("column_name"),
        F.lit(None).cast("string").alias("value"),
        "n",
    )
    distinct = distinct_counts(counts).select(
        F.lit("distinct").alias("check"),
        "column_name",
        F.lit(None).cast("string").alias("value"),
        F.col("n_distinct").alias("n"),
    )
    values = counts.select(F.lit("value").alias("check"), "column_name", "value", "n")
    return rows.unionByName(non_null).unionByName(keys).unionByName(distinct).unionByName(values)
