"""Frequent values of columns with too many distinct values to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import value_text


def approx_frequent_values(
    df: DataFrame, columns: list[str], min_share: float = 0.001, tracked: int = 20_000
) -> DataFrame:
    """(column_name, value, approx_n) of non-null values holding at least ``min_share`` of rows.

    Spark's sketch follows up to ``tracked`` values of a column and never counts a
    value too low, nor too high by more than 3 rows in ``tracked``. So every
    value above ``min_share`` appears, and none below ``min_share - 3 / tracked`` can.
    """
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(c).alias("value")) for c in columns])
    rows = df.select(F.explode(texts).alias("row")).select("row.*")
    # No more values than this can reach the share by the sketch's count.
    most = int(1 / (min_share - 3 / tracked)) + 1
    top = F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top")
    found = rows.groupBy("column_name").agg(F.count("*").alias("total"), top)
    values = found.select("column_name", "total", F.inline("top"))
    values = values.where(F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("total")))
    return values.select("column_name", F.col("item").alias("value"), F.col("count").alias("approx_n"))
