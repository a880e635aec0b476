"""Where delivered rows differ from the stored rows of the same case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import plain_number


def _as_text(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    return c if isinstance(df.schema[column].dataType, T.StringType) else plain_number(c)


def conflicting_values(delivered: DataFrame, stored: DataFrame, key: str, place: list[str], columns: list[str]) -> DataFrame:
    """(place, key, column_name, delivered, stored): each value of ``delivered`` that no stored row of its ``key`` has.

    Null is a value equal only to null. Numbers compare by value and are given as
    plain decimals, text compares exactly. ``stored`` lists the key's distinct
    non-null values in code-point order. Rows of either table without a key, and
    delivered rows whose key is not stored, are left out.

    The stored rows are reduced to one row per delivered key before they meet the
    delivery, so copies and versions of a case never multiply its rows.
    """
    keys = delivered.select(key).where(F.col(key).isNotNull()).distinct()
    texts = stored.join(keys, key, "left_semi").select(key, *[_as_text(stored, c).alias(c) for c in columns]).distinct()
    values = [F.struct(F.sort_array(F.collect_set(c)).alias("known"), F.bool_or(F.col(c).isNull()).alias("missing")).alias(f"_{c}") for c in columns]
    per_key = texts.groupBy(key).agg(*values)
    rows = delivered.select(*place, key, *[_as_text(delivered, c).alias(c) for c in columns]).join(per_key, key)

    def conflict(c: str) -> Column:
        known = F.when(F.col(c).isNull(), F.col(f"_{c}.missing")).otherwise(F.array_contains(f"_{c}.known", F.col(c)))
        return F.when(~known, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("delivered"), F.col(f"_{c}.known").alias("stored")))

    found = F.array_compact(F.array(*[conflict(c) for c in columns]))
    return rows.select(*place, key, F.explode(found).alias("found")).select(*place, key, "found.*")
