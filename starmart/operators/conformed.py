"""A star whose keys hold: one label per code and one fact row per case.

The dimensions in ``starmart.operators.star`` keep every spelling of a label,
which shows dirty data but makes label reports count such facts twice. Here the
label on most of a code's rows wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import report_day, with_incident_day
from starmart.model import DIMENSIONS, FACT_COLUMNS, Dimension
from starmart.operators.star import build_calendar


def main_labels(raw: DataFrame, dimensions: list[Dimension] = DIMENSIONS) -> DataFrame:
    """(dimension, code, label): the non-null label on most rows of each non-null code, in one pass.

    Of equally frequent labels the first in code-point order wins. A code that
    never has a label gets null. Codes are given as text.
    """
    pairs = [F.struct(F.lit(d.name).alias("dimension"), F.col(d.code).cast("string").alias("code"), F.col(d.label).alias("label")) for d in dimensions]
    counts = raw.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*").where("code is not null")
    counts = counts.groupBy("dimension", "code", "label").agg(F.count("*").alias("n"))
    best = F.min(F.struct(F.col("label").isNull().alias("missing"), (-F.col("n")).alias("order"), "label")).alias("best")
    return counts.groupBy("dimension", "code").agg(best).select("dimension", "code", "best.label")


def keyed_dimension(labels: DataFrame, raw: DataFrame, dimension: Dimension) -> DataFrame:
    """One dimension of :func:`main_labels` under its own column names and types."""
    mine = labels.where(F.col("dimension") == dimension.name)
    code = F.col("code").cast(raw.schema[dimension.code].dataType)
    return mine.select(code.alias(dimension.code), F.col("label").alias(dimension.label)).orderBy(dimension.code)


def keyed_fact(raw_with_day: DataFrame) -> DataFrame:
    """One fact row per non-null CaseID, all of it from one raw row: that with the latest report day.

    Of several such rows the greatest wins, column by column in the fact's order, null
    being lowest. An unreadable report day is the earliest.
    """
    row = F.max(F.struct(report_day("DateReported").alias("reported"), *FACT_COLUMNS)).alias("row")
    cases = raw_with_day.where("CaseID is not null")
    return cases.groupBy(F.col("CaseID").alias("_case")).agg(row).select(*[f"row.{c}" for c in FACT_COLUMNS])


def build_keyed_star(raw: DataFrame, labels: DataFrame) -> dict[str, DataFrame]:
    """The eight schema tables with one row per day, code and case; ``labels`` come from :func:`main_labels`."""
    typed = raw if "DateKey" in raw.columns else with_incident_day(raw)
    tables = {"dim_date": build_calendar(typed.where("Date is not null"))}
    for dimension in DIMENSIONS:
        tables[dimension.name] = keyed_dimension(labels, typed, dimension)
    return {**tables, "fact_cases": keyed_fact(typed)}
