"""Data-quality checks on raw incident rows.

They expose what makes the star count wrongly or lose rows: repeated rows
and case numbers, codes with several labels, null codes that no dimension
row can match, unreadable dates and unusable positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import report_day
from starmart.model import Dimension
from starmart.operators.repeats import split_repeats


def _count() -> Column:
    return F.count(F.lit(1))


def incident_rule_reasons(raw_with_day: DataFrame) -> Column:
    """Sorted list of the rules a raw row breaks (empty when it passes).

    null_case_id: no case number; missing_date: DateOccured null or blank;
    unreadable_date: DateOccured present but not a day.
    """
    blank = F.col("DateOccured").isNull() | (F.trim("DateOccured") == "")
    rules = F.array(
        F.when(F.col("CaseID").isNull(), F.lit("null_case_id")),
        F.when(blank, F.lit("missing_date")),
        F.when(~blank & F.col("Date").isNull(), F.lit("unreadable_date")),
    )
    return F.array_sort(F.array_compact(rules))


def validate_incidents(raw: DataFrame, raw_with_day: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (passing rows unchanged, failing rows with their reasons)."""
    checked = raw_with_day.withColumn("reasons", incident_rule_reasons(raw_with_day))
    passed = checked.where(F.size("reasons") == 0).select(*raw.columns)
    failed = checked.where(F.size("reasons") > 0).select(*raw.columns, "reasons")
    return passed, failed


def row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row (all columns, nulls equal) with its number of copies.

    A partial aggregate per task combines copies before the shuffle.
    """
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(_count().alias("copies"))


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.

    Only rows that may have a copy are compared column by column.
    """
    _, repeated = split_repeats(df)
    return row_copies(repeated).where(F.col("copies") >= 2)


def case_id_conflicts(df: DataFrame, key: str = "CaseID") -> DataFrame:
    """Keys on two or more rows: rows carrying the key and distinct versions among them.

    One version means only exact copies. Only rows whose key may occur again
    are compared, by :func:`row_copies`, so no key's rows are ever gathered in
    one task.
    """
    _, repeated = split_repeats(df.where(F.col(key).isNotNull()), [key])
    versions = row_copies(repeated)
    return (
        versions.groupBy(key)
        .agg(F.sum("copies").alias("n_rows"), _count().alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def dimension_label_conflicts(raw: DataFrame, dimensions: list[Dimension]) -> DataFrame:
    """Codes that carry two or more labels (null counted as a label).

    Columns: dimension, code as text, n_labels, and the distinct non-null
    labels sorted. All dimensions are checked in one pass: the (code, label)
    pairs are unpivoted, made distinct (a hash aggregate that combines
    repeats per task), and the few distinct spellings are then collected per
    (dimension, code).
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(dim.name).alias("dimension"),
                    F.col(dim.code).cast("string").alias("code"),
                    F.col(dim.label).alias("label"),
                )
                for dim in dimensions
            ]
        )
    )
    distinct_pairs = (
        raw.select(pairs.alias("_pair")).select("_pair.*").where(F.col("code").isNotNull()).distinct()
    )
    per_code = distinct_pairs.groupBy("dimension", "code").agg(
        _count().alias("n_labels"), F.array_sort(F.collect_set("label")).alias("labels")
    )
    return per_code.where(F.col("n_labels") >= 2)


def unmatched_fact_codes(raw: DataFrame, dimensions: list[Dimension]) -> DataFrame:
    """Per code column: rows with a null code, and those among them whose label is set.

    A null code never matches a dimension row, so those facts report a
    null label even when the raw row had one. One aggregate over the table.
    """
    aggs = []
    for i, dim in enumerate(dimensions):
        null_code = F.col(dim.code).isNull()
        aggs.append(F.count(F.when(null_code, 1)).alias(f"_n{i}"))
        aggs.append(F.count(F.when(null_code & F.col(dim.label).isNotNull(), 1)).alias(f"_l{i}"))
    stats = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(dim.code).alias("column_name"),
            F.col(f"_n{i}").alias("null_code_rows"),
            F.col(f"_l{i}").alias("label_lost_rows"),
        )
        for i, dim in enumerate(dimensions)
    ]
    return stats.select(F.explode(F.array(*rows)).alias("_row")).select("_row.*")


def unparsed_dates(raw_with_day: DataFrame) -> DataFrame:
    """Non-null DateOccured texts that do not read as a day, with their row counts."""
    return (
        raw_with_day.where(F.col("DateOccured").isNotNull() & F.col("Date").isNull())
        .groupBy("DateOccured")
        .agg(_count().alias("n"))
    )


def bad_position(lat: str = "latitude", lon: str = "longitude") -> Column:
    """A position that is missing (null or 0.0, 0.0) or outside the valid ranges."""
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNull()
        | lo.isNull()
        | ((la == 0.0) & (lo == 0.0))
        | ~la.between(-90.0, 90.0)
        | ~lo.between(-180.0, 180.0)
    )


def coordinate_outliers(raw: DataFrame, group: str = "AreaCode") -> DataFrame:
    """Rows and rows with an unusable position, per area."""
    return raw.groupBy(group).agg(
        _count().alias("rows"), F.count(F.when(bad_position(), 1)).alias("bad_position")
    )


def report_lag_profile(raw_with_day: DataFrame) -> DataFrame:
    """Rows per number of days between occurrence and report, both days known."""
    lag = F.datediff(report_day("DateReported"), F.col("Date"))
    return (
        raw_with_day.select(lag.alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(_count().alias("n"))
    )
