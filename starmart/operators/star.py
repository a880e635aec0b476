"""Star schema builders: dimensions, calendar, fact projection and lookups.

Dimensions are the distinct (code, label) pairs of the raw table. Nulls are
values here: a pair with a null code or a null label is kept, and a code
spelled with two labels gives two rows. Picking one label per code would
silently hide dirty data, so it is never done; ``dimension_label_conflicts``
in ``starmart.operators.quality`` reports such codes instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns, with_incident_day
from starmart.model import DATE_DIMENSION_COLUMNS, DIMENSIONS, FACT_COLUMNS, Dimension
from starmart.operators.repeats import split_repeats


def distinct_rows(df: DataFrame, columns: list[str] | None = None, mostly_unique: bool = False) -> DataFrame:
    """One row per distinct row over ``columns`` (all by default); nulls equal each other.

    Spark plans this as a partial hash aggregate before the shuffle, so
    repeated rows collapse on the map side and a hot value never lands in
    one task as many rows. Where few rows repeat, that shuffles nearly the whole
    table: with ``mostly_unique``, rows that have no copy stay where they are read.
    """
    chosen = df.select(*columns) if columns else df
    if not mostly_unique:
        return chosen.distinct()
    unique, repeated = split_repeats(chosen)
    return unique.unionByName(repeated.distinct())


def build_dimension(raw: DataFrame, code: str, label: str) -> DataFrame:
    """Distinct (code, label) pairs, ordered by code then label, nulls first."""
    return distinct_rows(raw, [code, label]).orderBy(
        F.col(code).asc_nulls_first(), F.col(label).asc_nulls_first()
    )


def build_calendar(raw_with_day: DataFrame) -> DataFrame:
    """Calendar dimension: each observed day with its key and calendar parts.

    Days without incidents are absent. A null day gives one all-null row.
    Ordered by DateKey.
    """
    days = distinct_rows(raw_with_day, ["Date"])
    parts = calendar_columns("Date")
    return days.select("Date", *[parts[c].alias(c) for c in DATE_DIMENSION_COLUMNS[1:]]).orderBy(
        F.col("DateKey").asc_nulls_first()
    )


def build_fact(raw_with_day: DataFrame) -> DataFrame:
    """Fact table: the twelve fact columns, one row per raw row, nothing filtered."""
    return raw_with_day.select(*FACT_COLUMNS)


def build_star(raw: DataFrame, dimensions: list[Dimension] = DIMENSIONS) -> dict[str, DataFrame]:
    """All schema tables of a raw incident table: dim_date, the lookups and fact_cases."""
    typed = with_incident_day(raw) if "DateKey" not in raw.columns else raw
    tables = {"dim_date": build_calendar(typed)}
    for dim in dimensions:
        tables[dim.name] = build_dimension(typed, dim.code, dim.label)
    tables["fact_cases"] = build_fact(typed)
    return tables


def lookup_join(fact: DataFrame, dim: DataFrame, code: str) -> DataFrame:
    """Attach a dimension's columns to each fact row by code; unmatched rows stay.

    Plain equality: a null code never matches, not even the dimension's
    null-code row, and a code with several labels repeats its fact rows.
    """
    return fact.join(dim, on=code, how="left")


def star_join(fact: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Attach several dimensions to a fact table, each by its code, keeping all facts."""
    out = fact
    for dim, code in lookups:
        out = lookup_join(out, dim, code)
    return out
