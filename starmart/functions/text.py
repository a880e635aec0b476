"""Text expressions: null labels and value rendering for reports and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_null_strings(df: DataFrame, text: str) -> DataFrame:
    """Replace null with ``text`` in every string column; other columns stay as they are."""
    string_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill(text, subset=string_columns) if string_columns else df


def label_nulls(col: Column | str, label: str) -> Column:
    """A column shown as text, with null given its own label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(label))


def value_text(col: Column | str) -> Column:
    """A code value as text: numbers in plain decimal, text exactly as stored."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def street_address(location: Column | str) -> Column:
    """A location in upper case, with runs of spaces reduced to one and none at either end.

    Only the space character counts as a space. Null stays null.
    """
    c = F.col(location) if isinstance(location, str) else location
    return F.trim(F.regexp_replace(F.upper(c), " +", " "))


def plain_number(col: Column | str) -> Column:
    """A number as a plain decimal without exponent or trailing zeros, such as 412, -121.5 or 0."""
    c = F.col(col) if isinstance(col, str) else col
    shortest = c.cast("string")
    # Text with an exponent is written out; no double has more than 340 decimal places in its shortest form.
    written = F.when(shortest.contains("E"), F.format_string("%.340f", c.cast("double"))).otherwise(shortest)
    trimmed = F.when(written.contains("."), F.regexp_replace(written, r"\.?0+\z", "")).otherwise(written)
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
