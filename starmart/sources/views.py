"""Publishing tables to SQL as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GLOBAL_DATABASE = "global_temp"


def publish_views(
    tables: dict[str, DataFrame], session_scope: bool = True, global_scope: bool = True
) -> list[tuple[str, str]]:
    """Register each table under its name as a session and/or a global view.

    Registering again replaces the view. Global views live in the
    ``global_temp`` database and are visible to every session of the
    application. Returns the (name, scope) pairs registered.
    """
    published = []
    for name, df in tables.items():
        if session_scope:
            df.createOrReplaceTempView(name)
            published.append((name, "session"))
        if global_scope:
            df.createOrReplaceGlobalTempView(name)
            published.append((name, "global"))
    return published


def view_name(name: str, scope: str) -> str:
    """SQL name of a published view in a scope."""
    return f"{GLOBAL_DATABASE}.{name}" if scope == "global" else name


def view_row_counts(spark: SparkSession, published: list[tuple[str, str]]) -> DataFrame:
    """(view_name, scope, n_rows) as a SQL count over each published view gives."""
    parts = [
        spark.sql(f"SELECT count(*) AS n_rows FROM {view_name(name, scope)}").select(
            F.lit(name).alias("view_name"), F.lit(scope).alias("scope"), "n_rows"
        )
        for name, scope in published
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
