"""Where and when incidents gather: series of repeats, map cells, and periods compared."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.workspace import cut_lineage


def known_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether a position is on the map: not null, not 0.0 in both coordinates, and within their ranges."""
    lat, lon = F.col(latitude), F.col(longitude)
    return lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def linked_series(rows: DataFrame, keys: list[str], day: str, member: str, max_gap: int) -> DataFrame:
    """(keys, first_day, last_day, members): runs of rows of one key, each at most ``max_gap`` days after the one before.

    Only runs with two or more different members count. Rows with a null key, day or member are left out.

    Runs are found on the distinct days of a key, of which there are no more than the
    calendar has, so a key with very many rows never comes together in one task.
    """
    rows = rows.select(*keys, day, member).dropna().distinct()
    in_order = Window.partitionBy(*keys).orderBy(day)
    starts = F.coalesce(F.datediff(day, F.lag(day).over(in_order)) > max_gap, F.lit(True))
    days = rows.select(*keys, day).distinct().withColumn("_starts", F.when(starts, F.col(day)))
    days = days.withColumn("first_day", F.max("_starts").over(in_order)).drop("_starts")
    placed = rows.join(days, [*keys, day])
    # One row per member first, so a long series is added up in parts.
    members = placed.groupBy(*keys, "first_day", member).agg(F.max(day).alias("last_day"))
    series = members.groupBy(*keys, "first_day").agg(F.max("last_day").alias("last_day"), F.count("*").alias("members"))
    return series.where("members > 1")


def hotspot_scores(incidents: DataFrame) -> DataFrame:
    """(lat_cell, lon_cell, incidents, nearby, score): the Getis-Ord Gi* statistic of each map cell with incidents.

    A cell is a hundredth of a degree wide and high. ``nearby`` adds up the cell
    and its eight neighbours. The score is null where it is not defined: with a single cell,
    equal counts everywhere, or neighbours that are all cells there are.
    """
    cell = lambda c: F.floor(F.round(F.col(c) * 10_000) / 100).cast("int")
    placed = incidents.where(known_position()).select(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"))
    cells = cut_lineage(placed.groupBy("lat_cell", "lon_cell").agg(F.count("*").alias("incidents")))
    exact = F.col("incidents").cast("decimal(38,0)")
    n, total, squares = cells.agg(F.count("*"), F.sum(exact), F.sum(exact * exact)).first()
    mean = float(total) / n if n else 0.0
    deviation = math.sqrt(n * int(squares) - int(total) ** 2) / n if n else 0.0

    # Every cell adds its count to nine cells; those without incidents of their own drop out.
    step = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    spread = cells.select("*", F.explode(step).alias("i")).select("*", F.explode(step).alias("k"))
    own = F.when((F.col("i") == 0) & (F.col("k") == 0), F.col("incidents"))
    around = spread.groupBy((F.col("lat_cell") + F.col("i")).alias("lat_cell"), (F.col("lon_cell") + F.col("k")).alias("lon_cell"))
    around = around.agg(F.max(own).alias("incidents"), F.sum("incidents").alias("nearby"), F.count("*").alias("w")).where("incidents is not null")
    divisor = F.lit(deviation) * F.sqrt((n * F.col("w") - F.col("w") * F.col("w")) / F.lit(max(n - 1, 1)))
    score = F.when(divisor > 0, (F.col("nearby") - mean * F.col("w")) / divisor)
    return around.select("lat_cell", "lon_cell", "incidents", "nearby", score.alias("score"))


def compare_periods(incidents: DataFrame, keys: list[str], day: str = "Date", as_of: dt.date | None = None) -> DataFrame:
    """Counts per group over the last 28 days and the year to date, each with the period before it.

    ``as_of`` is the last day of both periods, by default the latest day there is.
    The year before ends on 28 February if ``as_of`` is 29 February. Groups without a row in any
    period have no row; null keys are groups.
    """
    last = as_of or incidents.agg(F.max(day)).first()[0]
    end = F.lit(last and last.isoformat()).cast("date")
    year_before = F.add_months(end, -12)
    periods = {
        "last_28_days": (F.date_sub(end, 27), end),
        "previous_28_days": (F.date_sub(end, 55), F.date_sub(end, 28)),
        "year_to_date": (F.trunc(end, "year"), end),
        "previous_year_to_date": (F.trunc(year_before, "year"), year_before),
    }
    within = {name: F.col(day).between(*bounds) for name, bounds in periods.items()}
    counts = [F.count_if(inside).alias(name) for name, inside in within.items()]
    earliest = F.least(periods["previous_28_days"][0], periods["previous_year_to_date"][0])
    counted = incidents.where(F.col(day).between(earliest, end)).groupBy(*keys).agg(*counts)
    change = F.when(F.col("previous_year_to_date") > 0, F.col("year_to_date") / F.col("previous_year_to_date") - 1)
    return counted.where(" + ".join(periods) + " > 0").withColumn("year_change", change)
