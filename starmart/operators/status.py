"""Operators over a case status change log.

Each change has an id, a case number, the new status and when it happened
(``changed_at``) and reached the log (``logged_at``). A change may be
delivered more than once, always as an identical row, and changes arrive
out of ``changed_at`` order.

A case's current status is the change with the latest ``changed_at``, ties
broken by the larger ``change_id``. It is computed as the maximum of a
struct ordered by those two fields. That maximum is combined per task
before the shuffle (so a hot case never sits in one task as many rows), and
it is idempotent, so a repeated delivery can never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import utc_day
from starmart.operators.sequence import sequence_within_groups

SECONDS_PER_DAY = 86_400


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per change_id (repeated deliveries are identical rows)."""
    return log.dropDuplicates(["change_id"])


def _latest(*fields: str) -> Column:
    return F.max(F.struct("changed_at", "change_id", *fields)).alias("_latest")


def current_status(log: DataFrame) -> DataFrame:
    """Each case's current status: CaseID, change_id, code, label and changed_at."""
    latest = log.groupBy("CaseID").agg(_latest("CaseStatusCode", "CaseStatusDescription"))
    return latest.select(
        "CaseID",
        "_latest.change_id",
        "_latest.CaseStatusCode",
        "_latest.CaseStatusDescription",
        "_latest.changed_at",
    )


def status_history(log: DataFrame) -> DataFrame:
    """Each case's distinct changes in order, numbered from 1, with the status left.

    Ordered by changed_at, ties by change_id. ``previous_code`` is the status
    of the change one step earlier, null for the first. Numbering runs on a
    global sort, so a case with very many changes is split over tasks.
    """
    changes = distinct_changes(log).select("CaseID", "change_id", "CaseStatusCode", "changed_at")
    numbered = sequence_within_groups(
        changes, "CaseID", ["changed_at", "change_id"], "CaseStatusCode", "seq", "previous_code"
    )
    return numbered.select("CaseID", "seq", "change_id", "CaseStatusCode", "changed_at", "previous_code")


def status_durations(log: DataFrame, max_window_rows: int | None = None) -> DataFrame:
    """Time each case spent in each status, over its closed periods.

    A period runs from a change to the case's next distinct change (ordered
    by changed_at, then change_id); the current status has no end yet and is
    left out. Columns: CaseID, CaseStatusCode, periods and seconds (whole
    seconds summed over those periods).
    """
    changes = distinct_changes(log).select("CaseID", "change_id", "CaseStatusCode", "changed_at")
    limit = {} if max_window_rows is None else {"max_window_rows": max_window_rows}
    numbered = sequence_within_groups(
        changes,
        "CaseID",
        ["changed_at", "change_id"],
        ["CaseStatusCode", "changed_at"],
        "seq",
        ["_left_code", "_left_at"],
        **limit,
    )
    closed = numbered.where(F.col("seq") > 1).select(
        "CaseID",
        F.col("_left_code").alias("CaseStatusCode"),
        (F.unix_seconds("changed_at") - F.unix_seconds("_left_at")).alias("_seconds"),
    )
    return closed.groupBy("CaseID", "CaseStatusCode").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("_seconds").alias("seconds")
    )


def changes_per_day(log: DataFrame) -> DataFrame:
    """Distinct changes per UTC day of changed_at and new status code."""
    return (
        distinct_changes(log)
        .groupBy(utc_day("changed_at").alias("day"), "CaseStatusCode")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def late_changes(log: DataFrame, max_delay_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Distinct changes logged more than ``max_delay_seconds`` after they happened."""
    delay = F.unix_seconds("logged_at") - F.unix_seconds("changed_at")
    return (
        distinct_changes(log)
        .select("change_id", "CaseID", "changed_at", "logged_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > max_delay_seconds)
    )


def orphan_changes(log: DataFrame, incidents: DataFrame) -> DataFrame:
    """Cases of the log that no incident row carries, with their distinct change count.

    The log is reduced to one row per case before the anti-join, and the
    incident side to its distinct case numbers, so neither side moves more
    than one row per case.
    """
    per_case = log.groupBy("CaseID").agg(F.count_distinct("change_id").alias("n_changes"))
    known = incidents.select("CaseID").where(F.col("CaseID").isNotNull()).distinct()
    return per_case.join(known, on="CaseID", how="left_anti")


def month_end_caseload(log: DataFrame) -> DataFrame:
    """(month_end, CaseStatusCode, cases): cases standing in each status when each month ends.

    Months are those of UTC, from the earliest change to the latest, months without
    changes included. Repeated deliveries of a change count once.

    A case's last change in a month moves it from its earlier status to a new one: one
    more there, one less here. Running sums of these moves give the standing numbers.
    """
    month = F.trunc(utc_day("changed_at"), "month").alias("month")
    latest = F.max_by("CaseStatusCode", F.struct("changed_at", "change_id")).alias("code")
    monthly = log.where("changed_at is not null").groupBy("CaseID", month).agg(latest)
    before = Window.partitionBy("CaseID").orderBy("month")
    moves = monthly.select("month", "code", F.lag("code").over(before).alias("left"), F.lag("month").over(before).isNotNull().alias("stood"))
    into = moves.select("month", "code", F.lit(1).alias("change"))
    out_of = moves.where("stood").select("month", F.col("left").alias("code"), F.lit(-1).alias("change"))
    changes = into.unionByName(out_of).groupBy("month", "code").agg(F.sum("change").alias("change"))

    # From here on there is one row per month and status. A number stands until the status's next change.
    by_status = Window.partitionBy("code").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("month").over(by_status), -1), last_month)
    standing = changes.select("code", "month", until.alias("until"), F.sum("change").over(by_status).alias("cases")).where("cases > 0")
    months = standing.select(F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"), "code", "cases")
    return months.select(F.last_day("month").alias("month_end"), F.col("code").alias("CaseStatusCode"), "cases")
