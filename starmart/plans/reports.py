"""Count reports over the incident star.

Each report takes the fact table and the dimensions it needs. Reports that
group by dimension labels reduce the fact to one row per code combination
first (``count_through_lookups``), so the joins and the label grouping run
on tables the size of the code domains however large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import fill_null_strings, label_nulls
from starmart.model import DISPLAY_HEADERS, ROLLUP_AGE_LABEL, ROLLUP_FILL
from starmart.operators.aggregates import count_through_lookups, share_within
from starmart.operators.ordering import top_k, top_k_per_group


def case_per_area_premis(fact: DataFrame, dim_area: DataFrame, dim_premis: DataFrame) -> DataFrame:
    """Incidents per area name and premise label; area ascending, count descending."""
    counts = count_through_lookups(
        fact, [(dim_area, "AreaCode"), (dim_premis, "PremisCode")], ["Area", "PremisDescription"]
    )
    return counts.select(
        F.col("Area").alias("area"), F.col("PremisDescription").alias("premise"), "incidents"
    ).orderBy(F.col("area").asc_nulls_first(), F.col("incidents").desc(), F.col("premise").asc_nulls_first())


def crime_counts(fact: DataFrame, dim_crime: DataFrame) -> DataFrame:
    """Incidents per crime label (null a label)."""
    counts = count_through_lookups(fact, [(dim_crime, "CrimeCode")], ["CrimeDescription"])
    return counts.select(F.col("CrimeDescription").alias("crime_type"), "incidents")


def top10_crimes(fact: DataFrame, dim_crime: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent crime labels, ties by label ascending with null last."""
    return top_k(crime_counts(fact, dim_crime), "incidents", k, [F.col("crime_type").asc_nulls_last()])


def cases_per_year(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Incidents per year and month of occurrence; empty months are absent."""
    counts = count_through_lookups(fact, [(dim_date, "DateKey")], ["Year", "Month"])
    return counts.select(
        F.col("Year").alias("year"), F.col("Month").alias("month"), "incidents"
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def crime_cases_status(fact: DataFrame, dim_crime: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Incidents per crime label and status label, both ascending."""
    counts = count_through_lookups(
        fact,
        [(dim_crime, "CrimeCode"), (dim_status, "CaseStatusCode")],
        ["CrimeDescription", "CaseStatusDescription"],
    )
    return counts.select(
        F.col("CrimeDescription").alias("crime_type"),
        F.col("CaseStatusDescription").alias("status"),
        "incidents",
    ).orderBy(F.col("crime_type").asc_nulls_first(), F.col("status").asc_nulls_first())


def victim_sex_age(
    fact: DataFrame,
    dim_descent: DataFrame,
    fill: str = ROLLUP_FILL,
    age_label: str = ROLLUP_AGE_LABEL,
) -> DataFrame:
    """Rollup of incidents over descent label, sex and age, with total labels.

    Text nulls, real or subtotal, are filled with ``fill`` first; the age is
    numeric, escapes that fill and reads ``age_label`` when null. Rows that
    end up with equal labels are kept apart, and ages sort as text.
    """
    rolled = count_through_lookups(
        fact,
        [(dim_descent, "VictimDescentCode")],
        ["VictimDescent", "VictimSex", "VictimAge"],
        keep=["VictimSex", "VictimAge"],
        rollup=True,
    ).drop("grouping_id")
    filled = fill_null_strings(rolled, fill)
    return filled.select(
        F.col("VictimDescent").alias("descent"),
        F.col("VictimSex").alias("sex"),
        label_nulls("VictimAge", age_label).alias("age"),
        "incidents",
    ).orderBy("descent", "sex", "age")


def build_reports(fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five standard reports of a star, by name."""
    return {
        "case_per_area_premis": case_per_area_premis(fact, dims["dim_area"], dims["dim_premis"]),
        "top10_crimes": top10_crimes(fact, dims["dim_crime"]),
        "cases_per_year": cases_per_year(fact, dims["dim_date"]),
        "crime_cases_status": crime_cases_status(fact, dims["dim_crime"], dims["dim_status"]),
        "victim_sex_age": victim_sex_age(fact, dims["dim_descent"]),
    }


# Report keys as text in one shape: (report, k1, k2, k3, incidents).
REPORT_KEYS = {
    "case_per_area_premis": ("area", "premise", None),
    "top10_crimes": ("crime_type", None, None),
    "cases_per_year": ("year", "month", None),
    "crime_cases_status": ("crime_type", "status", None),
    "victim_sex_age": ("descent", "sex", "age"),
}


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table (report, k1, k2, k3, incidents), keys as text."""
    parts = []
    for name, keys in REPORT_KEYS.items():
        cols = [
            (F.col(k).cast("string") if k else F.lit(None).cast("string")).alias(f"k{i + 1}")
            for i, k in enumerate(keys)
        ]
        parts.append(reports[name].select(F.lit(name).alias("report"), *cols, "incidents"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_display_headers(report: DataFrame) -> DataFrame:
    """Rename report columns to their Greek display headers."""
    return report.withColumnsRenamed({c: DISPLAY_HEADERS[c] for c in report.columns if c in DISPLAY_HEADERS})


def area_month_counts(raw_with_day: DataFrame) -> DataFrame:
    """Incidents per area code and occurrence month (null day gives null year and month)."""
    return raw_with_day.groupBy(
        "AreaCode", F.year("Date").alias("year"), F.month("Date").alias("month")
    ).agg(F.count(F.lit(1)).alias("incidents"))


def occurrence_hour(time_of_day: str = "TimeOccured"):
    """Hour 0 to 23 of a time written as hhmm; null when it is not a valid time."""
    t = F.col(time_of_day)
    valid = t.between(0, 2359) & (t % 100 < 60)
    return F.when(valid, (t / 100).cast("int"))


def area_hour_counts(raw: DataFrame) -> DataFrame:
    """Incidents per area code and hour of occurrence, the series behind time-of-day charts."""
    return raw.groupBy("AreaCode", occurrence_hour().alias("hour")).agg(F.count(F.lit(1)).alias("incidents"))


def weekday_counts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Incidents per weekday name of occurrence; null for facts without a day."""
    return count_through_lookups(fact, [(dim_date, "DateKey")], ["DayOfWeek"])


def year_quarter_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Incidents per year and quarter, with yearly subtotals and a grand total."""
    rolled = count_through_lookups(fact, [(dim_date, "DateKey")], ["Year", "Quarter"], rollup=True)
    return rolled.select(
        F.col("Year").alias("year"), F.col("Quarter").alias("quarter"), "grouping_id", "incidents"
    )


def area_crime_top3(fact: DataFrame, dim_area: DataFrame, dim_crime: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent crime labels of each area label, ranked 1 to k."""
    counts = count_through_lookups(
        fact, [(dim_area, "AreaCode"), (dim_crime, "CrimeCode")], ["Area", "CrimeDescription"]
    ).select(F.col("Area").alias("area"), F.col("CrimeDescription").alias("crime_type"), "incidents")
    ranked = top_k_per_group(counts, ["area"], "incidents", k, [F.col("crime_type").asc_nulls_last()])
    return ranked.select("area", "rank", "crime_type", "incidents")


def weapon_crime_counts(fact: DataFrame, dim_weapon: DataFrame, dim_crime: DataFrame) -> DataFrame:
    """Incidents per weapon label and crime label; null weapon means none recorded."""
    counts = count_through_lookups(
        fact, [(dim_weapon, "WeaponCode"), (dim_crime, "CrimeCode")], ["Weapon", "CrimeDescription"]
    )
    return counts.select(
        F.col("Weapon").alias("weapon"), F.col("CrimeDescription").alias("crime_type"), "incidents"
    )


def daily_incident_counts(fact: DataFrame) -> DataFrame:
    """Incidents per occurrence day key, null included."""
    return fact.groupBy("DateKey").agg(F.count(F.lit(1)).alias("incidents"))


def crime_status_share(crime_status: DataFrame) -> DataFrame:
    """Share of each status label within its crime label's incidents."""
    return share_within(crime_status, "incidents", ["crime_type"]).select(
        "crime_type", "status", "incidents", "share"
    )


def report_totals_check(fact: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Reconcile report totals with the fact row count.

    A report whose total exceeds the fact count joined a code that carries
    several labels and so counted some facts more than once.
    """
    parts = [fact.agg(F.count(F.lit(1)).alias("total")).select(F.lit(None).cast("string").alias("report"), "total")]
    parts += [
        df.agg(F.sum("incidents").alias("total")).select(F.lit(name).alias("report"), "total")
        for name, df in reports.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # One row per report plus the fact count: a handful of rows in one window.
    fact_rows = F.max(F.when(F.col("report").isNull(), F.col("total"))).over(Window.partitionBy())
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return (
        rows.withColumn("fact_rows", fact_rows)
        .where(F.col("report").isNotNull())
        .select("report", total.alias("total"), "fact_rows", (total == F.col("fact_rows")).alias("balanced"))
    )
