"""Jobs that write more than they return put every table where the caller says."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starmart.plans.common import delivery_lines, raw_incidents
from starmart.plans.ingest_jobs import csv_delivery_ingest
from starmart.plans.profile_jobs import raw_data_profile, validate_incidents
from starmart.sources.delivery import parse_delivery


def test_passing_and_failing_rows_are_the_input(spark, sf0001, tmp_path):
    failed = validate_incidents(spark, sf0001, str(tmp_path))
    passed = spark.read.parquet(f"{tmp_path}/validated")
    raw = raw_incidents(spark, sf0001)
    both = passed.select(raw.columns).unionByName(failed.select(raw.columns))
    assert Counter(map(tuple, both.collect())) == Counter(map(tuple, raw.collect()))
    assert failed.where(F.size("reasons") == 0).count() == 0


def test_profile_side_outputs(spark, sf0001, tmp_path):
    profile = raw_data_profile(spark, sf0001, str(tmp_path))
    counts = Counter({(r.column_name, r.value): r.n for r in profile.where("check = 'value' AND value IS NOT NULL").collect()})
    frequent = spark.read.parquet(f"{tmp_path}/frequent_values").collect()
    top = spark.read.parquet(f"{tmp_path}/top_values").collect()
    assert sorted(r[-1] for r in frequent) == sorted(n for n in counts.values() if n > 500)
    columns = {c for c, _ in counts}
    want = [n for c in columns for n in sorted((n for (k, _), n in counts.items() if k == c), reverse=True)[:10]]
    assert len(top) == len(want)


def test_ingest_keeps_rows_and_quarantine(spark, sf0001, tmp_path):
    rows = csv_delivery_ingest(spark, sf0001, str(tmp_path))
    good, bad = parse_delivery(delivery_lines(spark, sf0001))
    assert rows.count() == good.count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == bad.count()
