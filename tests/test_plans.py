"""Plan shapes: pruned scans, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import re

from starmart.plans import profile_jobs, report_jobs, star_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_stay_in_the_jvm(spark, sf001):
    text = plan(report_jobs.top10_crimes(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s in ("struct<CrimeCode:int>", "struct<CrimeCode:int,CrimeDescription:string>") for s in schemas)
    for job in (report_jobs.case_per_area_premis, report_jobs.victim_sex_age, star_jobs.rollup_count):
        text = plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_report_joins_see_code_combinations_not_fact_rows(spark, sf001):
    df = report_jobs.case_per_area_premis(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    first_join = text.find("Join")
    assert first_join > 0 and "Aggregate [AreaCode" in text[first_join:]


def test_value_profiles_scan_the_table_once(spark, sf001):
    text = plan(profile_jobs.distinct_counts(spark, sf001))
    assert text.count("FileScan parquet") == 1 or text.count("Scan parquet") == 1


def test_row_level_star_join_does_not_shuffle_the_fact(spark, sf001):
    text = plan(star_jobs.star_join(spark, sf001))
    assert text.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text
