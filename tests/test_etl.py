"""End-to-end star jobs: outputs on disk, reruns, idempotent merges and upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from starmart.model import DELIVERY_COLUMNS, REPORTS, SCHEMA_TABLES
from starmart.operators.status import current_status
from starmart.plans.common import delivery_lines, status_log
from starmart.plans.etl import apply_status_changes, incremental_star_load, read_star, refresh_reports, star_schema_etl
from starmart.sources.delivery import parse_delivery
from starmart.sources.files import RAW_CSV_OPTIONS
from starmart.workspace import table_path, work_folder


def counts(df):
    return {r.table_name: r.n_rows for r in df.collect()}


def test_etl_writes_thirteen_outputs_and_reruns_the_same(spark, sf0001):
    out = work_folder(spark, "test_etl")
    source = table_path(sf0001, "crime_incidents")
    first = counts(star_schema_etl(spark, source, out))
    assert set(first) == set(SCHEMA_TABLES) | set(REPORTS)
    assert first["fact_cases"] == spark.read.parquet(source).count()
    assert spark.sql("SELECT count(*) FROM global_temp.fact_cases").collect()[0][0] == first["fact_cases"]
    assert spark.sql("SELECT count(*) FROM dim_area").collect()[0][0] == first["dim_area"]
    assert counts(star_schema_etl(spark, source, out)) == first


def test_raw_text_gives_the_same_star(spark, sf0001):
    folder = work_folder(spark, "test_etl_text")
    source = table_path(sf0001, "crime_incidents")
    spark.read.parquet(source).write.options(**RAW_CSV_OPTIONS).csv(f"{folder}/raw")
    from_text = counts(star_schema_etl(spark, f"{folder}/raw", f"{folder}/a", input_format="csv", publish=False))
    assert from_text == counts(star_schema_etl(spark, source, f"{folder}/b", publish=False))


def test_csv_outputs_round_trip(spark, sf0001):
    out = work_folder(spark, "test_etl_csv")
    first = counts(star_schema_etl(spark, table_path(sf0001, "crime_incidents"), out, fmt="csv", publish=False))
    assert first["fact_cases"] == spark.read.option("header", True).csv(f"{out}/Schema/fact_cases").count()
    assert len(spark.read.text(f"{out}/Reports/top10_crimes").inputFiles()) == 1
    headed = work_folder(spark, "test_etl_headers")
    star_schema_etl(spark, table_path(sf0001, "crime_incidents"), headed, fmt="csv", publish=False, display_headers=True)
    header = spark.read.text(f"{headed}/Reports/case_per_area_premis").first()[0]
    assert header == "Area,Τύπος,Αριθμός_Περιστατικών"
    refreshed = refresh_reports(spark, out, fmt="csv")
    assert refreshed.where("report = 'top10_crimes'").count() == first["top10_crimes"]


def test_incremental_load_is_idempotent(spark, sf0001):
    star = work_folder(spark, "test_incremental")
    star_schema_etl(spark, table_path(sf0001, "crime_incidents"), star, publish=False)
    rows, _ = parse_delivery(delivery_lines(spark, sf0001))
    delivery = rows.select(*DELIVERY_COLUMNS)
    once = counts(incremental_star_load(spark, star, delivery))
    stored = read_star(spark, star)
    delivered = delivery.where(F.col("CaseID").isNotNull()).select("CaseID").distinct()
    fact_cases = stored["fact_cases"].join(delivered, "CaseID", "left_semi").count()
    assert fact_cases == delivery.where(F.col("CaseID").isNotNull()).count()
    assert counts(incremental_star_load(spark, star, delivery)) == once


def test_status_upsert_is_idempotent(spark, sf0001):
    star = work_folder(spark, "test_upsert")
    star_schema_etl(spark, table_path(sf0001, "crime_incidents"), star, publish=False)
    log = status_log(spark, sf0001)
    first = spark_rows(apply_status_changes(spark, star, log))
    assert spark_rows(apply_status_changes(spark, star, log)) == first
    winners = current_status(log).select("CaseStatusCode", "CaseStatusDescription").distinct()
    dim = read_star(spark, star)["dim_status"]
    assert winners.join(dim, ["CaseStatusCode", "CaseStatusDescription"], "left_anti").where(
        F.col("CaseStatusDescription").isNotNull()
    ).count() == 0


def test_a_failed_merge_leaves_the_star_and_can_be_repeated(spark, sf0001, monkeypatch):
    star = work_folder(spark, "test_failure")
    star_schema_etl(spark, table_path(sf0001, "crime_incidents"), star, publish=False)
    before = {name: spark_rows(df) for name, df in read_star(spark, star).items()}
    delivery = parse_delivery(delivery_lines(spark, sf0001))[0].select(*DELIVERY_COLUMNS)
    # The delivery fails in one of its rows while the new tables are being written.
    broken = delivery.withColumn("Area", F.when(F.rand(1) < 0.01, F.raise_error(F.lit("made up"))).otherwise(F.col("Area")))
    monkeypatch.setattr("starmart.plans.etl._delivery_mark", lambda d: "broken")
    with pytest.raises(Exception, match="made up"):
        incremental_star_load(spark, star, broken)
    monkeypatch.undo()
    assert {name: spark_rows(df) for name, df in read_star(spark, star).items()} == before
    fresh = work_folder(spark, "test_failure")
    star_schema_etl(spark, table_path(sf0001, "crime_incidents"), fresh, publish=False)
    assert counts(incremental_star_load(spark, star, delivery)) == counts(incremental_star_load(spark, fresh, delivery))


def test_rows_without_a_case_are_added_once(spark, sf0001):
    star = work_folder(spark, "test_no_case")
    before = counts(star_schema_etl(spark, table_path(sf0001, "crime_incidents"), star, publish=False))["fact_cases"]
    delivery = parse_delivery(delivery_lines(spark, sf0001))[0].select(*DELIVERY_COLUMNS).limit(1)
    delivery = delivery.withColumn("CaseID", F.lit(None).cast("long"))
    for _ in range(2):
        assert counts(incremental_star_load(spark, star, delivery))["fact_cases"] == before + 1


def test_csv_sink_replaces_content_and_keeps_order(spark):
    from starmart.sources.files import read_csv_table, write_csv

    folder = f"{work_folder(spark, 'csv_sink')}/t"
    first = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "k int, v string")
    write_csv(first, folder, single_file=True)
    # Made-up rows with a comma, a quote, edge spaces and an empty text.
    second = spark.createDataFrame([(3, 'a, "b"'), (1, "  padded  "), (2, "")], "k int, v string").orderBy("k")
    write_csv(second, folder, single_file=True)
    back = read_csv_table(spark, folder, second.schema)
    assert [tuple(r) for r in back.collect()] == [(1, "padded"), (2, None), (3, 'a, "b"')]
    assert len([f for f in back.inputFiles() if "part-" in f]) == 1
