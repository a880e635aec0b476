"""Streaming jobs: restart from saved progress, late and repeated rows, same result as batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import spark_rows
from starmart.operators.status import current_status
from starmart.plans.common import raw_incidents, status_log
from starmart.sources.delivery import parse_delivery
from starmart.streaming import deliveries, incidents, status
from starmart.streaming.sinks import latest_rows, upsert_writer
from starmart.workspace import work_folder


def test_monthly_counts_resume_and_take_late_rows(spark, sf0001):
    raw = raw_incidents(spark, sf0001)
    folder = work_folder(spark, "test_monthly_counts")
    # Arrival 1 holds the newer half; arrival 2 brings old, late-reported rows.
    newer = F.coalesce(F.col("DateOccured") >= "2022", F.lit(False))
    for part in (raw.where(newer), raw.where(~newer)):
        part.repartition(3).write.mode("append").parquet(f"{folder}/landing")
        result = incidents.run_monthly_counts(spark, f"{folder}/landing", f"{folder}/sink", f"{folder}/ck", 2)
    expected = incidents.monthly_counts(raw)
    assert spark_rows(result) == spark_rows(expected)


def test_daily_area_counts(spark, sf0001):
    raw = raw_incidents(spark, sf0001)
    folder = work_folder(spark, "test_daily_area")
    raw.repartition(4).write.parquet(f"{folder}/landing")
    result = incidents.run_daily_area_counts(spark, f"{folder}/landing", f"{folder}/sink", f"{folder}/ck", 1)
    day = F.try_to_date(F.trim("DateReported"), "MM/dd/yyyy hh:mm:ss a")
    expected = raw.groupBy(day.alias("report_day"), "AreaCode").agg(F.count(F.lit(1)).alias("incidents"))
    assert spark_rows(result) == spark_rows(expected)


def test_status_latest_ignores_redeliveries(spark, sf0001):
    log = status_log(spark, sf0001)
    folder = work_folder(spark, "test_status_latest")
    for part in (log.where(F.year("logged_at") <= 2021), log):
        part.repartition(3).write.mode("append").parquet(f"{folder}/landing")
        result = status.run_current_status(spark, f"{folder}/landing", f"{folder}/sink", f"{folder}/ck", 2)
    assert spark_rows(result) == spark_rows(current_status(log))


def test_snapshots_bound_reads_and_replays_change_nothing(spark):
    folder = work_folder(spark, "test_upsert")
    write = upsert_writer(folder, ["k"], snapshot_every=3)
    # Made-up batches: key 0 changes in every batch, the others once.
    batches = [spark.createDataFrame([(0, n), (n, n)], "k int, v int") for n in range(8)]
    for n, batch in enumerate(batches[1:]):
        write(batch, n)
        if n in (2, 5, 6):
            write(batch, n)
    table = latest_rows(spark, folder, ["k"], batches[0].schema)
    assert spark_rows(table) == spark_rows(spark.createDataFrame([(0, 7), *((n, n) for n in range(1, 8))], "k int, v int"))
    read = table.inputFiles()
    assert any("upto=5" in f for f in read) and {f.split("batch_id=")[1][0] for f in read if "batch_id=" in f} == {"6"}


def test_dedup_appends_each_change_once(spark, sf0001):
    log = status_log(spark, sf0001)
    folder = work_folder(spark, "test_status_dedup")
    for part in (log, log):
        part.repartition(2).write.mode("append").parquet(f"{folder}/landing")
        result = status.run_dedup(spark, f"{folder}/landing", f"{folder}/sink", f"{folder}/ck", 1)
    assert result.count() == result.select("change_id").distinct().count() == log.select("change_id").distinct().count()


def test_delivery_stream_equals_batch(spark):
    # Made-up delivery files for the test.
    header = "CaseID;DateOccured;AreaCode;Area;CrimeCode;CrimeDescription;VictimAge;VictimSex;VictimDescentCode;VictimDescent;PremisCode;PremisDescription;WeaponCode;Weapon;CaseStatusCode;CaseStatusDescription;latitude;longitude"
    body = "7;2022-01-02;3;East;100;THEFT;40;M;H;Hispanic;101;STREET;;;AA;Adult Arrest;34.1;-118.3"
    files = {"d1.csv": [header, body, "", "8;NA"], "d2.csv": ["\ufeff" + header + "\r", body.replace("7;", "9;", 1) + "\r"]}
    folder = work_folder(spark, "test_delivery_stream")
    landing = f"{folder}/landing"
    lines = []
    for name, content in files.items():
        spark.createDataFrame([("\n".join(content),)], "value string").coalesce(1).write.text(f"{folder}/raw_{name}")
        lines += [(name, i + 1, line) for i, line in enumerate(content)]
        jvm = spark._jvm
        src_dir = jvm.org.apache.hadoop.fs.Path(f"{folder}/raw_{name}")
        fs = src_dir.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
        part = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")][0]
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{landing}/{name}"))
        rows, quarantine = deliveries.run_delivery_ingest(spark, landing, f"{folder}/out", f"{folder}/ck", 1)
    batch_rows, batch_quarantine = parse_delivery(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert spark_rows(rows) == spark_rows(batch_rows)
    assert spark_rows(quarantine) == spark_rows(batch_quarantine)
    assert rows.count() == 2


def test_continuous_start_and_stop(spark, sf0001):
    from starmart.streaming.sinks import start_continuous

    raw = raw_incidents(spark, sf0001)
    folder = work_folder(spark, "test_continuous")
    raw.repartition(2).write.parquet(f"{folder}/landing")
    query = start_continuous(incidents.monthly_counts_writer(spark, f"{folder}/landing", f"{folder}/sink"), f"{folder}/ck", "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark_rows(incidents.monthly_counts_table(spark, f"{folder}/sink")) == spark_rows(incidents.monthly_counts(raw))


def test_status_durations_paths_agree(spark, sf0001):
    from starmart.operators.status import status_durations

    log = status_log(spark, sf0001)
    assert spark_rows(status_durations(log, max_window_rows=1)) == spark_rows(status_durations(log))
