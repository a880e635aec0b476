"""The command line runs jobs and the ETL with paths as arguments."""

from __future__ import annotations

from starmart.__main__ import jobs, main
from starmart.workspace import work_folder


def test_lists_every_job(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "top10_crimes" in names and "star_schema_etl" in names and len(names) == len(jobs())


def test_runs_a_job_and_the_etl(spark, sf0001):
    out = work_folder(spark, "cli")
    main(["run", "top10_crimes", "--data-dir", sf0001, "--output", f"{out}/top10"], spark)
    assert spark.read.parquet(f"{out}/top10").count() == 10
    main(["etl", "--input", f"{sf0001}/crime_incidents.parquet", "--output", f"{out}/star"], spark)
    assert spark.read.parquet(f"{out}/star/Reports/victim_sex_age").count() > 0
