"""Command line: run the star ETL, or any job of ``starmart.plans``, on a data folder.

    python -m starmart etl --input PATH --output DIR [--input-format csv] [--format csv]
    python -m starmart refresh --star DIR
    python -m starmart run JOB --data-dir DIR --output DIR [--format csv]
    python -m starmart list

The Spark session comes from the environment (``spark-submit`` settings or a
local session) and is stopped at the end.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import ingest_jobs, pattern_jobs, profile_jobs, report_jobs, star_jobs, status_jobs
from starmart.plans.etl import refresh_reports, star_schema_etl
from starmart.sources.files import write_table

JOB_MODULES = [star_jobs, report_jobs, profile_jobs, status_jobs, ingest_jobs, pattern_jobs]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                if value.__code__.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = value
    return found


def main(argv: list[str] | None = None, session: SparkSession | None = None) -> None:
    """Run one command, in ``session`` if the caller has one."""
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    etl = commands.add_parser("etl", help="raw incidents to a stored, published star and reports")
    etl.add_argument("--input", required=True, help="raw incident table (Parquet) or delimited files")
    etl.add_argument("--output", required=True, help="folder for Schema/ and Reports/")
    etl.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    etl.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    etl.add_argument("--display-headers", action="store_true", help="write reports under their Greek display headers")

    refresh = commands.add_parser("refresh", help="rebuild the reports of a stored star")
    refresh.add_argument("--star", required=True)
    refresh.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True, help="folder of the crime_incidents, case_status_log and incident_csv_lines tables")
    run.add_argument("--output", required=True)
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    commands.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return
    spark = session or SparkSession.builder.appName("starmart").getOrCreate()
    try:
        if args.command == "etl":
            counts = star_schema_etl(
                spark,
                args.input,
                args.output,
                args.input_format,
                args.format,
                display_headers=args.display_headers,
            )
            counts.show(truncate=False)
        elif args.command == "refresh":
            refresh_reports(spark, args.star, fmt=args.format).groupBy("report").count().show(truncate=False)
        else:
            write_table(jobs()[args.job](spark, args.data_dir), args.output, args.format)
    finally:
        if session is None:
            spark.stop()


if __name__ == "__main__":
    main()
