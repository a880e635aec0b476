"""Which folder holds the current rows of each table of a stored star.

Jobs that change a stored table write its new rows to a new folder and then
record all changed tables in one small commit. Readers follow the latest record,
so a job that fails midway leaves the star as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.export import run_together

RECORD = "version long, name string, value string"


def _records(spark: SparkSession, star_dir: str) -> list:
    """All records of a star: a few rows per job that changed it."""
    try:
        return spark.read.schema(RECORD).json(f"{star_dir}/_versions").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def table_folder(spark: SparkSession, star_dir: str, names: list[str]) -> dict[str, str]:
    """Path of each named table's current rows; ``Schema/<name>`` unless a later version is recorded."""
    latest = {r.name: r.value for r in sorted(_records(spark, star_dir), key=lambda r: r.version)}
    return {name: f"{star_dir}/{latest.get(name, f'Schema/{name}')}" for name in names}


def applied(spark: SparkSession, star_dir: str, mark: str) -> bool:
    """Whether a delivery with this mark was merged since the star was built."""
    records = _records(spark, star_dir)
    built = max((r.version for r in records if r.name == "built"), default=0)
    return any(r.name == "delivery" and r.value == mark and r.version > built for r in records)


def record(spark: SparkSession, star_dir: str, values: dict[str, str]) -> None:
    """Make ``values`` current, all at once."""
    version = max((r.version for r in _records(spark, star_dir)), default=0) + 1
    rows = spark.createDataFrame([(version, *item) for item in values.items()], RECORD)
    rows.coalesce(1).write.mode("append").json(f"{star_dir}/_versions")


def new_folder(name: str) -> str:
    """A fresh folder, relative to the star, for new rows of a table."""
    return f"Versions/{name}-{uuid.uuid4().hex}"


def write_versions(spark: SparkSession, star_dir: str, tables: dict[str, DataFrame], more: dict[str, str] | None = None) -> None:
    """Write new rows for ``tables`` side by side and switch to them in one step."""
    folders = {name: new_folder(name) for name in tables}
    run_together([lambda df=df, name=name: df.write.parquet(f"{star_dir}/{folders[name]}") for name, df in tables.items()])
    record(spark, star_dir, {**folders, **(more or {})})
