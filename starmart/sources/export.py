"""Writing a named table set into the Schema/ and Reports/ folder layout."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import output_folder
from starmart.sources.files import read_written_table, write_table


# Independent writes submitted at once. Spark runs the jobs side by side,
# which keeps every core busy when each job alone has only a few tasks.
CONCURRENT_WRITES = 4


def run_together(actions: list[Callable[[], None]], workers: int = CONCURRENT_WRITES) -> None:
    """Run independent Spark actions from a few threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def export_tables(
    tables: dict[str, DataFrame],
    output_dir: str,
    fmt: str = "parquet",
    single_file: bool = False,
    workers: int = CONCURRENT_WRITES,
    partitions: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Write each table to ``Schema/<name>`` (dim_ and fact_ tables) or ``Reports/<name>``.

    Every folder's earlier content is replaced. Tables are written by as many
    tasks as their size calls for; sorted ones keep their order over the part
    files. With ``single_file`` each table but the facts is written by one task
    to one file, for small tables that other tools pick up. ``partitions``
    names partition columns per table. The writes are independent jobs and
    run side by side. Returns the relative folder of each table.
    """
    folders = {name: output_folder(name) for name in tables}

    def writer(name: str) -> Callable[[], None]:
        single = single_file and not name.startswith("fact_")
        partition_by = (partitions or {}).get(name)
        return lambda: write_table(tables[name], f"{output_dir}/{folders[name]}", fmt, single, partition_by)

    run_together([writer(name) for name in tables], workers)
    return folders


def read_exported(
    spark: SparkSession, tables: dict[str, DataFrame], folders: dict[str, str], output_dir: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """The exported tables read back from their folders."""
    return {
        name: read_written_table(spark, f"{output_dir}/{folder}", fmt, tables[name].schema)
        for name, folder in folders.items()
    }


def exported_row_counts(stored: dict[str, DataFrame], folders: dict[str, str]) -> DataFrame:
    """(table_name, folder, n_rows) of tables read back from their folders."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(folders[name]).alias("folder"), "n_rows"
        )
        for name, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
