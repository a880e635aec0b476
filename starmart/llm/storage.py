"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import BROADCAST_BYTE_LIMIT
from starmart.workspace import read_table, work_folder


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table of a data folder."""
    return read_table(spark, data_dir, "documents")


@contextmanager
def _without_shuffle_leftovers(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop a query's shuffle files as soon as its rows are stored."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    with _without_shuffle_leftovers(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the stored rows.

    Later steps read compressed columns instead of recomputing the plan, and a
    lost executor costs a reread, not a rerun.
    """
    return _stored(df, work_folder(df.sparkSession, job))


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores intermediate tables like :func:`saved`, and removes them when the block ends.

    What the block returns must be stored by :func:`saved` within it.
    """
    folder, numbers = work_folder(spark, job), count()
    try:
        yield lambda df: _stored(df, f"{folder}/{next(numbers)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a saved table for broadcast if its measured size is under ``limit`` bytes.

    Above the limit the join stays a shuffled one, with the same result.
    """
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
