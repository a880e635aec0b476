"""Where jobs keep intermediate and output data, and how tables are located.

Jobs that stage data, cut lineage or need a scratch output folder use the
shared folder named by the session setting ``spark.checkpoint.dir``: on a
cluster it is a shared file system every executor can reach. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure ``checkpoint()`` uses it.

    A local session without the setting gets a fresh temporary folder; any
    other session without it is an error, since executors would not share a
    machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="starmart-")
            spark.conf.set(CHECKPOINT_SETTING, root)
        else:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a shared folder before running starmart jobs"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/starmart/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one Parquet table of a data folder, with a declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


@contextmanager
def stored_rows(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as Parquet in the shared folder, which is removed when the block ends."""
    spark, folder = df.sparkSession, work_folder(df.sparkSession, job)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cache or a
    local checkpoint, and later jobs read the saved rows instead of
    recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
