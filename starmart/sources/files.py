"""File readers and writers: delimited text and Parquet.

Writers replace a folder's earlier content (Spark's overwrite mode). A
single ordered part file is available for small outputs such as reports and
dimensions; large tables are written by all tasks in parallel.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import with_incident_day
from starmart.model import RAW_INCIDENT_SCHEMA
from starmart.operators.joins import sized_broadcast

# CSV dialect of written tables: comma separated, header line, values with a
# comma or quote quoted, inner quotes doubled, empty text written as an
# empty field, so it reads back as null.
CSV_WRITE_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "emptyValue": ""}

# CSV dialect of raw incident files: semicolon separated, header line,
# double quotes with inner quotes doubled, empty field means null. Leading
# and trailing spaces are part of the value.
RAW_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


BYTE_ORDER_MARK = "\ufeff"

# Files whose header lines are read at a time.
HEADER_READERS = 16


def _clean_header(df: DataFrame) -> DataFrame:
    # A file starting with a byte-order mark glues it to the first header name.
    return df.toDF(*[c.lstrip(BYTE_ORDER_MARK) for c in df.columns])


def _ordered_single(df: DataFrame, single_file: bool) -> DataFrame:
    # coalesce(1) after a sort keeps the sorted order in one part file.
    return df.coalesce(1) if single_file else df


def _writer(df: DataFrame, single_file: bool, partition_by: list[str] | None, replace_partitions: bool):
    writer = _ordered_single(df, single_file).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        # Only the partitions present in ``df`` are replaced; the others stay.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    return writer


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: list[str] | None = None,
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` as comma-separated text with a header, replacing the folder."""
    _writer(df, single_file, partition_by, replace_partitions).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with declared types."""
    return spark.read.schema(schema).options(**CSV_WRITE_OPTIONS).csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: list[str] | None = None,
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet, replacing the folder; lossless for every type.

    With ``partition_by`` the rows go to one sub-folder per value; with
    ``replace_partitions`` only the sub-folders present in ``df`` are
    replaced.
    """
    _writer(df, single_file, partition_by, replace_partitions).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    single_file: bool = False,
    partition_by: list[str] | None = None,
    replace_partitions: bool = False,
) -> None:
    """Write a table as ``parquet`` or ``csv``, replacing the folder (or its partitions)."""
    if fmt == "parquet":
        write_parquet(df, path, single_file, partition_by, replace_partitions)
    elif fmt == "csv":
        write_csv(df, path, single_file, partition_by, replace_partitions)
    else:
        raise ValueError(f"Unknown table format: {fmt}")


def read_written_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Read a folder written by :func:`write_table`."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if schema is None:
        raise ValueError("Reading a CSV table back needs its schema")
    return read_csv_table(spark, path, schema)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_INCIDENT_SCHEMA,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read semicolon-separated raw files, binding columns by header name.

    Spark binds CSV columns by position, and delivered files may order their
    columns differently. So values are read as text by position, looked up by
    the names in their own file's header, and cast to the declared type.
    Numbers that do not read as their type become null, as do columns that a
    file's header lacks.
    """
    dialect = {**RAW_CSV_OPTIONS, **(options or {})}
    files = spark.read.text(path).inputFiles()
    headers = _file_headers(spark, files, dialect)
    widest = max(map(len, headers), default=0)
    if not widest:
        return spark.createDataFrame([], schema)
    by_place = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(widest)])
    text = spark.read.schema(by_place).options(**dialect).csv(path)
    if len(headers) == 1:
        # Usually all files have the same header, and a column is simply read from its place.
        (names,) = headers
        values = [F.col(f"_{names.index(f.name)}") if f.name in names else F.lit(None).cast("string") for f in schema.fields]
        return text.select(*[_typed(value, field) for value, field in zip(values, schema.fields)])
    rows = [(file, list(names)) for names, held in headers.items() for file in held]
    # Spark names a file with one slash or three behind the scheme, depending on where it is asked.
    same_path = lambda path: F.regexp_replace(path, "^([^:/]+:)/+", "$1/").alias("file")
    places = sized_broadcast(spark.createDataFrame(rows, "file string, names array<string>").select(same_path("file"), "names"))
    named = text.select(F.array(*by_place.names).alias("values"), same_path("_metadata.file_path")).join(places, "file")
    place = lambda name: F.nullif(F.array_position("names", F.lit(name)).cast("int"), F.lit(0))
    return named.select(*[_typed(F.get("values", place(f.name) - 1), f) for f in schema.fields])


def _typed(value: Column, field: T.StructField) -> Column:
    """Text as a column of the declared type; what does not read as one is null."""
    return (value if isinstance(field.dataType, T.StringType) else value.try_cast(field.dataType)).alias(field.name)


def _file_headers(spark: SparkSession, files: list[str], dialect: dict[str, str]) -> dict[tuple[str, ...], list[str]]:
    """The files under each header: the column names in their first line that isn't blank.

    Only that line of a file is read, and quotes and a byte-order mark are taken off.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(file: str) -> tuple[str, ...]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = path.getFileSystem(conf).open(path)
        try:
            codec = codecs.getCodec(path)
            source = codec.createInputStream(stream) if codec else stream
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(source, "UTF-8"))
            line = reader.readLine()
            while line is not None and not line.strip(BYTE_ORDER_MARK + " \t"):
                line = reader.readLine()
        finally:
            stream.close()
        names = csv.reader([(line or "").lstrip(BYTE_ORDER_MARK)], delimiter=dialect["sep"], quotechar=dialect["quote"])
        return tuple(next(names, []))

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, names in zip(files, pool.map(header, files)):
            found.setdefault(names, []).append(file)
    return found


def read_incident_csv(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Raw incident files as the typed raw table plus Date and DateKey."""
    return with_incident_day(read_raw_csv(spark, path, RAW_INCIDENT_SCHEMA, options))


def infer_csv_types(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, options: dict[str, str] | None = None
) -> DataFrame:
    """Column types Spark infers from the values of semicolon-separated files.

    This is a full pass over the files (or the sampled fraction) and is the
    step a declared schema saves. Returns (position, column_name, dtype).
    """
    inferred = _clean_header(
        spark.read.options(**{**RAW_CSV_OPTIONS, **(options or {})})
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(inferred.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, dtype string")
