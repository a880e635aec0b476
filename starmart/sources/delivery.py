"""Incident delivery files: from raw semicolon-separated lines to typed rows.

A delivery is a set of files, given as one row per physical line
(file_name, line_no, line). Line 1 of each file is a header naming its
columns, perhaps led by a byte-order mark. Fields are split on ';' outside
double quotes; a doubled quote inside quotes is one quote; a trailing
carriage return is dropped; an empty field is null. Data lines are bound to
their file's header by column name, so files may order columns differently.

A non-empty numeric field must be a plain decimal (optional minus, digits,
a fraction only for fractional columns) that fits its type; ``0412`` reads
412, while ``NA`` or ``38,7`` make the line unreadable. Unreadable lines and
lines with another field count than the header go to a quarantine with a
reason; empty lines are skipped.

Everything is expressed with built-in functions (a regular-expression split,
element access by the header's positions, plain string functions), so
parsing runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.model import DELIVERY_SCHEMA
from starmart.operators.joins import sized_broadcast
from starmart.workspace import cut_lineage

# A ';' followed by an even number of double quotes up to the end of the
# line lies outside quotes. Possessive quantifiers keep the look-ahead linear.
FIELD_SEPARATOR = ';(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
BYTE_ORDER_MARK = "\ufeff"

# Plain decimals accepted for whole and fractional numeric fields.
WHOLE_NUMBER = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

_LINE_FIELDS = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
# Typed rows of a delivery and its quarantine.
DELIVERY_ROWS_SCHEMA = T.StructType(_LINE_FIELDS + DELIVERY_SCHEMA.fields)
QUARANTINE_SCHEMA = T.StructType(
    _LINE_FIELDS + [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)

# Header lines are small; a delivery of more files than this keeps the
# header join a shuffle join.
HEADER_BROADCAST_ROWS = 50_000


def line_text(line: Column, line_no: Column) -> Column:
    """A line without its trailing carriage return, and without a BOM on line 1."""
    text = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)


def unquote(field: Column) -> Column:
    """A raw field without its quotes, inner quotes undoubled, empty as null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def split_fields(text: Column) -> Column:
    """Raw fields of a delimited line, still quoted as written."""
    # Without a quote every ';' separates, and need not look ahead to the end of the line.
    return F.when(text.contains('"'), F.split(text, FIELD_SEPARATOR, -1)).otherwise(F.split(text, ";", -1))


def _number_pattern(data_type: T.DataType) -> str | None:
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return WHOLE_NUMBER
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return DECIMAL_NUMBER
    return None


def _spread(lines: DataFrame) -> DataFrame:
    # Parsing is CPU work per line: a small input read as a few partitions
    # is spread over every core; a large one already is.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(parallelism) if lines.rdd.getNumPartitions() < parallelism else lines


def header_positions(prepared: DataFrame, schema: T.StructType) -> DataFrame:
    """Per file: its header's field count and the 1-based position of each column (0 if absent)."""
    headers = prepared.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("_text")), unquote).alias("_header")
    )
    return headers.select(
        "file_name",
        F.size("_header").alias("_n_header"),
        *[F.array_position("_header", f.name).cast("int").alias(f"_pos_{f.name}") for f in schema.fields],
    )


def classify_lines(lines: DataFrame, schema: T.StructType = DELIVERY_SCHEMA) -> DataFrame:
    """Every line with its kind and, for data lines, its typed fields.

    Columns: file_name, line_no, line, kind ('header', 'empty', 'data' or
    'bad'), reason (for bad lines) and one column per field of ``schema``.
    Each file's header is read once into column positions, joined to its
    lines (broadcast when the delivery has few files).
    """
    prepared = _spread(lines).select(
        "file_name", "line_no", "line", line_text(F.col("line"), F.col("line_no")).alias("_text")
    )
    positions = header_positions(prepared, schema)
    body = prepared.where(F.col("line_no") != 1).withColumn("_parts", split_fields(F.col("_text")))
    joined = body.join(sized_broadcast(positions, HEADER_BROADCAST_ROWS), on="file_name", how="left")

    # Three narrow projections (field by position, unquoted text, typed value)
    # instead of one wide one keep each generated method small.
    keep = ["file_name", "line_no", "line", "_text", "_n_header", F.size("_parts").alias("_n_fields")]
    names = [f.name for f in schema.fields]
    fields = joined.select(
        *keep,
        *[
            F.when(F.col(f"_pos_{n}") > 0, F.try_element_at(F.col("_parts"), F.col(f"_pos_{n}"))).alias(f"_f_{n}")
            for n in names
        ],
    )
    texts = fields.select(
        "file_name", "line_no", "line", "_text", "_n_header", "_n_fields",
        *[unquote(F.col(f"_f_{n}")).alias(f"_raw_{n}") for n in names],
    )
    values, problems = [], []
    for field in schema.fields:
        raw = F.col(f"_raw_{field.name}")
        pattern = _number_pattern(field.dataType)
        if pattern is None:
            values.append(raw.alias(field.name))
            continue
        typed = raw.try_cast(field.dataType)
        unreadable = raw.isNotNull() & (~raw.rlike(pattern) | typed.isNull())
        problems.append(F.when(unreadable, F.lit(f"unreadable {field.name}")))
        values.append(typed.alias(field.name))
    joined = texts

    n_fields, n_header = F.col("_n_fields"), F.col("_n_header")
    reason = (
        F.when(n_header.isNull(), F.lit("no header line"))
        .when(
            n_fields != n_header,
            F.format_string("expected %d fields, found %d", n_header, n_fields),
        )
        .otherwise(F.nullif(F.concat_ws("; ", *problems), F.lit("")))
    )
    kind = F.when(F.col("_text") == "", F.lit("empty")).when(F.col("_reason").isNotNull(), F.lit("bad")).otherwise(
        F.lit("data")
    )
    body_rows = (
        joined.withColumn("_reason", F.when(F.col("_text") != "", reason))
        .select("file_name", "line_no", "line", kind.alias("kind"), F.col("_reason").alias("reason"), *values)
    )
    header_rows = prepared.where(F.col("line_no") == 1).select(
        "file_name",
        "line_no",
        "line",
        F.lit("header").alias("kind"),
        F.lit(None).cast("string").alias("reason"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
    )
    return header_rows.unionByName(body_rows)


def parse_delivery(lines: DataFrame, schema: T.StructType = DELIVERY_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of a delivery given as lines.

    Typed rows: file_name, line_no and the ``schema`` columns, one per
    readable data line. Quarantine: file_name, line_no, line, reason.
    The classified lines are saved once to the checkpoint folder: both
    outputs read them, and a filter on the kind would otherwise be pushed
    into the parsing expressions and inline all of them.
    """
    classified = cut_lineage(classify_lines(lines, schema))
    rows = classified.where(F.col("kind") == "data").select("file_name", "line_no", *schema.fieldNames())
    quarantine = classified.where(F.col("kind") == "bad").select(*QUARANTINE_COLUMNS)
    return rows, quarantine


def line_audit(lines: DataFrame, schema: T.StructType = DELIVERY_SCHEMA) -> DataFrame:
    """Per file: line counts by kind, byte-order mark and whether every line ends in CR.

    Columns: file_name, lines, data_lines, empty_lines, bad_lines, has_bom,
    crlf. lines = 1 + data_lines + empty_lines + bad_lines for a file with
    one header line.
    """
    classified = classify_lines(lines, schema).select("file_name", "line_no", "line", "kind")

    def kind_count(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1))

    bom = F.when(F.col("line_no") == 1, F.col("line").startswith(BYTE_ORDER_MARK))
    cr = F.when(F.col("line") != "", F.col("line").endswith("\r"))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        kind_count("data").alias("data_lines"),
        kind_count("empty").alias("empty_lines"),
        kind_count("bad").alias("bad_lines"),
        F.coalesce(F.bool_or(bom), F.lit(False)).alias("has_bom"),
        F.coalesce(F.bool_and(cr), F.lit(False)).alias("crlf"),
    )


# Text source options for delivery files: lines end at a newline only, so a
# carriage return before it stays part of the line, as in the lines table.
TEXT_LINE_OPTIONS = {"lineSep": "\n"}

# Per-split offsets (a file path and three numbers each, about 130 bytes) are
# broadcast while a read has at most this many splits; above, a shuffle join.
SPLIT_BROADCAST_ROWS = 100_000


def tag_file_lines(text_rows: DataFrame) -> DataFrame:
    """Lines read by the text source, tagged with their file and split."""
    return text_rows.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_file_lines(tagged: DataFrame) -> DataFrame:
    """(file_name, line_no, line) for lines tagged by :func:`tag_file_lines`.

    A large file is read as several splits by several tasks. A split's lines
    are contiguous in its task, so a line's number is the lines of the
    file's earlier splits plus its place in its own split. Only one row per
    split is aggregated and joined back; no file is ever held by one task.
    The row id is taken right over the scan, so it follows the reading order
    within each split.
    """
    saved = cut_lineage(tagged.withColumn("_id", F.monotonically_increasing_id()))
    splits = saved.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = saved.join(sized_broadcast(offsets, SPLIT_BROADCAST_ROWS), on=["_path", "_block"])
    line_no = F.col("_offset") + (F.col("_id") - F.col("_first")) + 1
    return joined.select("file_name", line_no.cast("long").alias("line_no"), "line")


def read_delivery_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of the delivery files in a folder.

    Files are read line by line in splits, numbered per file and parsed
    like delivery lines.
    """
    text_rows = spark.read.options(**TEXT_LINE_OPTIONS).text(path)
    return parse_delivery(number_file_lines(tag_file_lines(text_rows)))
