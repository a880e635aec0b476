"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage
before it kept, and returns its own result. All but the last return the columns
of ``documents``. A table without rows passes through every stage. Null texts count
as empty ones, and rows without a doc_id stay unless their own text makes them go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import benchmark_leaks, line_dedup, packing, quality_model, shingle_join
from starmart.llm.storage import broadcast_if_small, documents, saved, scratch
from starmart.workspace import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones; documents of which only blank lines are left go."""
    cut = line_dedup.without_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = shingle_join.similar_documents(docs)
    later = saved(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(broadcast_if_small(later, F.lit(16)), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    marked = benchmark_leaks.with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents, packed into sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stored before the next begins.

    What the stages before the last one stored is removed at the end.
    """
    docs = documents(spark, data_dir)
    with scratch(spark, "pipeline") as save:
        for _, stage in STAGES[:-1]:
            docs = save(stage(spark, docs, data_dir))
        return saved(STAGES[-1][1](spark, docs, data_dir), "pipeline")
