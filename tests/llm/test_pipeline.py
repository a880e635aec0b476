"""All stages in a row on a small corpus."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.benchmark_leaks import with_leaks


def test_sequences_hold_what_the_stages_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "length", "doc_tokens", "sequence_id").collect()
    tokens, sequences = collections.Counter(), collections.Counter()
    for r in pieces:
        tokens[r.doc_id] += r.length
        sequences[r.sequence_id] += r.length
    assert {r.doc_id: r.doc_tokens for r in pieces} == tokens and max(sequences.values()) <= 4096
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    kept = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id").isin(list(tokens)))
    assert 0 < len(tokens) < len(texts)
    # Copies of a whole text leave at most one document, and no benchmark item is left unless a removed line held it.
    assert max(collections.Counter(texts[i] for i in tokens).values()) == 1
    leaking = with_leaks(kept, spark.read.parquet(f"{folder}/benchmark.parquet")).where(F.size("leaks") > 0)
    assert all("\n" in r.text for r in leaking.select("text").collect())
