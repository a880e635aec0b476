"""Remove passages that an earlier document already holds.

Seed and extend: of every window of ``length`` words, the smallest hash among
its short word runs is an anchor, so equal windows have equal anchors at equal
places. Anchors that two documents share are seeds. Around a seed the match
is extended word by word in both directions as far as whole windows agree with
an earlier document; touching windows join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.storage import documents, saved, scratch

RUN_WORDS = 20


def _anchors(words: W.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every short run; start, anchor place and text of every window."""
    n = len(words.hashes)
    run = min(RUN_WORDS, length)
    starts = np.arange(max(n - run + 1, 0))
    runs = W.polynomial(words.hashes, starts, starts + run)
    best, width, span = starts, 1, length - run + 1

    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(runs[b] < runs[a], b, a)

    while 2 * width <= span:
        best = better(best[:-width], best[width:]) if len(best) > width else best[:0]
        width *= 2
    if width < span:
        best = better(best[: len(best) - (span - width)], best[span - width :]) if len(best) > span - width else best[:0]
    counts = np.maximum(words.counts - length + 1, 0)
    windows = np.repeat(words.texts[:-1], counts) + W.ragged(counts)
    return runs, windows, best[windows] if len(windows) else windows, np.repeat(np.arange(len(counts)), counts)


def _outline(length: int):
    """Per text: word count, hash of the whole word sequence, distinct anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                words = W.split_words(data, bounds)
                runs, _, at, text = _anchors(words, length)
                new = np.ones(len(at), bool)
                new[1:] = at[1:] != at[:-1]
                hashes = runs[at[new]].view(np.int64)
                cuts = np.searchsorted(text[new], np.arange(last - first + 1)).astype(np.int32)
                same = W.polynomial(words.hashes, words.texts[:-1], words.texts[1:]) + words.counts.astype(np.uint64)
                yield pa.record_batch(
                    [
                        batch.column("doc_id")[first:last],
                        pa.array(words.counts, pa.int64()),
                        pa.array(same.view(np.int64)),
                        pa.ListArray.from_arrays(cuts, hashes),
                    ],
                    names=["doc_id", "n_words", "same", "anchors"],
                )

    return run


def _windows(length: int):
    """Windows whose anchor is one of the text's seeds: anchor, window hash and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                words = W.split_words(data, bounds)
                runs, start, at, text = _anchors(words, length)
                keep = np.zeros(len(start), bool)
                cuts = np.searchsorted(text, np.arange(last - first + 1))
                for k, seeds in enumerate(batch.column("seeds")[first:last]):
                    mine = slice(cuts[k], cuts[k + 1])
                    keep[mine] = np.isin(runs[at[mine]].view(np.int64), seeds.values.to_numpy())
                start, at, text = start[keep], at[keep], text[keep]
                yield pa.record_batch(
                    [
                        pa.array(runs[at].view(np.int64)),
                        pa.array(W.polynomial(words.hashes, start, start + length).view(np.int64)),
                        batch.column("doc_id")[first:last].take(pa.array(text)),
                        batch.column("same")[first:last].take(pa.array(text)),
                        pa.array((start - words.texts[text]).astype(np.int32)),
                    ],
                    names=["anchor", "window", "doc_id", "same", "start"],
                )

    return run


def _cut(length: int):
    """Kept words and maximal repeats of each text."""
    spans = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, kept, repeats = batch.column("text"), [], [], []
            for text, copy, starts in zip(texts, batch.column("copy").to_pylist(), batch.column("starts")):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                found = []
                if copy and len(words) >= length:
                    found = [(0, len(words))]
                elif starts.is_valid:
                    at = np.unique(starts.values.to_numpy())
                    breaks = np.flatnonzero(np.diff(at) > length) + 1
                    found = [(int(s[0]), int(s[-1] - s[0]) + length) for s in np.split(at, breaks)]
                totals.append(len(words))
                for a, n in reversed(found):
                    del words[a : a + n]
                kept.append(b" ".join(words))
                repeats.append([{"first_word": a, "n_words": n} for a, n in found])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(repeats, spans)],
                names=["doc_id", "n_words", "kept", "repeats"],
            )

    return run


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, kept, repeats) for every row of ``docs`` (doc_id, text).

    A word goes if a window of ``length`` words around it also occurs in a
    document with a smaller doc_id, judged on the input. ``kept`` joins the
    other words by one space; ``repeats`` lists the removed stretches. Null
    texts have no words. Rows without a doc_id are neither earlier nor later
    than others and stay whole; rows that share a doc_id do not cut each other.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with scratch(docs.sparkSession, "passages") as save:
        outline = save(docs.mapInArrow(_outline(length), "doc_id long, n_words long, same long, anchors array<long>"))
        # Later copies of a whole text go entirely; only the first one takes part in the search.
        long = outline.where((F.col("n_words") >= length) & F.col("doc_id").isNotNull())
        first = long.groupBy("same").agg(F.min("doc_id").alias("first_id"))
        owners = long.join(first, "same")
        anchors = owners.where("doc_id = first_id").select("doc_id", "same", F.explode("anchors").alias("anchor"))
        shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
        seeds = anchors.join(shared, "anchor").groupBy("doc_id", "same").agg(F.collect_set("anchor").alias("seeds"))
        windows = save(
            docs.join(seeds, "doc_id").select("doc_id", "same", "seeds", "text").mapInArrow(
                _windows(length), "anchor long, window long, doc_id long, same long, start int"
            )
        )
        origin = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        again = windows.join(origin, ["anchor", "window"]).where("doc_id > low")
        starts = again.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
        copies = owners.where("doc_id > first_id").select("doc_id", F.lit(True).alias("copy")).distinct()
        marks = saved(copies.join(starts, "doc_id", "full"), "passages")
    return docs.join(marks, "doc_id", "left").select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "starts").mapInArrow(
        _cut(length), "doc_id long, n_words long, kept string, repeats array<struct<first_word:long,n_words:long>>"
    )


def corpus_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document without repeated 50-word passages."""
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["n_words"])
    return without_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept"), 256).alias("kept_sha256")
    )
