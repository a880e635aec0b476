"""Near-duplicate documents by Jaccard similarity of word shingles.

Every pseudo-random order of all shingles gives each document a prefix: its
first shingle in that order. Two documents of similarity s agree in one order
with probability s. Documents become candidates when their prefixes agree in
several orders at once (a band), and stay candidates only if they agree in
enough of all orders; what remains is verified on the whole shingle sets. The
number of bands follows from the threshold, so that a linked pair is missed
with a probability below ``MISS``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.components import connected_components
from starmart.llm.storage import broadcast_if_small, documents, saved, scratch

MISS = 1e-9
#: Deviations of the agreement over all orders that a linked pair may fall below the threshold.
SLACK = 6.0
#: Payload bytes of a group that one task holds; larger groups are compared in pairs of blocks.
BLOCK_BYTES = 64 << 20


class Orders:
    """Bands of pseudo-random shingle orders for a similarity threshold."""

    def __init__(self, threshold: float):
        self.depth = 4 if threshold >= 0.9 else 3
        self.bands = math.ceil(math.log(MISS) / math.log(1 - min(threshold, 0.999) ** self.depth))
        self.count = self.depth * self.bands
        self.floor = threshold - SLACK * math.sqrt(threshold * (1 - threshold) / self.count)
        rng = np.random.default_rng(7)
        self.masks = rng.integers(0, 1 << 63, self.count, dtype=np.uint64)
        self.factors = rng.integers(0, 1 << 62, self.count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def prefixes(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """First shingle of each non-empty document in every order, (documents, orders)."""
        starts = (np.cumsum(counts) - counts)[counts > 0]
        out = np.empty((len(starts), self.count), np.uint64)
        for k in range(self.count if len(starts) else 0):
            out[:, k] = np.minimum.reduceat((shingles ^ self.masks[k]) * self.factors[k], starts)
        return W.mix(out)

    def keys(self, prefixes: np.ndarray) -> np.ndarray:
        """One hash per document and band of the prefixes that must agree in it."""
        bands = prefixes.reshape(len(prefixes), self.bands, self.depth)
        key = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), bands.shape[:2]).copy()
        for k in range(self.depth):
            key = W.mix(key * np.uint64(31) + bands[:, :, k])
        return key


def _sketches(size: int, orders: Orders) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                shingles, counts = W.shingles(W.split_words(data, bounds, fold_case=True), size)
                ends = np.cumsum(counts)
                distinct = [np.unique(shingles[e - c : e]) for c, e in zip(counts, ends)]
                prefixes = orders.prefixes(shingles, counts)
                keys = iter(orders.keys(prefixes).view(np.int64))
                marks = iter(prefixes.astype(np.uint16))
                yield pa.record_batch(
                    [
                        batch.column("doc_id")[first:last],
                        pa.array([len(d) for d in distinct], pa.int64()),
                        pa.array([hashlib.blake2b(d.tobytes(), digest_size=16).digest() if len(d) else None for d in distinct], pa.binary()),
                        pa.array([next(marks).tobytes() if len(d) else None for d in distinct], pa.binary()),
                        pa.array([next(keys) if len(d) else None for d in distinct], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "same", "marks", "keys"],
                )

    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                shingles, counts = W.shingles(W.split_words(data, bounds, fold_case=True), size)
                ends = np.cumsum(counts)
                yield pa.record_batch(
                    [
                        batch.column("part")[first:last],
                        batch.column("doc_id")[first:last],
                        pa.array([np.unique(shingles[e - c : e]).tobytes() for c, e in zip(counts, ends)], pa.binary()),
                    ],
                    names=["part", "id", "payload"],
                )

    return run


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """A spanning forest of the rows 0..n-1, where near(i, others) tells which others link to i.

    Rows already reached are never compared again, so a dense group costs about
    one comparison a row.
    """
    rest = np.arange(n)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            yield from ((i, j) for j in rest[hit])
            queue.extend(rest[hit])
            rest = rest[~hit]


def _agreeing(payloads: list[bytes], floor: float) -> Iterator[tuple[int, int]]:
    marks = np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), -1)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        hit = np.empty(len(others), bool)
        for k in range(0, len(others), 50_000):
            hit[k : k + 50_000] = (marks[others[k : k + 50_000]] == marks[i]).mean(axis=1) >= floor
        return hit

    return spanning_links(len(payloads), near)


def _similar(payloads: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    sets = [np.frombuffer(p, np.uint64) for p in payloads]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    posting = owner[np.argsort(token, kind="stable")]
    first = np.cumsum(df) - df
    ends = np.cumsum(sizes)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        mine = token[ends[i] - sizes[i] : ends[i]]
        mine = mine[df[mine] > 1]
        where = np.repeat(first[mine], df[mine]) + W.ragged(df[mine])
        shared = np.bincount(posting[where], minlength=len(sets))[others]
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return spanning_links(len(sets), near)


def linked_rows(rows: DataFrame, compare: Callable[[list[bytes]], Iterator[tuple[int, int]]], block_bytes: int) -> DataFrame:
    """Links (a, b) between rows (part, id, payload) of equal part that keep each part connected as all its similar pairs would.

    A part above ``block_bytes`` is cut into blocks by id, and every pair of
    blocks is compared in a task of its own.
    """
    parts = rows.groupBy("part").agg(F.sum(F.length("payload")).alias("bytes"), F.count("*").alias("n")).where("n > 1")
    parts = parts.select("part", F.ceil(2 * F.col("bytes") / block_bytes).cast("int").alias("blocks"))
    own = F.when(F.col("blocks") <= 2, 0).otherwise(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.when(F.col("blocks") <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = (
        rows.join(parts, "part")
        .select("part", "id", "payload", own.alias("own"), other.alias("other"))
        .select("part", "id", "payload", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def done() -> pd.DataFrame:
            pairs = [(ids[i], ids[j]) for i, j in compare(payloads)] if len(ids) > 1 else []
            return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

        cell, ids, payloads = None, [], []
        for batch in batches:
            for part, low, high, i, payload in batch.itertuples(index=False):
                if (part, low, high) != cell:
                    yield done()
                    cell, ids, payloads = (part, low, high), [], []
                ids.append(i)
                payloads.append(payload)
        yield done()

    cells = cells.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high", "id")
    return cells.select("part", "low", "high", "id", "payload").mapInPandas(linked, "a long, b long").distinct()


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents link when 100 * |A & B| >= percent * |A | B| for their sets of
    distinct shingles of ``shingle_words`` words, A-Z lower-cased.
    ``component_id`` is the smallest doc_id reachable by links. A text shorter
    than a shingle has its whole word sequence as its one shingle; a null or
    wordless text has none and links with nothing. Rows with a null doc_id are
    returned with a null component and link nothing. Rows that share a doc_id
    count as one document that links through any of its texts. Other columns
    are ignored.
    """
    orders = Orders(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with scratch(docs.sparkSession, "similar_documents") as save:
        sketches = save(
            docs.mapInArrow(_sketches(shingle_words, orders), "doc_id long, n_shingles long, same binary, marks binary, keys array<long>")
        )
        # Documents with equal shingle sets are one class, which its smallest doc_id stands for.
        named = sketches.where("same is not null and doc_id is not null")
        firsts = named.groupBy("same").agg(F.min("doc_id").alias("first"))
        classes = save(firsts)
        single = named.join(classes, (named["same"] == classes["same"]) & (F.col("doc_id") == F.col("first")), "left_semi")
        single = save(single.select("doc_id", "marks", "keys"))
        keys = single.select(F.explode("keys").alias("part"), F.col("doc_id").alias("id"))
        shared = keys.groupBy("part").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("part")
        marked = keys.join(shared, "part").join(single.select(F.col("doc_id").alias("id"), F.col("marks").alias("payload")), "id")
        likely = linked_rows(marked, lambda p: _agreeing(p, orders.floor), block_bytes)
        groups = save(connected_components(likely, save).select(F.col("node").alias("doc_id"), F.col("component").alias("part")))

        texts = docs.join(broadcast_if_small(groups, F.lit(24)), "doc_id")
        sets = save(texts.select("part", "doc_id", "text").mapInArrow(_sets(shingle_words), "part long, id long, payload binary"))
        links = linked_rows(sets, lambda p: _similar(p, percent), block_bytes)
        same = named.join(classes, "same").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b")
        found = connected_components(links.union(same), save)
        return saved(
            sketches.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")),
            "similar_documents",
        )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return similar_documents(documents(spark, data_dir), shingle_words=3, percent=90)
