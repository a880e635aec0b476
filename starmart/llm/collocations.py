"""Phrases whose words occur together far more often than apart, for each language.

A phrase is at most as frequent as the phrases within it. So words are counted
first, then pairs, then longer phrases, and each pass over the texts only counts
phrases whose two shorter parts may be frequent enough. Words are numbers while
they are counted; only frequent phrases get their text back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.storage import broadcast_if_small, documents, saved, scratch

#: Tasks that add up counts for each task that reads texts, so that they grow in number and not in size.
TASKS_PER_SPLIT = 4
#: Places of the bit map of frequent phrases. A phrase that shares the place of a frequent one is counted too, and dropped then.
PLACES = 1 << 27
#: The best phrases of a language are first chosen within this many parts of them.
PARTS = 256

#: What ends a piece of text counts as a line feed.
_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[list(b".,;:!?\x0b\x0c\r")] = 10


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Slices of an array of bytes as an Arrow string column."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    joined = data[np.repeat(starts, sizes) + W.ragged(sizes)]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(joined))


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct row of some columns of hashes, and how often the row occurs.

    Rows are sorted by a part of their hash, with the position in its low bits. Where two
    rows share that part, one of them may come in several groups, whose counts add up.
    """
    n = len(columns[0])
    key = reduce(lambda key, column: key * np.uint64(0x9E3779B97F4A7C15) + column, columns)
    bits = np.uint64(n.bit_length())
    key = key >> bits << bits | np.arange(n, dtype=np.uint64)
    key.sort()
    at = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    opens = np.zeros(n, bool)
    opens[:1] = True
    for column in columns:
        ordered = column[at]
        opens[1:] |= ordered[1:] != ordered[:-1]
    first = np.flatnonzero(opens)
    return at[first], np.diff(np.append(first, n))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, W.Words, np.ndarray, np.ndarray]]:
    """A few MB of texts at a time: their languages, and each word's text, hash within its language and piece of text."""
    for batch in batches:
        lang_hashes = np.asarray(batch.column("lang_hash")).view(np.uint64)
        for first, last, data, bounds in W.text_chunks(batch.column("text"), 2 * W.CHUNK_BYTES):
            data = _BREAKS[data]
            words = W.split_words(data, bounds, fold_case=True)
            row = np.repeat(np.arange(last - first), words.counts)
            # Texts end pieces too: each adds one to the line feeds before it.
            piece = np.cumsum(data == 10)[words.starts] + row
            yield batch.column("lang").slice(first, last - first), row, words, W.mix(words.hashes + lang_hashes[first:last][row]), piece


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, w1, f): words of a few MB of text, and each language's number of words under an empty one."""
    for langs, row, words, hashes, _ in _texts(batches):
        at, counts = _distinct([hashes])
        word = _strings(W._LOWER[words.data], words.starts[at], words.ends[at] - words.starts[at])
        yield pa.record_batch([langs.take(pa.array(row[at])), word, pa.array(hashes[at].view(np.int64)), pa.array(counts)], names=["lang", "word", "w1", "f"])
        total = pa.table({"lang": langs, "f": words.counts}).group_by("lang").aggregate([("f", "sum")])
        none = pa.array(np.zeros(len(total), np.int64))
        yield pa.record_batch(
            [total["lang"].combine_chunks(), pa.array([""] * len(total)), none, total["f_sum"].combine_chunks()], names=["lang", "word", "w1", "f"]
        )


def _count_longer(size: int, frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(w1, .., f): phrases of ``size`` words in a few MB of text whose parts of one word less may be ``frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, hashes, piece in _texts(batches):
            n = max(len(hashes) - size + 1, 0)
            place = reduce(np.bitwise_xor, [hashes[k : n + 1 + k] >> np.uint64(_shift(k)) for k in range(size - 1)]) & np.uint64(PLACES - 1)
            known = frequent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
            start = np.flatnonzero((piece[:n] == piece[size - 1 :][:n]) & known[:n] & known[1:][:n])
            columns = [hashes[start + k] for k in range(size)]
            at, counts = _distinct(columns)
            yield pa.record_batch([*(pa.array(c[at].view(np.int64)) for c in columns), pa.array(counts)], names=[*_names(size), "f"])

    return run


def _names(size: int) -> list[str]:
    return [f"w{k}" for k in range(1, size + 1)]


def _shift(k: int) -> int:
    return 9 * k % 36


def _bit_map(phrases: DataFrame, size: int) -> Broadcast:
    """One bit at the place of each phrase, the same place as in :func:`_count_longer`."""
    place = reduce(Column.bitwiseXOR, [F.shiftrightunsigned(w, _shift(k)) for k, w in enumerate(_names(size))]).bitwiseAND(F.lit(PLACES - 1))
    parts = phrases.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    bits = np.zeros(PLACES // 8, np.uint8)
    for part, some in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits)


def count_phrases(docs: DataFrame, save: Callable[[DataFrame], DataFrame], longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, f): phrases that occur ``least`` times or more, and each language's number of words under 0 words."""
    tasks = TASKS_PER_SPLIT * max(1, docs.rdd.getNumPartitions())
    docs = docs.select("lang", "text", F.xxhash64("lang").alias("lang_hash"))

    def added_up(counts: DataFrame, size: int) -> DataFrame:
        # Equal phrases of a few MB are one row already, so rows go straight to where they are added up.
        keys = [c for c in counts.columns if c != "f"]
        return counts.repartition(tasks, *_names(size)).groupBy(*keys).agg(F.sum("f").alias("f"))

    words = added_up(docs.mapInArrow(_count_words, "lang string, word string, w1 long, f long"), 1)
    words = save(words.where((F.col("f") >= least) | (F.col("word") == "")))
    parts = [words.select("lang", F.col("word").alias("phrase"), F.when(F.col("word") == "", 0).otherwise(1).alias("words"), "f")]
    words = words.where("word <> ''")
    texts = broadcast_if_small(words.select("lang", "word", "w1"), F.octet_length("word") + 40)
    frequent = words
    for size in range(2, longest + 1):
        schema = "".join(f"{w} long, " for w in _names(size)) + "f long"
        known = _bit_map(frequent, size - 1)
        frequent = save(added_up(docs.mapInArrow(_count_longer(size, known), schema), size).where(F.col("f") >= least))
        known.unpersist()
        named = frequent.join(texts.withColumnRenamed("word", "t1"), "w1")
        for k in range(2, size + 1):
            named = named.join(texts.select(F.col("w1").alias(f"w{k}"), F.col("word").alias(f"t{k}")), f"w{k}")
        phrase = F.concat_ws(" ", *[f"t{k}" for k in range(1, size + 1)])
        parts.append(save(named.select("lang", phrase.alias("phrase"), F.lit(size).alias("words"), "f")))
    return reduce(DataFrame.unionByName, parts)


def _scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of phrases of two words or more, by their weakest cut."""
    counts = phrases.where("words > 0")
    w = F.split("phrase", " ")
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select(
        "*", F.array_join(F.slice(w, F.lit(1), F.col("k")), " ").alias("head"), F.array_join(F.slice(w, F.col("k") + 1, F.col("words")), " ").alias("tail")
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    above, below = F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"]
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("above", above).withColumn("below", below)
    cuts = cuts.withColumn("score", F.expr("above div below"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the largest count of a phrase that holds this one and more words."""
    w = F.split("phrase", " ")
    places = phrases.where("words > 2").select("lang", w.alias("w"), "words", "f", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
    places = places.select("*", F.explode(F.expr("sequence(1, words - size + 1)")).alias("first"))
    inner = F.array_join(F.slice("w", F.col("first"), F.col("size")), " ").alias("phrase")
    return places.groupBy("lang", inner).agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language of ``docs`` (text, lang): (lang, rank, phrase, a, l, r, n, score).

    Phrases have 2 to ``longest`` words, lie within one piece of text between
    punctuation marks or line breaks and occur ``a`` times, at least ``least``. Of
    all ways to cut a phrase in two, the one with the lowest
    score = 1000000 * a * a / (l * r), rounded down, counts; ``l`` and ``r`` are how
    often its two parts occur, ``n`` is the language's number of words. A phrase is left
    out if a longer one holds it in ``covered`` percent of its places or more. Order: score, then
    ``a``, both descending, then phrase. Letters A to Z count as small ones. Null
    texts are empty, a null language is ``und``; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    with scratch(docs.sparkSession, "collocations") as save:
        phrases = count_phrases(docs, save, longest, least)
        scored = save(_scored(phrases))
        kept = scored.join(_inside_longer(phrases), ["lang", "phrase"], "left")
        kept = kept.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
        order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
        kept = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        top = kept.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        totals = phrases.where("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))
        top = top.where(F.col("rank") <= best).join(totals, "lang")
        return saved(top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"), "collocations")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return collocations(documents(spark, data_dir))
