"""Document fingerprints from chains of content words behind common words.

Each common word anchors a signature: the next content words after it. Such
chains follow the running text and skip headings, short menus and other
fragments. Long stretches without a common word, as in other languages, have a
signature at every word. A document's set of signatures is kept as a short fingerprint: its size and, for
a number of pseudo-random orders, one byte of the first signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.llm import words as W
from starmart.llm.components import connected_components
from starmart.llm.shingle_join import BLOCK_BYTES, linked_rows, spanning_links
from starmart.llm.storage import saved, scratch

#: Common words of English, German, French and Spanish that anchor signatures.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine im in ist mit nicht sich und von zu "
    "au aux dans de des du en est et la le les ou par pour que qui sur un une "
    "con de del el en es la las los no para por que se su un una y"
).split()
CHAIN = 2
#: Content words in a row that are more than a fragment, so that each of them anchors a signature.
STRETCH = 20
SLOTS = 128

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[48:58] = np.arange(48, 58)
_LETTERS[128:] = np.arange(128, 256)


def _hash_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    return W.split_words(data, np.cumsum([0, *map(len, words)])).hashes


def signatures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signature hashes of each text and their number; any text with a word has at least one.

    The start of a text is an anchor too, and so is each word of a stretch of
    ``STRETCH`` or more content words and of a text without common words. Stretches
    are judged one by one, so an edit elsewhere leaves their signatures as they
    are. Behind an anchor that fewer content
    words than a chain needs follow, there is no signature; a text that has none
    at all is one signature as a whole.
    """
    words = W.split_words(_LETTERS[data], bounds)
    common = np.isin(words.hashes, _hash_of(ANCHORS))
    content = np.flatnonzero(~common)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    full = np.flatnonzero(words.counts)
    _, stretch, length = np.unique((np.cumsum(common) + owner)[content], return_inverse=True, return_counts=True)
    plain = np.bincount(owner[common], minlength=len(words.counts)) == 0
    dense = content[(length[stretch] >= STRETCH) | plain[owner[content]]]
    anchor = np.concatenate([np.flatnonzero(common) + 1, words.texts[full], dense])
    text = np.concatenate([owner[common], full, owner[dense]])
    nearest = np.searchsorted(content, anchor)
    inside = nearest + CHAIN <= len(content)
    anchor, text, nearest = anchor[inside], text[inside], nearest[inside]
    inside = owner[content[nearest + CHAIN - 1]] == text if len(text) else np.zeros(0, bool)
    text, nearest = text[inside], nearest[inside]
    found = W.polynomial(words.hashes[content], nearest, nearest + CHAIN)
    bare = np.setdiff1d(full, text)
    found = np.concatenate([found, W.polynomial(words.hashes, words.texts[bare], words.texts[bare + 1])])
    text = np.concatenate([text, bare])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.bincount(text[new], minlength=len(words.counts))


def fingerprints(column: pa.Array) -> list[str]:
    """Fingerprint of each text: eight hex digits of set size, then two for each slot."""
    rng = np.random.default_rng(13)
    masks = rng.integers(0, 1 << 63, SLOTS, dtype=np.uint64)
    factors = rng.integers(0, 1 << 62, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for _, _, data, bounds in W.text_chunks(column):
        found, counts = signatures(data, bounds)
        slots = np.zeros((len(counts), SLOTS), np.uint8)
        full = counts > 0
        starts = (np.cumsum(counts) - counts)[full]
        for k in range(SLOTS if len(starts) else 0):
            slots[full, k] = W.mix(np.minimum.reduceat((found ^ masks[k]) * factors[k], starts)).astype(np.uint8)
        out += [f"{min(n, 0xFFFFFFFF):08x}{row.tobytes().hex()}" for n, row in zip(counts, slots)]
    return out


def with_fingerprints(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column, ``names`` mapping text to fingerprint.

    Null and wordless texts have the fingerprint of the empty set. Text columns
    are dropped, all others stay; a column that already has a fingerprint's name
    is replaced.
    """
    docs = docs.drop(*names.values())
    rest = [f for f in docs.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array(fingerprints(batch.column(text)), pa.string()) for text in names]
            yield pa.record_batch([*(batch.column(f.name) for f in rest), *prints], names=[*(f.name for f in rest), *names.values()])

    return docs.mapInArrow(run, StructType(rest + [StructField(n, StringType()) for n in names.values()]))


def _slots(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), 4 + SLOTS)
    return data[:, :4].copy().view(">u4")[:, 0].astype(float), data[:, 4:]


def _likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard similarity, never above what the set sizes allow."""
    most = np.minimum(a[0], b[0]) / np.maximum(np.maximum(a[0], b[0]), 1)
    agree = ((a[1] == b[1]).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
    return np.where((a[0] == 0) & (b[0] == 0), 1.0, np.minimum(np.clip(agree, 0, 1), most))


def likeness(a: Column, b: Column) -> Column:
    """Similarity from 0 to 1 of two fingerprints; null if either is null."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        out = pd.Series(np.nan, index=a.index, dtype="float64")
        if known.any():
            out[known] = _likeness(_slots(a[known]), _slots(b[known]))
        return out.astype(object).where(known, None)

    return compare(a, b)


def similar_fingerprints(prints: DataFrame, percent: int = 80, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, group_id): documents of ``prints`` (doc_id, fingerprint) linked by a likeness of ``percent`` or more.

    Documents are partitioned by set size, so that similar ones lie in the same
    or the next size class, and meet there if a few slots agree. Empty sets and
    rows without a doc_id link with nothing; ``group_id`` is the smallest doc_id
    of a group.
    """
    least, depth = percent / 100, 4
    size = F.conv(F.substring("fingerprint", 1, 8), 16, 10).cast("double")
    level = F.floor(F.log(size) / -math.log(least)).cast("int")
    known = prints.where("doc_id is not null and fingerprint is not null").where(size > 0)
    bands = F.array(*[F.concat(F.lit(f"{k}:"), F.substring("fingerprint", 9 + 2 * k, 2 * depth)) for k in range(0, SLOTS, depth)])
    rows = known.select("doc_id", "fingerprint", F.explode(F.array(level, level + 1)).alias("level"), bands.alias("bands"))
    rows = rows.select("doc_id", "fingerprint", "level", F.explode("bands").alias("band"))
    rows = rows.select(F.xxhash64("level", "band").alias("part"), F.col("doc_id").alias("id"), F.unhex("fingerprint").alias("payload"))

    def compare(payloads: list[bytes]) -> Iterator[tuple[int, int]]:
        sizes, slots = _slots(pd.Series([p.hex() for p in payloads]))
        return spanning_links(
            len(payloads), lambda i, others: _likeness((sizes[i : i + 1], slots[i : i + 1]), (sizes[others], slots[others])) >= least
        )

    with scratch(prints.sparkSession, "fingerprints") as save:
        groups = saved(connected_components(linked_rows(save(rows), compare, block_bytes), save), "fingerprints")
    return prints.select("doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group_id")
    )
