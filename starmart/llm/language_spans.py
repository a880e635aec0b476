"""Language of text spans: script ranges, per-word scores and a Viterbi path.

A word's script narrows the languages it can belong to; among those it is
scored by the byte trigrams of its letters. The best path of languages through
a text pays a penalty for every switch, so single odd words do not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import tables
from starmart.llm import words as W
from starmart.llm.storage import documents

BUCKETS = 1 << 16
PATH_WORDS = 1 << 21
UNKNOWN = "und"

# First code point of each script range: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts
# by block, Thai, Lao, Tibetan, Myanmar, Georgian, Hangul, Ethiopic, other, Khmer, other, Latin, Greek, other, Kana, Han, Hangul, other.
SCRIPT_STARTS = np.array([
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00, 0x0B80, 0x0C00, 0x0C80,
    0x0D00, 0x0D80, 0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1380, 0x1780, 0x1800, 0x1E00, 0x1F00,
    0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0,
])

_LETTER = np.full(256, 32, np.uint8)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Log-probability of each trigram bucket per language, and the languages of each script."""

    languages: list[str]
    trigrams: np.ndarray
    allowed: np.ndarray
    switch: float


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """Runs of letters, the trigram bucket of every byte, and the script of every run."""
    folded = _LETTER[data]
    capital = np.zeros(len(data), bool)  # Latin-1 capitals follow byte 0xC3
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    folded[capital] += 32
    words = W.split_words(folded, bounds)
    n = len(folded)
    wide = np.full(n + 2, 32, np.uint32)
    wide[1:-1] = folded
    left, right = wide[:-2].copy(), wide[2:].copy()
    left[bounds[bounds < n]] = 32
    right[bounds[bounds > 0] - 1] = 32
    buckets = ((left * np.uint32(65599) + wide[1:-1]) * np.uint32(65599) + right) * np.uint32(2654435761) >> np.uint32(16)
    byte = np.concatenate([folded, np.zeros(3, np.uint8)]).astype(np.int64)
    a, b, c, d = (byte[words.starts + k] for k in range(4))
    points = np.select(
        [a < 0x80, a < 0xE0, a < 0xF0],
        [a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63],
        (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63,
    )
    return words, buckets, np.searchsorted(SCRIPT_STARTS, points, "right") - 1


def fit(docs: DataFrame, switch: float = 12.0) -> LanguageModel:
    """Learn trigram and script counts from every row of ``docs`` (text, lang) with a language.

    ``switch`` is the log-probability a path pays to change its language.
    """
    docs = docs.select("text", "lang").where("lang is not null")
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect())
    scripts = len(SCRIPT_STARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: k for k, lang in enumerate(languages)}
        table = np.zeros((len(languages), BUCKETS + scripts))
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                words, buckets, script = _letters(data, bounds)
                inside = np.repeat(True, len(data))
                inside[_LETTER[data] == 32] = False
                langs = np.array([number[x] for x in batch.column("lang")[first:last].to_pylist()])
                for k in np.unique(langs):
                    mine = np.repeat(langs == k, np.diff(bounds)) & inside
                    table[k, :BUCKETS] += np.bincount(buckets[mine], minlength=BUCKETS)
                    table[k, BUCKETS:] += np.bincount(script[np.repeat(langs == k, words.counts)], minlength=scripts)
        if len(languages):
            yield tables.as_rows(table)

    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((scripts, 0), bool), switch)
    counts = tables.total(docs.mapInArrow(count, tables.SCHEMA), (len(languages), BUCKETS + scripts))
    seen = counts[:, :BUCKETS] + 0.1
    trigrams = np.log(seen / seen.sum(axis=1, keepdims=True))
    shares = counts[:, BUCKETS:] / np.maximum(counts[:, BUCKETS:].sum(axis=1, keepdims=True), 1)
    allowed = (shares > 0.01).T
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(languages, (trigrams - trigrams.max(axis=0)).astype(np.float32), allowed, switch)


def _word_scores(words: W.Words, buckets: np.ndarray, script: np.ndarray, model: LanguageModel) -> np.ndarray:
    scores = np.empty((len(words.hashes), len(model.languages)), np.float32)
    for k, row in enumerate(model.trigrams):
        sums = np.concatenate([[0.0], np.cumsum(row[buckets], dtype=np.float64)])
        scores[:, k] = sums[words.ends] - sums[words.starts]
    scores[~model.allowed[script]] -= 1e4
    return scores


def _paths(scores: np.ndarray, texts: np.ndarray, switch: float) -> np.ndarray:
    """Best language of every word, all texts stepped through together, longest first."""
    counts = np.diff(texts)
    order = np.argsort(-counts, kind="stable")
    starts, counts = texts[order], counts[order]
    label = np.zeros(len(scores), np.int32)
    if not len(scores):
        return label
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    stay, best = np.ones(scores.shape, bool), np.zeros(len(scores), np.int32)
    active = np.searchsorted(-counts, -np.arange(counts[0]), "left")
    for t, n in enumerate(active):
        at, v = starts[:n] + t, value[:n]
        if t:
            top = v.argmax(axis=1)
            jump = v[np.arange(n), top][:, None] - switch
            best[at] = top
            stay[at] = v >= jump
            v = np.maximum(v, jump)
            v -= v.max(axis=1, keepdims=True)
        value[:n] = v + scores[at]
    now = value.argmax(axis=1).astype(np.int32)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        label[at] = now[:n]
        now[:n] = np.where(stay[at, now[:n]], now[:n], best[at])
    return label


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` lists start and length in characters and the language of each run
    of words in one language; ``lang_pred`` is the language with most letters,
    the earlier name on a tie, and ``score`` its share of them. A text that is
    null or holds no letter gets ``und``, score 0 and no spans, as does every
    text if the model knows no language. Other columns are ignored.
    """
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start:long,length:long,lang:string>>"
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("lang", pa.string())]))

    def finish(held: list[tuple]) -> pa.RecordBatch:
        ids = pa.concat_arrays([h[0] for h in held])
        counts = np.concatenate([h[1] for h in held])
        starts, ends, sizes = (np.concatenate([h[k] for h in held]) for k in (2, 3, 4))
        texts = np.concatenate([[0], np.cumsum(counts)])
        label = _paths(np.concatenate([h[5] for h in held]), texts, model.switch)
        preds, scores, spans = [], [], []
        for a, b in zip(texts[:-1], texts[1:]):
            if a == b:
                preds.append(UNKNOWN), scores.append(0.0), spans.append([])
                continue
            weight = np.bincount(label[a:b], sizes[a:b], len(model.languages))
            preds.append(model.languages[weight.argmax()])
            scores.append(weight.max() / weight.sum())
            cuts = np.concatenate([[a], np.flatnonzero(np.diff(label[a:b])) + a + 1, [b]])
            spans.append([
                {"start": int(starts[i]), "length": int(ends[j - 1] - starts[i]), "lang": model.languages[label[i]]}
                for i, j in zip(cuts[:-1], cuts[1:])
            ])
        return pa.record_batch([ids, pa.array(preds), pa.array(scores, pa.float64()), pa.array(spans, kind)], names=["doc_id", "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for first, last, data, bounds in W.text_chunks(batch.column("text")):
                words, buckets, script = _letters(data, bounds)
                counts = words.counts
                keep = np.repeat(bool(model.languages), len(counts))
                plain = np.concatenate([[0], np.cumsum((_LETTER[data] != 32) & (data < 128))])
                for k in np.flatnonzero((plain[bounds[1:]] == plain[bounds[:-1]]) & (counts > 0)):
                    keep[k] = any(map(str.isalpha, data[bounds[k] : bounds[k + 1]].tobytes().decode()))
                use = np.repeat(keep, counts)
                scores = _word_scores(words, buckets, script, model)[use]
                chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                base = np.repeat(chars[bounds[:-1]], counts)
                starts, ends = chars[words.starts] - base, chars[words.ends] - base
                held.append((batch.column("doc_id")[first:last], counts * keep, starts[use], ends[use], (ends - starts)[use], scores))
                total += len(scores)
                if total >= PATH_WORDS:
                    yield finish(held)
                    held, total = [], 0
        if held:
            yield finish(held)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents, by checksum of the id, is never learned from."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held_out))
    return label_spans(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
