"""Find benchmark items in training documents, with small edits.

Pigeonhole search: an item that occurs with at most e edits holds at least one
of its e + 1 pieces unchanged. One automaton finds all pieces of all items in a
pass over the text; each hit is verified by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import documents
from starmart.workspace import read_table

#: Characters of benchmark text that one pass over the documents searches for.
PASS_CHARS = 32 << 20
#: Items shorter than this must occur unchanged and as whole words.
LEAST_CHARS = 20

LEAK = "array<struct<item_id:long,start:long,edits:long>>"
_KIND = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("edits", pa.int64())]))


def folded(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] neither begins nor ends inside a word."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """End and edit distance of the best occurrence of ``item`` in ``text`` with at most ``most`` edits."""
    m = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << m - 1
    plus, minus, distance, best = full, 0, m, None
    for end, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        zero = ((eq & plus) + plus ^ plus) | eq | minus
        up = minus | ~(zero | plus) & full
        down = plus & zero
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(zero | up) & full
        minus = up & zero
        if distance <= most and (best is None or distance < best[1]):
            best = end, distance
    return best


class ItemSearch:
    """Automaton over the pieces of all items."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int):
        self.items = items
        self.edits = [len(text) // chars_per_edit if len(text) >= LEAST_CHARS else 0 for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            parts = self.edits[k] + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> list[dict]:
        """The best occurrence of each item, by item, with its place in the folded text."""
        found: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for last, (length, owners) in self.automaton.iter(text) if len(self.automaton) else ():
            for k, at in owners:
                item, most = self.items[k][1], self.edits[k]
                start = last + 1 - length - at
                if tried.get(k) == start or found.get(k, (0, 1))[1] == 0:
                    continue
                if len(item) < LEAST_CHARS:
                    if whole_words(text, start, last + 1):
                        found[k] = start, 0
                    continue
                tried[k] = start
                low = max(start - most, 0)
                match = best_match(item, text[low : max(start, 0) + len(item) + most], most)
                if match and (k not in found or match[1] < found[k][1]):
                    found[k] = max(low + match[0] - len(item), 0), match[1]
        return [{"item_id": self.items[k][0], "start": s, "edits": e} for k, (s, e) in sorted(found.items())]


def with_leaks(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = 15) -> DataFrame:
    """``docs`` with a column ``leaks``: the items of ``benchmark`` (item_id, text) that its text holds.

    Case and white space do not matter; an item may differ by one edit per
    ``chars_per_edit`` characters. Items shorter than ``LEAST_CHARS`` must occur
    unchanged and as whole words. Items that are null, blank or without an id are
    not searched for. A null or empty text,
    and any text when the benchmark is empty, has an empty list. Items are
    searched for in passes of bounded size, so the benchmark may be large. Other
    columns stay, except an earlier ``leaks``, which is replaced.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAK))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    passes = 1 + (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    for part in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        items = sorted((r.item_id, folded(r.text)) for r in rows if folded(r.text))
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value, chars_per_edit)
            place = None
            for batch in batches:
                place = batch.schema.get_field_index("leaks")
                for at in range(0, len(batch), 256):
                    rows = batch.slice(at, 256)
                    found = [old + search.leaks(folded(t.as_py())) for old, t in zip(rows.column("leaks").to_pylist(), rows.column("text"))]
                    yield rows.set_column(place, "leaks", pa.array(found, _KIND))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, start, edits) of every benchmark item found in a document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
