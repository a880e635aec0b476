"""Pack tokenised documents into training sequences of fixed length.

First-fit decreasing within random groups of documents: a document's full
sequences are cut off first, the remainders of a group are placed longest
first, each in the first bin with room, which a tournament tree over the bins'
free space finds in logarithmic time. The emptiest bins are then cut up to
fill the gaps that are left in the others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import documents
from starmart.llm.word_encoder import WordEncoder

#: Documents and tokens that are packed together at most; one document may exceed the tokens.
GROUP_DOCUMENTS = 4096
GROUP_TOKENS = 1 << 23
#: Pieces cut to fill a gap are no shorter.
LEAST_PIECE = 16


class FreeSpace:
    """Tournament tree over bins: each node holds the most free space below it."""

    def __init__(self, bins: int, space: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [space] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first bin that has it free; there always is one."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        found = node - self.leaves
        self.most[node] -= length
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found


def used(pieces: list[tuple[int, int, int]]) -> int:
    """Tokens in a bin."""
    return sum(n for _, _, n in pieces)


def pack(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token once."""
    full = [[(k, at, size)] for k, n in enumerate(lengths) for at in range(0, n - size + 1, size)]
    rest = sorted(((n % size, k) for k, n in enumerate(lengths) if n % size), key=lambda x: (-x[0], x[1]))
    free = FreeSpace(len(rest), size)
    bins: list[list[tuple[int, int, int]]] = []
    for n, k in rest:
        at = free.place(n)
        if at == len(bins):
            bins.append([])
        bins[at].append((k, lengths[k] - n, n))
    bins.sort(key=used)
    gaps = [[size - used(b), b] for b in bins]
    low, high = 0, len(bins) - 1
    room = sum(g for g, _ in gaps if g >= LEAST_PIECE)
    # The emptiest bin is dissolved while the gaps of fuller ones can take all of it.
    while low < high:
        gap, pieces = gaps[low]
        room -= gap if gap >= LEAST_PIECE else 0
        if room < used(pieces) + LEAST_PIECE * (high - low):
            break
        while pieces:
            k, start, n = pieces.pop()
            while n:
                while gaps[high][0] < LEAST_PIECE:
                    high -= 1
                target = gaps[high]
                take = min(n, target[0])
                if n - take and n - take < LEAST_PIECE:
                    take = max(take - LEAST_PIECE, 1)
                target[1].append((k, start, take))
                target[0] -= take
                room -= take + (target[0] if target[0] < LEAST_PIECE else 0)
                start, n = start + take, n - take
        low += 1
    return full + [b for _, b in gaps if b]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 4096, seed: int = 0) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text), packed into sequences of ``size`` tokens at most.

    Each document's tokens, with ``end_id`` behind them, lie in one or more
    pieces: (doc_id, start, length, ids, doc_tokens, sequence_id, offset), where
    ``ids`` are little-endian 32-bit ids. A null text counts as empty and is
    ``end_id`` alone. Rows that share a doc_id, or have none, are packed one by
    one. ``tokenizer`` is a tokenizer file that every executor can read. Other
    columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for batch in batches:
            for first, last, found in encoder.encode_column(batch.column("text")):
                ids = [x + end for x in found]
                yield pa.record_batch([batch.column("doc_id")[first:last], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    def packed(held: list[tuple], base: int) -> tuple[pa.RecordBatch, int]:
        columns: list[list] = [[] for _ in range(7)]
        sequences = pack([len(ids) // 4 for _, ids in held], size)
        for number, pieces in enumerate(sequences, base):
            offset = 0
            for k, start, n in pieces:
                doc_id, ids = held[k]
                row = (doc_id, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, number, offset)
                for column, value in zip(columns, row):
                    column.append(value)
                offset += n
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names), base + len(sequences)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, tokens = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                held.append((doc_id, ids.as_py()))
                tokens += len(held[-1][1]) // 4
                if len(held) >= GROUP_DOCUMENTS or tokens >= GROUP_TOKENS:
                    rows, number = packed(held, number)
                    yield rows
                    held, tokens = [], 0
        if held:
            yield packed(held, number)[0]

    # A hash of the document deals the groups out at random, yet the same way if a task is repeated.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = docs.mapInArrow(encode, "doc_id long, ids binary").withColumn("deal", F.xxhash64("doc_id", F.crc32("ids"), F.lit(seed)))
    dealt = ids.repartition("deal").sortWithinPartitions("deal").select("doc_id", "ids")
    return dealt.mapInArrow(
        fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(documents(spark, data_dir), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
