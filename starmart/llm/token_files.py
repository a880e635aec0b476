"""Token ids of a corpus in compressed files that can be read from any place.

The ids of consecutive documents form one stream, cut into blocks of
``BLOCK`` ids. A block stores its smallest id and each id's distance from it
in as many bits as most of the distances need; the few larger ones follow as a
list of exceptions. Behind the blocks lie the index of their first bytes and the
documents' ids and first tokens, so a reader fetches only the blocks it needs.

File layout, little-endian: the blocks; first byte of each block and the end of
the last (u64); first id of each document and the number of ids (u64); doc_id of
each document (i64); whether it has one (u8); then the number of blocks and of documents (u64).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.packing import default_tokenizer
from starmart.llm.storage import documents, saved
from starmart.llm.word_encoder import WordEncoder
from starmart.workspace import work_folder

BLOCK = 4096
#: Share of a block's ids that its width holds; the others are exceptions.
WITHIN_WIDTH = 0.95
#: Ids that are compressed or read at a time, whole blocks.
SPAN = 256 * BLOCK
#: A new file begins after this many ids, so that one file is one bounded piece of work.
FILE_IDS = 1 << 26

#: A block's smallest id, bits for each distance, and number of exceptions.
HEAD = np.dtype([("least", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
EXCEPTION = np.dtype([("place", "<u2"), ("distance", "<u4")])
LANES = 32


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of integers below 2**width as rows of bytes: 32 integers become ``width`` 32-bit words."""
    lanes = values.reshape(-1, LANES)
    words = np.zeros((len(lanes), width), "<u4")
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 32)
        words[:, word] |= lanes[:, lane] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= lanes[:, lane] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1).view(np.uint8)


def _unpacked(data: np.ndarray, width: int) -> np.ndarray:
    """The integers that :func:`_packed` stored, ``BLOCK`` to a row."""
    words = data.view("<u4").reshape(-1, width)
    lanes = np.empty((len(words), LANES), np.uint32)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 32)
        lanes[:, lane] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            lanes[:, lane] |= words[:, word + 1] << np.uint32(32 - shift)
    return (lanes & np.uint32((1 << width) - 1)).reshape(-1, BLOCK)


def compress(ids: np.ndarray) -> list[bytes]:
    """Blocks of an array of 32-bit ids; the last one is filled up with its smallest id."""
    blocks = np.resize(ids, (-(-len(ids) // BLOCK), BLOCK))
    if len(ids) % BLOCK:
        blocks[-1, len(ids) % BLOCK :] = ids[-(len(ids) % BLOCK) :].min()
    least = blocks.min(axis=1)
    distances = blocks - least[:, None]
    most = np.partition(distances, int(BLOCK * WITHIN_WIDTH) - 1, axis=1)[:, int(BLOCK * WITHIN_WIDTH) - 1]
    widths = np.frexp(most.astype(np.float64))[1]
    limits = (np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)
    over = distances > limits[:, None]
    heads = np.zeros(len(blocks), HEAD)
    heads["least"], heads["width"], heads["exceptions"] = least, widths, over.sum(axis=1)
    rows, places = np.nonzero(over)
    exceptions = np.zeros(len(rows), EXCEPTION)
    exceptions["place"], exceptions["distance"] = places, distances[rows, places]
    listed = np.split(exceptions, np.cumsum(heads["exceptions"], dtype=np.int64)[:-1])
    kept = distances & limits.astype(np.uint32)[:, None]
    out = [b""] * len(blocks)
    for width in np.unique(widths):
        same = np.flatnonzero(widths == width)
        for k, data in zip(same, _packed(kept[same], int(width))):
            out[k] = heads[k].tobytes() + data.tobytes() + listed[k].tobytes()
    return out


def decompress(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in an array of bytes, ``BLOCK`` each."""
    heads = data[starts[:, None] + np.arange(HEAD.itemsize)].reshape(-1).view(HEAD)
    out = np.empty((len(starts), BLOCK), np.uint32)
    sizes = heads["width"].astype(np.int64) * (BLOCK // 8)
    for width in np.unique(heads["width"]):
        same = np.flatnonzero(heads["width"] == width)
        at = starts[same, None] + HEAD.itemsize + np.arange(width * (BLOCK // 8))
        out[same] = _unpacked(data[at].reshape(-1), int(width)) if width else 0
    for k in np.flatnonzero(heads["exceptions"]):
        at = int(starts[k] + HEAD.itemsize + sizes[k])
        exceptions = data[at : at + int(heads["exceptions"][k]) * EXCEPTION.itemsize].view(EXCEPTION)
        out[k, exceptions["place"]] = exceptions["distance"]
    return (out + heads["least"][:, None]).reshape(-1)


@dataclass
class TokenWriter:
    """Writes one file; holds a span of ids and 17 bytes a document."""

    out: BinaryIO
    ids: int = 0
    held: list[bytes] = field(default_factory=list)
    held_ids: int = 0
    blocks: list[int] = field(default_factory=lambda: [0])
    firsts: list[int] = field(default_factory=lambda: [0])
    doc_ids: list[int | None] = field(default_factory=list)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document's little-endian 32-bit ids."""
        self.held.append(ids)
        self.held_ids += len(ids) // 4
        self.ids += len(ids) // 4
        self.firsts.append(self.ids)
        self.doc_ids.append(doc_id)
        if self.held_ids >= SPAN:
            self._write(self.held_ids // BLOCK * BLOCK)

    def _write(self, n: int) -> None:
        joined = np.frombuffer(b"".join(self.held), "<u4")
        for first in range(0, n, SPAN):
            for block in compress(joined[first : min(first + SPAN, n)]):
                self.out.write(block)
                self.blocks.append(self.blocks[-1] + len(block))
        self.held, self.held_ids = [joined[n:].tobytes()], len(joined) - n

    def close(self) -> None:
        """Write what is held, and the index."""
        if self.held_ids:
            self._write(self.held_ids)
        known = np.array([i is not None for i in self.doc_ids], "u1")
        parts = [
            np.array(self.blocks, "<u8"),
            np.array(self.firsts, "<u8"),
            np.array([i or 0 for i in self.doc_ids], "<i8"),
            known,
            np.array([len(self.blocks) - 1, len(known)], "<u8"),
        ]
        self.out.write(b"".join(p.tobytes() for p in parts))
        self.out.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, files: FileSystem, path: str):
        self.source = files.open_input_file(path)
        end = self.source.size() - 16
        blocks, docs = (int(n) for n in np.frombuffer(self.source.read_at(16, end), "<u8"))
        size = 8 * (blocks + 1) + 8 * (docs + 1) + 9 * docs
        index = self.source.read_at(size, end - size)
        self.blocks = np.frombuffer(index, "<u8", blocks + 1).astype(np.int64)
        self.firsts = np.frombuffer(index, "<u8", docs + 1, 8 * (blocks + 1)).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 8 * (blocks + docs + 2))
        self.known = np.frombuffer(index, "u1", docs, size - docs).astype(bool)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The file's ids [first, last), from the blocks that hold them."""
        if first >= last:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, (last - 1) // BLOCK + 1
        data = np.frombuffer(self.source.read_at(int(self.blocks[b] - self.blocks[a]), int(self.blocks[a])), np.uint8)
        return decompress(data, self.blocks[a:b] - self.blocks[a])[first - a * BLOCK : last - a * BLOCK]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the ids of every row of ``docs`` (doc_id, text) under ``folder``, by ascending doc_id.

    Returns a row for each file: (file, part, number, documents, ids); files are
    in order of ``part`` and ``number``. ``end_id`` follows each document. A null
    text is an empty one, rows without a doc_id come first, and rows that share one
    are all written. Other columns are ignored. ``folder`` must be one that all
    executors reach, ``tokenizer`` a file that they can read. A repeated task writes
    new files, and only those of finished tasks are named in the result.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        encoder, part, names, counts = WordEncoder.shared(tokenizer), TaskContext.get().partitionId(), [], []
        writer = None

        def close() -> None:
            writer.close()
            counts.append((len(writer.doc_ids), writer.ids))

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, last, found in encoder.encode_column(batch.column("text")):
                for doc_id, ids in zip(doc_ids[first:last], found):
                    if writer is None:
                        names.append(f"tokens-{uuid.uuid4().hex}.pfor")
                        writer = TokenWriter(files.open_output_stream(f"{root}/{names[-1]}", compression=None))
                    writer.add(doc_id, ids + end)
                    if writer.ids >= FILE_IDS:
                        close()
                        writer = None
        if writer is not None:
            close()
        yield pa.record_batch(
            [
                pa.array(names, pa.string()),
                pa.array([part] * len(names), pa.int32()),
                pa.array(range(len(names)), pa.int32()),
                pa.array([n for n, _ in counts], pa.int64()),
                pa.array([n for _, n in counts], pa.int64()),
            ],
            names=["file", "part", "number", "documents", "ids"],
        )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The row's number lets documents that share a doc_id, or have none, spread over several tasks.
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    ordered = numbered.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    return saved(ordered.mapInArrow(write, "file string, part int, number int, documents long, ids long"), "token_files")


def read_tokens(written: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that :func:`write_tokens` names.

    ``start`` counts the ids of all documents before it over all files, and ``ids``
    are little-endian 32-bit ones. Each task reads whole files, a span at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                source = TokenFile(files, f"{root}/{name}")
                a, n = 0, len(source.doc_ids)
                while a < n:
                    b = max(a + 1, int(np.searchsorted(source.firsts, source.firsts[a] + SPAN, "right")) - 1)
                    bounds = source.firsts[a : b + 1]
                    data = source.ids(int(bounds[0]), int(bounds[-1])).astype("<u4").tobytes()
                    offsets = (4 * (bounds - bounds[0])).tolist()
                    yield pa.record_batch(
                        [
                            pa.array(source.doc_ids[a:b], mask=~source.known[a:b]),
                            pa.array(before + bounds[:-1]),
                            pa.array([data[i:j] for i, j in zip(offsets[:-1], offsets[1:])], pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )
                    a = b

    # One row a file, so the running total is a small table's.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(written.count(), 1), "file").mapInArrow(read, "doc_id long, start long, ids binary")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as token files and read every document back, with a checksum of its ids."""
    folder = work_folder(spark, "tokens")
    written = write_tokens(documents(spark, data_dir), folder, default_tokenizer())
    return read_tokens(written, folder).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
