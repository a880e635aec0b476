"""Compressed token files give back exactly the ids that were written."""

from __future__ import annotations

import collections
import io

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from starmart.llm import token_files
from starmart.llm.packing import default_tokenizer

RNG = np.random.default_rng(5)


@pytest.mark.parametrize(
    "ids",
    [
        RNG.integers(0, 50_000, 3 * token_files.BLOCK + 17),
        np.where(RNG.random(2 * token_files.BLOCK) < 0.04, 2**32 - 1, RNG.integers(7, 9, 2 * token_files.BLOCK)),
        np.full(token_files.BLOCK, 12),
        np.array([2**32 - 1]),
        np.array([0, 2**32 - 1] * 3000),
    ],
    ids=["even", "outliers", "constant", "one", "extremes"],
)
def test_blocks_round_trip(ids):
    ids = ids.astype(np.uint32)
    blocks = token_files.compress(ids)
    starts = np.cumsum([0] + [len(b) for b in blocks])[:-1]
    data = np.frombuffer(b"".join(blocks), np.uint8)
    assert (token_files.decompress(data, starts)[: len(ids)] == ids).all()


def test_outliers_do_not_widen_a_block():
    ids = np.full(token_files.BLOCK, 3, np.uint32)
    ids[::100] = 2**31
    assert len(token_files.compress(ids)[0]) < 8 + 6 * 41 + 1


def test_any_range_can_be_read(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SPAN", 2 * token_files.BLOCK)
    docs = [RNG.integers(0, 40_000, n).astype("<u4") for n in (1, 9000, 0, 25_000, 3)]
    writer = token_files.TokenWriter(io.FileIO(tmp_path / "x", "w"))
    for k, ids in enumerate(docs):
        writer.add(None if k == 1 else k, ids.tobytes())
    writer.close()
    source, every = token_files.TokenFile(LocalFileSystem(), str(tmp_path / "x")), np.concatenate(docs)
    for first, last in [(0, len(every)), (4095, 4097), (8192, 12288), (len(every) - 1, len(every)), (5, 5)]:
        assert (source.ids(first, last) == every[first:last]).all()
    assert source.known.tolist() == [True, False, True, True, True]


def test_corpus_round_trip(docs, texts, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 20_000)
    written = token_files.write_tokens(docs, f"file://{tmp_path}/a", default_tokenizer())
    got = token_files.read_tokens(written, f"file://{tmp_path}/a").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
    assert collections.Counter((r.doc_id, bytes(r.ids)) for r in got) == collections.Counter((i, ids(t)) for i, t in texts)
    at, last = 0, -1
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at and (r.doc_id if r.doc_id is not None else -1) >= last
        at, last = at + len(r.ids) // 4, r.doc_id if r.doc_id is not None else -1
    nothing = token_files.write_tokens(no_docs, f"file://{tmp_path}/b", default_tokenizer())
    assert token_files.read_tokens(nothing, f"file://{tmp_path}/b").count() == 0
