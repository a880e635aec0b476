"""Exact round trips: packing, archives, benchmark search, chats and fingerprints."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import benchmark_leaks, capture_index, packing, role_repair, spot_signatures


def test_packing_holds_every_token_once(docs, texts, no_docs):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, packing.default_tokenizer(), size=512).collect():
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    want = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for i, t in texts if i not in (None, 80)}
    assert {i: b"".join(x for _, x in sorted(pieces[i])) for i in want} == want
    assert packing.pack_documents(no_docs, packing.default_tokenizer()).count() == 0


def test_pack_leaves_little_room():
    lengths = [random.Random(4).randint(1, 900) for _ in range(2000)]
    sequences = packing.pack(lengths, 512)
    assert len(sequences) <= sum(lengths) / 512 * 1.01 + 1
    held = collections.Counter()
    for k, start, n in itertools.chain(*sequences):
        assert n > 0
        held.update((k, at) for at in range(start, start + n))
    assert len(held) == sum(lengths) and set(held.values()) == {1}


def test_archived_pages_come_back(spark, tmp_path):
    rows = [(i, f"http://a{i % 7}.example.org/p?q={i % 5}#x", f"page {i % 11}") for i in range(60)]
    rows += [(100, None, None), (101, "", ""), (102, 'http://x/"\n\\é', "é" * 50_000), (None, "http://y/", "page 1"), (None, "http://z/", "alone")]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, key string")
    folder = f"file://{tmp_path}"
    captures = capture_index.write_archives(pages, f"{folder}/warc")
    index = capture_index.build_index(captures, f"{folder}/index", block_lines=4)
    got = capture_index.read_records(capture_index.find_captures(index, captures.select("key")), f"{folder}/warc").collect()
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    want = collections.Counter()
    for i, url, html in rows:
        data, stored = (html or "").encode(), largest[html or ""]
        refers = None if i == stored or stored < 0 else stored
        want[url or "", i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers] += 1
    assert collections.Counter(tuple(r)[:6] for r in got) == want
    one = spark.createDataFrame([(capture_index.url_key("http://a3.example.org/p?q=1"),), ("nowhere",), (None,)], "key string")
    assert {r.page_id for r in capture_index.find_captures(index, one).collect()} == {i for i, u, _ in rows[:60] if "a3" in u and "q=1" in u}
    none = capture_index.write_archives(pages.where("false"), f"{folder}/none")
    assert capture_index.find_captures(capture_index.build_index(none, f"{folder}/no"), one).count() == 0


def plain_distance(item: str, text: str) -> int:
    """Least edit distance of ``item`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edit_distance_against_the_plain_table():
    rng = random.Random(6)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 40))
        match = benchmark_leaks.best_match(item, text, len(item))
        assert match[1] == plain_distance(item, text)


def test_leaks_are_found_with_edits(spark, docs, texts):
    item = " ".join(texts[0][1].split())[:40] + " a question made up for this test, long enough to allow a few edits"
    changed = item.replace("question", "qestion").replace("enough", "enoughh")
    rows = [(1, f"before {item.upper()} after", [0]), (2, changed.replace(" ", "\n"), [0]), (3, item[: len(item) // 2], [0]), (4, None, [0]), (5, "", [0])]
    table = spark.createDataFrame(rows, "doc_id long, text string, leaks array<int>")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "short"), (None, item)], "item_id long, text string")
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in benchmark_leaks.with_leaks(table, benchmark).collect()}
    assert got == {1: [(7, 0)], 2: [(7, 2)], 3: [], 4: [], 5: []}
    assert {len(r.leaks) for r in benchmark_leaks.with_leaks(docs, benchmark.where("false")).collect()} == {0}


def test_short_items_leak_as_whole_words(spark):
    # Made-up questions, one of them long enough for an edit if it were not short.
    benchmark = spark.createDataFrame([(1, "What is 2+2?"), (2, "name a red fruit"), (3, " ")], "item_id long, text string")
    rows = [(1, "Q: what  is 2+2? Name a red fruit"), (2, "somewhat is 2+2? name a red fruits"), (3, "name a rd fruit"), (4, "surname a red fruit, name a red fruit.")]
    got = benchmark_leaks.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: [tuple(x) for x in r.leaks] for r in got} == {1: [(1, 3, 0), (2, 16, 0)], 2: [], 3: [], 4: [(2, 21, 0)]}


LEGAL = re.compile(r"(<\|system\|>\n[^<]*<\|end\|>\n)?(<\|user\|>\n[^<]*<\|end\|>\n<\|assistant\|>\n[^<]*<\|end\|>\n)+")


def test_chats_become_legal_at_least_cost(spark):
    rng = random.Random(8)
    # Made-up turns with missing, unknown and misplaced roles; conversation 0 is much longer than the others.
    rows = [(c, t, rng.choice(["user", "assistant", "system", "human", "?", None]), f"t{c}.{t}") for c in range(30) for t in range(400 if c == 0 else rng.randint(1, 6))]
    rows += [(31, None, None, None), (31, 0, "user", None), (31, 0, "user", None), (None, 1, "user", "a < b")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, position int").repartition(7)
    chats, costs = collections.defaultdict(str), collections.Counter()
    for r in sorted(role_repair.repaired_chats(turns).collect(), key=lambda r: r.position):
        chats[r.conv_id] += r.rendered
        costs[r.conv_id] += r.inserted
    assert set(chats) == {r[0] for r in rows}
    assert all(LEGAL.fullmatch(c.replace("a < b", "a b")) for c in chats.values())
    assert all(f"t{c}.{t}" in chats[c] for c, t, _, text in rows if text and c is not None)
    assert role_repair.repaired_chats(turns.where("false")).count() == 0


@pytest.mark.parametrize("seen", list(itertools.product(range(4), repeat=3)))
def test_best_path_is_the_cheapest_of_all(seen):
    def cost(path, state=0):
        total = 0
        for r, q in zip(seen, path):
            total += role_repair.STEPS[r][state][q][0]
            state = q
        return total + role_repair.INSERT * len(role_repair.TAILS[state])

    assert cost(role_repair.best_states(list(seen))) == min(map(cost, itertools.product((1, 2, 3), repeat=3)))


def test_fingerprints_cover_texts_without_common_words():
    # Made-up words of no language, and an ending in English.
    words = [f"zq{k}x" for k in range(90)]
    text, other = " ".join(words), " ".join(words[:2] + [w[::-1] for w in words[2:]])
    edited = " ".join(words[:60]) + " and the rest of it is in a language that has been on the list for long"
    prints = spot_signatures.fingerprints(pa.array([text, other, edited, "zq0x zq1x zq2x", "zq0x zq1x zq3x"]))
    likeness = lambda a, b: spot_signatures._likeness(*(spot_signatures._slots(pd.Series([prints[k]])) for k in (a, b)))[0]
    assert int(prints[0][:8], 16) == len(words) - 1
    assert likeness(0, 1) < 0.2
    assert 0.4 < likeness(0, 2) < 0.8
    assert prints[3] != prints[4]


def test_fingerprints_group_near_copies(docs, texts, no_docs):
    prints = spot_signatures.with_fingerprints(docs.select("doc_id", "text"), {"text": "fingerprint"})
    by_text = collections.defaultdict(set)
    for r in prints.where("doc_id is not null").collect():
        by_text[next(t for i, t in texts if i == r.doc_id)].add(r.fingerprint)
    assert by_text.pop(None) == by_text.pop("") == by_text.pop(" \n\t")
    assert all(len(p) == 1 for p in by_text.values())
    groups = {r.doc_id: r.group_id for r in spot_signatures.similar_fingerprints(prints).collect()}
    assert groups[81] == groups[80] == groups[82] < 80 and groups[83] == 83 and groups[1] == 1
    assert spot_signatures.with_fingerprints(no_docs, {"text": "fingerprint"}).count() == 0
