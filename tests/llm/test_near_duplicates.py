"""Similarity joins and repeat removal against brute force over all pairs."""

from __future__ import annotations

import collections
import random
import re

import pytest

from corpus_pipeline import drop_repeated_lines
from starmart.llm.line_dedup import _line_tokens, without_repeated_lines
from starmart.llm.repeated_passages import without_repeated_passages
from starmart.llm.shingle_join import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent, block_bytes", [(3, 90, 1 << 26), (5, 80, 1 << 26), (5, 80, 20_000)])
def test_groups_equal_those_of_all_pairs(docs, texts, size, percent, block_bytes):
    rows = [(i, shingle_set(t, size)) for i, t in texts]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    known = [(i, s) for i, s in rows if i is not None and s]
    for k, (i, a) in enumerate(known):
        for j, b in known[:k]:
            if 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    got = similar_documents(docs, size, percent, block_bytes).collect()
    want = [(i, len(s), None if i is None else root(i)) for i, s in rows]
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)


def test_no_documents_have_no_groups(no_docs):
    assert similar_documents(no_docs).count() == 0


def test_passages_go_where_an_earlier_document_has_them(docs, texts):
    words = [(i, (t or "").encode().split()) for i, t in texts]
    first: dict = {}
    for i, w in sorted((x for x in words if x[0] is not None), key=lambda x: x[0]):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    want = collections.Counter()
    for i, w in words:
        keep = [True] * len(w)
        for k in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[k : k + 50])] < i:
                keep[k : k + 50] = [False] * 50
        want[i, len(w), b" ".join(x for x, k in zip(w, keep) if k).decode()] += 1
    got = without_repeated_passages(docs).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.kept) for r in got) == want
    assert all(sum(s.n_words for s in r.repeats) == r.n_words - len(r.kept.split(" ") if r.kept else []) for r in got)
    assert without_repeated_passages(docs.where("false")).count() == 0


def test_lines_go_where_an_earlier_line_is_similar(spark, texts):
    rows = sorted({(i, t) for i, t in texts if i is not None and i != 89}, key=lambda r: r[0])
    seen: list[set] = []
    want = {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = [w for w in re.split("[ \t\x0b\f\r]+", line.lower()) if w]
            tokens = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
            if not any(tokens and 100 * len(tokens & s) >= 80 * len(tokens | s) for s in seen):
                kept.append(line)
            seen.append(tokens)
        want[i] = None if text is None else "\n".join(kept)
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string")
    got = without_repeated_lines(table)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert without_repeated_lines(table.where("false")).count() == 0


@pytest.mark.parametrize("percent", [80, 90, 60])
def test_lines_of_few_tokens_against_all_earlier_ones(spark, percent):
    rng = random.Random(percent)
    templates = [[f"w{rng.randrange(30)}" for _ in range(rng.randint(5, 16))] for _ in range(25)]
    lines = []
    for _ in range(900):
        words = list(rng.choice(templates))
        for _ in range(rng.randint(0, 2)):
            words = rng.choice([words[1:], words[:-1], [*words, "more"], words[:-1] + [f"v{rng.randrange(50)}"], words[3:] + words[:3]])
        lines.append(words)
    tokens = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in lines]
    similar = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    want = {i for i, t in enumerate(tokens) if any(similar(t, s) for s in tokens[:i])}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines)], "doc_id long, text string").repartition(3)
    assert {r.doc_id for r in without_repeated_lines(docs, percent).collect() if r.n_removed} == want


def test_short_lines_go_when_repeated_and_copies_leave_no_stub(spark):
    # Made-up pages: a copy with other case and spacing, and one with a line of its own.
    page = "Contact us\n\nHome\nfive words make one shingle"
    rows = [(1, page), (2, page.upper().replace(" ", "  ")), (3, f"{page}\nHome page\nus contact"), (4, "\n \n")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(docs).collect()}
    assert got == {1: (page, 0), 2: ("", 3), 3: ("\nHome page\nus contact", 3), 4: ("\n \n", 0)}
    assert sorted(r.doc_id for r in drop_repeated_lines(spark, docs, "").collect()) == [1, 3, 4]


def test_each_text_is_split_into_lines_once(docs):
    plan = _line_tokens(docs, 8)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(text") == 1


def test_words_are_not_split_again_for_every_shingle(docs):
    plan = _line_tokens(docs, 8)._jdf.queryExecution().optimizedPlan().toString()
    # Once each for the tokens, for those of short lines, and for whether a line has words and their hash.
    assert plan.count("split(line") <= 4


def test_line_removal_keeps_every_row(docs, texts):
    got = without_repeated_lines(docs).collect()
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(i for i, _ in texts)
    assert [r.n_lines for r in got if r.text is None] == [0, 0]
