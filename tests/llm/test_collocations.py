"""Phrase scores equal those of a count over all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm import collocations


def by_hand(rows, longest, least, covered, best):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: c for p, c in f.items() if len(p) > 2 and c >= least}
    dropped = {
        (lang, *words[i : i + k])
        for (lang, *words), c in found.items()
        for k in range(2, len(words))
        for i in range(len(words) - k + 1)
        if 100 * c >= covered * f[(lang, *words[i : i + k])]
    }
    rows = {}
    for (lang, *words), a in found.items():
        if (lang, *words) not in dropped:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, p.decode(), -a, l, r, n[lang], -score)
        for lang, every in rows.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(every)[:best], 1)
    }


@pytest.mark.parametrize("longest,least,best", [(3, 10, 2000), (3, 3, 7), (4, 2, 50), (2, 2, 2000)])
def test_equals_a_count_of_all_phrases(spark, longest, least, best):
    rng = random.Random(longest)
    vocabulary = ["of", "Of", "the", "é", "É", "漢字", "a b", "x-y", "new", "York", "york", "z\x00"]
    rows = [
        ("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\r\n"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None, "und", ""]))
        for _ in range(150)
    ]
    rows += [(None, "en"), ("", None), ("...", "fr"), ("one", "fr"), ("of the " * 20_000, "en")] + [("one common line of words", "de")] * 40
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, f int").repartition(4)
    got = {tuple(r) for r in collocations.collocations(docs, longest, least, best=best).collect()}
    assert got == by_hand(rows, longest, least, 50, best)


def test_only_phrases_of_frequent_parts_are_counted(spark):
    # Made-up words: all occur once, but for one phrase of three words between them.
    text = " ".join(f"a{n} b{n} new york city" for n in range(500))
    docs = spark.createDataFrame([(text, "en")], "text string, lang string").coalesce(1)
    stored = []

    def save(df):
        stored.append(df.localCheckpoint())
        return stored[-1]

    got = {tuple(r) for r in collocations.count_phrases(docs, save).collect()}
    assert got == {("en", "", 0, 2500), *(("en", p, p.count(" ") + 1, 500) for p in ["new", "york", "city", "new york", "york city", "new york city"])}
    pairs = next(df for df in stored if df.columns == ["w1", "w2", "f"])
    docs = docs.selectExpr("lang", "text", "xxhash64(lang) AS lang_hash")
    counted = docs.mapInArrow(collocations._count_longer(3, collocations._bit_map(pairs, 2)), "w1 long, w2 long, w3 long, f long")
    assert [r.f for r in counted.collect()] == [500]


def test_no_texts(no_docs):
    assert collocations.collocations(no_docs.selectExpr("text", "part as lang")).count() == 0
