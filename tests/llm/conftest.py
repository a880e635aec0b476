"""Tables of small texts that the tests build themselves; all content is made up."""

from __future__ import annotations

import random

import pytest


def invented_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Texts with copies, near copies, shared passages, odd white space, nulls and repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = prose(160), prose(70)
    rows = [(i, "\n".join(prose(rng.randint(1, 60)) for _ in range(rng.randint(1, 6)))) for i in range(40)]
    for i in range(40, 70):
        words = base.split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(i, f"{prose(20)}\n{passage}\n{prose(9)}") for i in range(70, 80)]
    rows += [(80, base), (81, base.upper()), (82, base.replace(" ", "\t\n ")), (83, ""), (84, None), (85, " \n\t"), (86, "one"), (87, "One")]
    rows += [(88, prose(30_000)), (89, "été Ünïcode   naïve 漢字 🙂 " * 20), (80, base), (None, base), (None, None)]
    return rows


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "elsewhere", [1], 0.5) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, keys array<int>, quality_score double").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
