"""The trie equals one that is built turn by turn in plain Python; all turns are made up."""

from __future__ import annotations

import hashlib
import random

from starmart.llm import prefix_trie


def by_hand(rows, conv_ids):
    convs = {c: [] for c in conv_ids if c is not None}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for path, held in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(len(convs[c]) == len(p) and not any(q[: len(p)] == p and len(q) > len(p) for q in below) for p in below for c in members[p][:1] if max(len(convs[m]) for m in members[p]) == len(p))
        again = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(held) if len(convs[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.add((min(held), len(path), parent, len(held), len(children), leaves, again, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_equals_a_trie_built_by_hand(spark):
    rng = random.Random(2)
    rows = []
    for c in range(120):
        n = rng.choice([0, 1, 2, 3, 7, 8, 9, 17])
        start = rng.randrange(4)
        # Long stretches are shared, so that conversations part at all depths.
        rows += [(c, None if k == 0 else k, ["user", "assistant", None][k % 3], f"turn {k} {'x ' * k}" if rng.random() < 0.93 else rng.choice(["", None, "other words"])) for k in range(start and n)]
    rows += [(200, k, "user", "hot") for k in range(30)] + [(c, k, "user", "hot") for c in range(300, 420) for k in range(10)]
    rows += [(None, 1, "user", "nobody's")]
    ids = [*range(125), None, 3]
    turns = spark.createDataFrame([(*r, "z", 7) for r in rows], "conv_id long, turn long, role string, text string, x string, depth int").repartition(4)
    got = prefix_trie.trie_with_digests(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, ids)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.trie_with_digests(none).count() == 0
    silent = prefix_trie.trie_with_digests(none, spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())]
