"""Repair the turn order of chats at least cost and render them for training.

A legal chat is an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Dynamic programming over this automaton
picks the cheapest way to make each conversation legal: join a turn to the one
before it, give it another role, or put empty turns in between.

The turns are sorted over all tasks, so a very long conversation spreads over
several. Each task first sums up its outermost conversations as cost tables
between states; chained, these fix the states at the task borders, after which
every task repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import saved
from starmart.workspace import read_table

ROLES = ["", "system", "user", "assistant"]
#: Other names that chat logs use for the roles.
ALIASES = {"human": "user", "developer": "system", "ai": "assistant", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
MERGE, RELABEL, UNKNOWN_ROLE, INSERT = 1, 2, 1, 3
#: Roles that may follow each state; state 0 is the start.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
STATES = range(4)
FAR = 1e18

_PLACE_BITS = 33
OUTPUT = "conv_id long, turn long, position long, role string, action string, inserted int, rendered string"


def _ways_in(state: int, role: int) -> list[int]:
    """Fewest empty turns to insert after ``state`` before a turn of ``role`` is legal."""
    paths = [(state, [])]
    for at, path in paths:
        if role in NEXT[at]:
            return path
        paths += [(n, [*path, n]) for n in NEXT[at]]
    return []


def _steps() -> list[list[list[tuple[float, bool, list[int]]]]]:
    """[observed role][state before][state after] -> cost, whether it merges, inserted roles."""
    table = []
    for seen in STATES:
        label = [0 if seen == q else RELABEL if seen else UNKNOWN_ROLE for q in STATES]
        rows = []
        for s in STATES:
            row = [(FAR, False, [])]
            for q in (1, 2, 3):
                if q == 1 and s:
                    opened = (FAR, False, [])
                else:
                    path = _ways_in(s, q)
                    opened = (label[q] + INSERT * len(path), False, path)
                row.append(min(opened, (label[q] + MERGE, True, []) if q == s else opened, key=lambda x: x[0]))
            rows.append(row)
        table.append(rows)
    return table


STEPS = _steps()
#: Roles to add after the last turn, by state.
TAILS = [[2, 3], [2, 3], [3], []]


def _costs(seen: list[int], entry: int) -> list[float]:
    """Least cost from ``entry`` to each state over the observed roles."""
    cost = [0 if s == entry else FAR for s in STATES]
    for r in seen:
        cost = [min(cost[s] + STEPS[r][s][q][0] for s in STATES) for q in STATES]
    return cost


def best_states(seen: list[int], entry: int = 0, leave: int | None = None) -> list[int]:
    """State after each observed role on the cheapest legal path, starting in ``entry``.

    The path ends in ``leave``, or closes the conversation if that is None.
    Earlier roles in ``ROLES`` win ties.
    """
    cost, back = [0 if s == entry else FAR for s in STATES], []
    for r in seen:
        best = [min((cost[s] + STEPS[r][s][q][0], s) for s in STATES) for q in STATES]
        cost = [b[0] for b in best]
        back.append([b[1] for b in best])
    at = leave if leave is not None else min(STATES, key=lambda s: cost[s] + INSERT * len(TAILS[s]))
    path = []
    for step in reversed(back):
        path.append(at)
        at = step[at]
    return path[::-1]


def _role_number(role: str | None) -> int:
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES else 0


def _opened(role: int, text: str = "") -> str:
    return f"<|{ROLES[role]}|>\n{text}"


END = "<|end|>\n"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[tuple]]]:
    """(part, conv_id, rows) of consecutive rows of one conversation in one part."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:2] != key:
                if rows:
                    yield *key, rows
                key, rows = row[:2], []
            rows.append(row[2:])
    if rows:
        yield *key, rows


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last conversation of each part with their cost tables."""
    part, ends = None, []

    def row() -> pa.RecordBatch:
        kept = ends if len(ends) == 1 else [ends[0], ends[-1]]
        tables = [[c for entry in STATES for c in _costs(seen, entry)] for _, seen in kept]
        return pa.record_batch(
            [pa.array([part] * len(kept), pa.int64()), pa.array(range(len(kept)), pa.int32()), pa.array([c for c, _ in kept], pa.int64()), pa.array(tables, pa.list_(pa.float64()))],
            names=["part", "side", "conv_id", "costs"],
        )

    for at, conv, rows in _segments(batches):
        if at != part and ends:
            yield row()
            ends = []
        part = at
        ends = [*ends[:1], (conv, [_role_number(r[1]) for r in rows])]
    if ends:
        yield row()


def _borders(summaries: list) -> dict[int, list[int | None]]:
    """State in which each part's first conversation enters and its last one leaves."""
    borders: dict[int, list[int | None]] = {s.part: [0, None] for s in summaries}
    chain: list = []

    def settle() -> None:
        """Fix the cheapest states between the parts of one conversation."""
        cost, back = [0, FAR, FAR, FAR], []
        for s in chain:
            best = [min((cost[a] + s.costs[4 * a + b], a) for a in STATES) for b in STATES]
            cost, back = [b[0] for b in best], [*back, [b[1] for b in best]]
        at = min(STATES, key=lambda s: cost[s] + INSERT * len(TAILS[s]))
        for k in range(len(chain) - 1, 0, -1):
            at = back[k][at]
            borders[chain[k].part][0] = at
            borders[chain[k - 1].part][1] = at

    for s in sorted(summaries, key=lambda s: (s.part, s.side)):
        if chain and (s.side or s.conv_id != chain[-1].conv_id):
            settle()
            chain = []
        chain.append(s)
    if chain:
        settle()
    return borders


def repaired_chats(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) in its repaired, rendered form.

    One row a turn: the role it ends up with, the action (keep, relabel, merge),
    the number of empty turns put before or, in a last row, after it, and
    ``rendered``, its part of the training text. Joined by ``position``, the
    parts of a conversation are its full text. Turns are ordered by turn number,
    nulls first. Rows equal in all four columns are copies and count once. Null
    texts are empty; unknown and null roles take whichever role fits. Rows
    without a conv_id are treated as one conversation. Other columns are ignored.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    tie = F.xxhash64("role", "text")
    ordered = turns.withColumn("tie", tie).repartitionByRange("conv_id", "turn", "tie").sortWithinPartitions("conv_id", "turn", "tie")
    ordered = saved(ordered.drop("tie").withColumn("position", F.monotonically_increasing_id()), "role_repair")
    parts = ordered.withColumn("part", F.shiftright("position", _PLACE_BITS))
    parts = parts.select("part", "conv_id", "position", "role", "turn", "text")
    dealt = parts.select("part", "conv_id", "position", "role").repartition("part").sortWithinPartitions("part", "position")
    borders = _borders(dealt.mapInArrow(_summaries, "part long, side int, conv_id long, costs array<double>").collect())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("turn", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
            ("action", pa.string()), ("inserted", pa.int32()), ("rendered", pa.string()),
        ])
        waiting = None

        def done(part: int, conv: int | None, rows: list[tuple], first: bool, last: bool) -> pa.RecordBatch:
            state = borders[part][0] if first else 0
            leave = borders[part][1] if last else None
            seen = [_role_number(r[1]) for r in rows]
            out = []
            for (position, _, turn, text), r, q in zip(rows, seen, best_states(seen, state, leave)):
                _, merged, path = STEPS[r][state][q]
                text = (text or "").replace("<|", "< |")
                if merged:
                    rendered = "\n" + text
                else:
                    rendered = (END if state else "") + "".join(_opened(p) + END for p in path) + _opened(q, text)
                action = "merge" if merged else "keep" if r == q else "relabel"
                out.append([conv, turn, position, ROLES[q], action, len(path), rendered])
                state = q
            if leave is None:
                out[-1][5] += len(TAILS[state])
                out[-1][6] += END + "".join(_opened(p) + END for p in TAILS[state])
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        before = None
        for segment in _segments(batches):
            if waiting:
                yield done(*waiting, waiting[0] != before, segment[0] != waiting[0])
                before = waiting[0]
            waiting = segment
        if waiting:
            yield done(*waiting, waiting[0] != before, True)

    return parts.repartition("part").sortWithinPartitions("part", "position").mapInArrow(repair, OUTPUT)


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return repaired_chats(read_table(spark, data_dir, "conversations"))
