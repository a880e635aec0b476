"""A trie of conversations: which of them begin with the same turns, and what storing those once would save.

The ids of a conversation's turns stand in columns, ``SPAN`` turns to a row; a
longer conversation continues in further rows, whose key is the node that the
row before them ends in. One ROLLUP over these columns then groups all prefixes of all
conversations together, and ``grouping_id`` tells their depths.

Sums over a node's subtree are also sums over its conversations, since every
node below it belongs to one of them: to the one with the smallest conv_id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import saved, scratch

SPAN = 8
IDS = [f"t{k}" for k in range(1, SPAN + 1)]
WORD = r"[^\x20\x09-\x0D]+"


def _turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, t, words, before, n_turns, x, y, px, py): each turn in its place.

    ``x`` and ``y`` name the node that the turn leads to, ``px`` and ``py`` its parent:
    sums of hashes of all turns up to there, each with its place.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ids = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(role, text).alias("t"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "t")
    placed = ids.select("*", F.row_number().over(order).alias("depth"), F.count("*").over(whole).cast("int").alias("n_turns"))
    sofar = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    marks = {"x": F.xxhash64("t", "depth").cast("decimal(28,0)"), "y": F.xxhash64("depth", "t").cast("decimal(28,0)")}
    placed = placed.select("*", F.sum("words").over(sofar).alias("through"), *[F.sum(m).over(sofar).alias(c) for c, m in marks.items()])
    parents = [(F.col(c) - m).cast("decimal(38,0)").alias(f"p{c}") for c, m in marks.items()]
    return placed.select("conv_id", "depth", "t", "words", (F.col("through") - F.col("words")).alias("before"), "n_turns", "x", "y", *parents)


def _rows_of_ids(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """(conv_id, n_turns, after, t1, ..): ``SPAN`` turns to a row; ``after`` is the node before them."""
    place = (F.col("depth") - 1) % SPAN
    block = ((F.col("depth") - 1) / SPAN).cast("int").alias("block")
    columns = [F.max(F.when(place == k, F.col("t"))).alias(name) for k, name in enumerate(IDS)]
    starts = [F.max(F.when(place == 0, F.col(c))).alias(c) for c in ("px", "py")]
    rows = turns.groupBy("conv_id", "n_turns", block).agg(*starts, *columns)
    if conv_ids is not None:
        silent = conv_ids.select("conv_id").where("conv_id is not null").distinct().join(turns, "conv_id", "left_anti")
        rows = rows.unionByName(silent.select("conv_id", F.lit(0).alias("n_turns"), F.lit(0).alias("block"), *_root("px", "py")), allowMissingColumns=True)
    return rows.select("conv_id", "n_turns", F.struct("block", "px", "py").alias("after"), *IDS)


def _root(*names: str) -> list[Column]:
    return [F.lit(0).cast("decimal(38,0)").alias(name) for name in names]


def _prefixes(rows: DataFrame, *sums: Column) -> DataFrame:
    """(conv_id, depth, last, ..): each distinct prefix with its smallest conv_id, the most turns of its conversations, and ``sums``."""
    rolled = rows.rollup("after", *IDS).agg(F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("last"), F.grouping_id().alias("summed"), *sums)
    length = (F.lit(SPAN) - F.bit_count("summed")).cast("int")
    found = rolled.withColumn("length", length).withColumn("depth", F.col("after.block") * SPAN + F.col("length"))
    # A row's first node is the last one of the row before it, except for the root; deeper than ``last`` there are no turns.
    return found.where("(length > 0 or depth = 0) and depth <= last").drop("after", "summed", "length", *IDS)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text), and where each conversation ends.

    A node at depth d stands for d turns, equal in role and text, with which its
    ``n_convs`` conversations begin. It is named by the smallest conv_id among them
    and its depth. The nodes are (conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens): ``n_leaves`` counts the nodes without
    children from here on, and ``saved_tokens`` the words that need not be stored
    again from here on if each node's last text is stored once. The ends are (conv_id, node_conv_id, depth).

    Turns are ordered by ``turn``, nulls first; those that share a number have a fixed
    order. Null roles and texts are empty ones. Rows without a conv_id are left out. ``conv_ids``
    may name more conversations, which have no turns and end in the root. Other columns are ignored.
    """
    with scratch(turns.sparkSession, "prefix_trie") as save:
        placed = save(_turns(turns))
        rows = save(_rows_of_ids(placed, conv_ids))
        own = _prefixes(rows).groupBy("conv_id").agg(F.min("depth").alias("own"), F.max(F.col("last") == F.col("depth")).alias("leaf"))
        own = save(own)
        shared = F.sum(F.when(F.col("own").isNull() | (F.col("depth") < F.col("own")), F.col("words")).otherwise(0)).alias("shared")
        shared = save(placed.join(own, "conv_id", "left").groupBy("conv_id").agg(shared))
        told = rows.join(own, "conv_id", "left").join(shared, "conv_id", "left")
        told = told.select(*rows.columns, F.coalesce("shared", F.lit(0)).alias("shared"), F.coalesce(F.col("leaf").cast("int"), F.lit(0)).alias("leaf"))
        nodes = _prefixes(told, F.count("*").alias("n_convs"), F.sum("shared").alias("all_shared"), F.sum("leaf").alias("n_leaves"))
        paths = placed.select("conv_id", "depth", "before", "x", "y", "px", "py")
        nodes = nodes.join(paths, ["conv_id", "depth"], "left").join(shared, "conv_id", "left")
        zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("before", "shared", "x", "y")}
        again = F.col("all_shared") - zero["shared"] - (F.col("n_convs") - 1) * zero["before"]
        nodes = save(nodes.select("conv_id", "depth", "n_convs", "n_leaves", again.alias("saved_tokens"), *[zero[c].cast("decimal(38,0)").alias(c) for c in "xy"], "px", "py"))

        parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
        linked = save(nodes.join(parents, ["depth", "px", "py"], "left"))
        children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
        result = linked.join(children, ["conv_id", "depth"], "left").select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        )

        ends = placed.where("depth = n_turns").select("conv_id", "depth", "x", "y")
        silent = rows.where("n_turns = 0").select("conv_id", F.lit(0).alias("depth"), *_root("x", "y"))
        named = nodes.select(F.col("conv_id").alias("node_conv_id"), "depth", "x", "y")
        ends = ends.unionByName(silent).join(named, ["depth", "x", "y"]).select("conv_id", "node_conv_id", F.col("depth").cast("long").alias("depth"))
        return saved(result, "prefix_trie"), saved(ends, "prefix_trie_ends")


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): for each node where conversations end, SHA-256 over their ids, ascending and comma-joined.

    The ids of a node pass through its task one by one and are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for conv_id, *key in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "node_conv_id", "depth"))):
                if key != node:
                    if node:
                        done.append((*node, total.hexdigest()))
                    node, total = key, hashlib.sha256(str(conv_id).encode())
                else:
                    total.update(f",{conv_id}".encode())
            yield rows(done)
        if node:
            yield rows([(*node, total.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.record_batch([pa.array([r[k] for r in done], t) for k, t in enumerate(kinds)], names=["conv_id", "depth", "ends_sha256"])

    ends = ends.select(F.col("conv_id").cast("long"), F.col("node_conv_id").cast("long"), F.col("depth").cast("long"))
    ordered = ends.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "conv_id")
    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def trie_with_digests(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end in it."""
    nodes, ends = prefix_trie(turns, conv_ids)
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(end_digests(ends), ["conv_id", "depth"], "left").select(*nodes.columns, F.coalesce("ends_sha256", none).alias("ends_sha256"))
