"""Conversation prefix trie: the beginnings that conversations share.

A node is a sequence of turns with which some conversation begins, from the root
without turns to whole conversations. Sorted, all conversations that share a
beginning stand side by side, and how many turns neighbours share is all there
is to know of the trie's shape. Conversations are sorted across tasks; each task
treats the links between its neighbours as edges and joins them by union-find,
the deepest first: every merge makes a branching node, and nodes between two
branchings have the same members.

Nodes on a border between tasks have members on both sides. Each task knows how
many turns its first and last conversations share with the ones beyond, counts a
node's children and leaves only where they begin, and hands such nodes on in
contracted form: sums that merge by adding up.

Equal conversations are one row from the start, so that a conversation held by a
third of all counts as one. Turns are told apart by 128-bit hashes.

Defined cases: a null role or text is empty; turns are ordered by turn (null
first), role and hash; repeated rows are turns of their own; conversations
without turns belong to the root if they are named; rows without a conv_id make
one conversation; an empty table gives no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.storage import stored

#: Bytes of turn hashes that one task sorts out.
PART_BYTES = 16 << 20
_TURN = 16  # bytes of a turn's hash

#: Stands for a missing conv_id: the greatest number, so that others come first.
_NO_ID = (1 << 63) - 1

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, sequence binary, node binary, parent binary"
)


def _shared(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the next one."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(row)) - starts[row]
    ends = depth >= np.append(sizes[1:], 0)[row]
    other = np.where(ends, 0, np.append(starts[1:], 0)[row] + depth)
    differs = ends | (hashes != hashes[other]).any(axis=1)
    first = sizes.copy()
    np.minimum.at(first, row[differs], depth[differs])
    return first[:-1]


def _merge(sizes: np.ndarray, shared: np.ndarray, least: np.ndarray) -> pa.Table:
    """The ends of sorted sequences and all their branchings, as nodes: depth,
    number of the node ``above`` (-1 above the top), first and last sequence,
    children, smallest conv_id."""
    n = len(sizes)
    depth, low, high, smallest = sizes.tolist(), list(range(n)), list(range(n)), least.tolist()
    above, children = [-1] * n, [0] * n
    root, top = list(range(n)), list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for edge in np.argsort(-shared, kind="stable").tolist():
        # Links of one depth come from left to right: what follows is still deeper.
        a, b, node = find(edge), edge + 1, top[find(edge)]
        if depth[node] != shared[edge]:
            above[node] = len(depth)
            for column, value in (
                (depth, int(shared[edge])), (low, low[node]), (high, 0), (smallest, smallest[node]), (above, -1), (children, 1)
            ):
                column.append(value)
            node = len(depth) - 1
        other = top[b]
        above[other], high[node] = node, high[other]
        smallest[node] = min(smallest[node], smallest[other])
        children[node] += 1
        root[b], top[a] = a, node
    names = ["depth", "above", "low", "high", "children", "smallest"]
    return pa.table([pa.array(c, pa.int64()) for c in (depth, above, low, high, children, smallest)], names=names)


def _border(one: bytes | None, other: bytes | None) -> int:
    """How many turns two sequences share; -1 if one of them doesn't exist."""
    if one is None or other is None:
        return -1
    n = min(len(one), len(other)) // _TURN
    a, b = (np.frombuffer(x[: n * _TURN], dtype="<u8").reshape(-1, 2) for x in (one, other))
    differs = np.flatnonzero((a != b).any(axis=1))
    return int(differs[0]) if len(differs) else n


def _names(key: bytes, deepest: int) -> list[bytes]:
    """Names of the nodes on the way to ``key``, down to a depth."""
    digest, names = hashlib.md5(), []
    for d in range(deepest + 1):
        names.append(digest.digest())
        digest.update(key[d * _TURN : (d + 1) * _TURN])
    return names


def _nodes(rows: pa.Table, beyond: pa.Table) -> pa.Table:
    """All nodes of one part's sequences. Those with members beyond it have a
    name, and sums that are to be merged."""
    rows = rows.sort_by("turns")
    keys, last = rows["turns"].to_pylist(), len(rows) - 1
    counts = rows["n"].to_numpy()
    sizes = np.array([len(k) // _TURN for k in keys])
    starts = np.cumsum(sizes) - sizes
    upto = np.append(0, np.cumsum(np.array(pa.concat_arrays(rows["chars"].chunks).flatten(), dtype=np.int64)))
    shared = _shared(np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2), starts, sizes)
    before, after = _border(beyond["before"][0].as_py(), keys[0]), _border(keys[-1], beyond["after"][0].as_py())

    merged = _merge(sizes, shared, rows["conv_id"].to_numpy())
    depth, above, low, high, children, smallest = (c.to_numpy() for c in merged.columns)
    above_depth = np.where(above < 0, -1, depth[above])

    # A node for every depth between a branching and the one above it.
    steps = depth - above_depth
    at = np.repeat(np.arange(len(depth)), steps)
    d = np.arange(len(at)) - (np.cumsum(steps) - steps - above_depth - 1)[at]
    lo, hi, deepest = low[at], high[at], d == depth[at]

    def open_ends(first: np.ndarray, final: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (first == 0) & (d <= before) & (d >= 0), (final == last) & (d <= after) & (d >= 0)

    left, right = open_ends(lo, hi, d)
    over = np.where(d == above_depth[at] + 1, above[at], at)
    over_left, over_right = open_ends(low[over], high[over], d - 1)

    def between(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[hi + 1] - total[first]

    # Saved: characters of all members from this depth on, less those of every
    # node below counted once. A node counts where it begins.
    whole = upto[starts + sizes] - upto[starts]
    new = whole - (upto[starts + np.append(max(before, 0), shared)] - upto[starts])
    behind = upto[starts[lo] + np.maximum(d - 1, 0)] - upto[starts[lo]]
    members = between(counts, lo)
    once = between(new, lo + 1) + np.where(left, new[lo], whole[lo] - behind)

    names = _names(keys[0], before), _names(keys[-1], after)

    def named(from_left: np.ndarray, from_right: np.ndarray, d: np.ndarray) -> pa.Array:
        out = [names[0][k] if a else names[1][k] if b else None for a, b, k in zip(from_left, from_right, d.tolist())]
        return pa.array(out, pa.binary())

    digests = rows["sequence"].to_pylist()
    return pa.table({
        "conv_id": smallest[at],
        "depth": d.astype(np.int32),
        "parent_conv_id": pa.array(smallest[over], mask=d == 0),
        "n_convs": members,
        "n_children": np.where(deepest, children[at], 1) - ((lo == 0) & (d < before)),
        "n_leaves": between(np.append(shared, after) < sizes, lo),
        "saved_tokens": between(counts * whole, lo) - members * behind - once,
        "sequence": pa.array([digests[i] if e and i <= last else None for i, e in zip(at, deepest)], pa.binary()),
        "node": named(left, right, d),
        "parent": named(over_left, over_right, d - 1),
    })


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its ``turns`` as hashes, the ``chars`` of each, and the
    digest ``sequence`` of them all."""
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role), F.lit(":"), role, text))
    rows = turns.select(conv_id, F.struct("turn", role.alias("role"), digest.alias("hash"), F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(conv_id, F.lit(None).cast(rows.schema["t"].dataType)))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    hashes = F.unhex(F.array_join("t.hash", "")).alias("turns")
    return sorted_turns.select("conv_id", hashes, F.col("t.chars").alias("chars")).withColumn("sequence", F.unhex(F.md5("turns")))


def build_trie(
    spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, part_bytes: int = PART_BYTES
) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text) and where conversations end.

    Nodes: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (of the
    node above; null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in its subtree), ``saved_tokens`` (characters that
    its subtree's members needn't repeat) and ``sequence``, null if no
    conversation ends here. Ends: ``sequence`` and ``conv_id``.

    ``conversations`` (conv_id) names those that count even without turns."""
    told = stored(spark, sequences(turns, conversations), "trie-conversations")
    same = told.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.any_value("turns").alias("turns"), F.any_value("chars").alias("chars")
    )
    same = stored(spark, same, "trie-sequences")
    parts = (same.agg(F.sum(F.octet_length("turns"))).first()[0] or 0) // part_bytes + 1
    ranges = same.repartitionByRange(parts, "turns").withColumn("part", F.spark_partition_id())
    ranges = stored(spark, ranges, "trie-ranges")

    # One row per part: the last sequence before it and the first one after it.
    ends = ranges.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("part")
    beyond = ends.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    nodes = stored(spark, ranges.groupBy("part").cogroup(beyond.groupBy("part")).applyInArrow(_nodes, _NODE), "trie-nodes")

    merged = nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in _SUMS), F.max("sequence").alias("sequence"), F.max("parent").alias("parent"),
    )
    merged = stored(spark, merged, "trie-border-nodes")
    over = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("over"))
    whole = nodes.where("node is null").unionByName(merged).join(over, "parent", "left")
    number = F.nullif("conv_id", F.lit(_NO_ID)).alias("conv_id")
    nodes = whole.select(
        number, "depth", F.nullif(F.coalesce("over", "parent_conv_id"), F.lit(_NO_ID)).alias("parent_conv_id"), *_SUMS, "sequence"
    )
    return nodes, told.select("sequence", number)
