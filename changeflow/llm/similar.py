"""N-gram Jaccard join: documents that share most of their five-word shingles.

Two documents link when 100 * |both| >= PERCENT * |either| for their sets of
distinct shingles. The join is exact and works in steps:

1. Exact copies of a text are represented by one document.
2. Every shingle gets its number of texts. A text with more shingles of its own
   than a partner could lack has no partner and is done; that is most of them.
3. Of two linked texts, each has the other's among its rarest shingles, as many
   as a partner may lack and one more. Only these are looked up.
4. What remains is parted into groups of similar documents: first those with the
   same most common shingle, then twice those with the same minimum hash. Within
   a group all pairs are compared, and linked documents merge.
5. The token-group matrix: the first groups stay, each with the union of its
   members' shingles. A document whose rarest shingles occur in a later group,
   and not just with members of its own component, is held against that group's
   union first; only if enough of its shingles are there are the members opened.

Shingles are 64-bit hashes. Defined cases: a text with fewer than five words is
one shingle; null texts and texts without words have none and link to nothing;
repeated rows are exact copies; texts that share a doc_id keep their own sizes,
but links of one may count for all; rows without a doc_id get their size and no
group; an empty table gives an empty result; other columns of the input are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import merged
from changeflow.llm.counts import with_counts
from changeflow.llm.storage import at_hand, stored
from changeflow.llm.tokens import slices
from changeflow.llm.words import HASHED_CHARS, mixed, window_hashes, word_hashes

SHINGLE = 5
PERCENT = 80
#: Documents in a group, and documents that ask a group at once.
GROUP_DOCS = 256
ASKING_DOCS = 1024
ROUNDS = 2

#: Stands for a missing doc_id: the greatest number, so that copies with an id come first.
_NO_ID = (1 << 63) - 1


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    sets = []
    for part in slices([len(t or "") for t in texts], HASHED_CHARS):
        words, ends = word_hashes(texts[part])
        windows = window_hashes(words, SHINGLE)
        start = 0
        for end in ends.tolist():
            if end - start >= SHINGLE:
                sets.append(np.unique(windows[start : end - SHINGLE + 1]))
            else:
                sets.append(window_hashes(words[start:end], end - start) + np.uint64(end > start) if end > start else words[:0])
            start = end
    return sets


def least_shared(size: int) -> int:
    """The fewest shingles that a set of this size has in common with a partner."""
    return -(-PERCENT * size // 100)


def _extract(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sets = shingle_sets(table["text"].to_pylist())
    items = np.concatenate(sets)
    return items, np.cumsum([len(s) for s in sets]), np.ones(len(items))


_SETS = "doc_id long, digest binary, n_shingles long, shingles binary, rare array<bigint>, keys array<bigint>"


def _resolve(table: pa.Table, items: np.ndarray, ends: np.ndarray, totals: np.ndarray, told: np.ndarray) -> pa.Table:
    """Set sizes; for texts that may have partners, also the set, the shared
    ones among the rarest shingles that a partner can't all lack, and the keys
    by which similar texts are grouped: the most common shingle and minimum hashes."""
    sets, rare, keys, start = [], [], [], 0
    salts = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64))
    for end in ends.tolist():
        own, counts = items[start:end], totals[start:end]
        lacking = len(own) - least_shared(len(own))
        alone = int(np.count_nonzero(counts == 1))
        if len(own) == 0 or alone > lacking:
            sets.append(None)
            rare.append(None)
            keys.append(None)
        else:
            order = np.lexsort((own, counts))[alone : lacking + 1]
            sets.append(own.tobytes())
            rare.append(own[order].view(np.int64))
            keys.append(np.array([own[np.argmax(counts)], *(mixed(own ^ x).min() for x in salts)], dtype=np.uint64).view(np.int64))
        start = end
    # Repeated rows all come in one table; one of them is enough.
    rows = zip(table["doc_id"].to_pylist(), table["digest"].to_pylist(), strict=True)
    return pa.table({
        "doc_id": table["doc_id"], "digest": table["digest"], "n_shingles": pa.array(np.diff(ends, prepend=0), pa.int64()),
        "shingles": pa.array(sets, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64())),
        "keys": pa.array(keys, pa.list_(pa.int64())),
    }).take(list({row: i for i, row in enumerate(rows)}.values()))


class Matrix:
    """Sets of a group by shingle: how much any other set shares with each."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.union, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def linked(self, own: np.ndarray) -> np.ndarray:
        """Members that link to the set ``own``; none are opened if the union
        shares too little with it."""
        at = np.searchsorted(self.union, own)
        at = at[self.union[np.minimum(at, len(self.union) - 1)] == own]
        if len(at) < least_shared(len(own)):
            return np.zeros(0, dtype=np.int64)
        counts = self.ends[at] - self.starts[at]
        places = np.repeat(self.starts[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= PERCENT * (self.sizes + len(own) - shared))


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), dtype="<u8") for x in column]


def _edges(pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _link_members(table: pa.Table) -> pa.Table:
    """Links between the components of a group's members, all pairs compared."""
    matrix, labels = Matrix(sets := _sets(table["shingles"])), np.array(table["component"].to_pylist())
    pairs = {(int(labels[i]), int(x)) for i, s in enumerate(sets) for x in np.unique(labels[matrix.linked(s)])}
    return _edges([(a, b) for a, b in pairs if a > b])


def _link_asking(members: pa.Table, asking: pa.Table) -> pa.Table:
    """Links from asking documents to the components of the group's members."""
    if not len(members) or not len(asking):
        return _edges([])
    matrix, labels = Matrix(_sets(members["shingles"])), np.array(members["component"].to_pylist())
    found = set()
    for own, component in zip(_sets(asking["shingles"]), asking["component"].to_pylist(), strict=True):
        found |= {(component, int(x)) for x in np.unique(labels[matrix.linked(own)]) if x != component}
    return _edges(list(found))


def _grouped(docs: DataFrame, key: int) -> DataFrame:
    """``docs`` (doc_id, component, keys and others) with the ``g`` of a group:
    documents with an equal key, large groups dealt into several. ``mixed`` tells
    if there are several components among them."""
    keyed = docs.withColumn("g_key", F.col("keys")[key])
    parts = keyed.groupBy("g_key").agg(
        F.ceil(F.count("*") / GROUP_DOCS).alias("g_parts"), (F.min("component") < F.max("component")).alias("mixed")
    )
    return keyed.join(parts, "g_key").withColumn(
        "g", F.xxhash64("g_key", F.pmod(F.xxhash64("doc_id"), F.col("g_parts")))
    ).drop("g_key", "g_parts", "keys")


def _components(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """(doc_id, component) of the documents in ``sets`` (doc_id, shingles, rare, keys).

    Groups and questions are found without the sets. These only go where there
    is something to compare."""
    shingles = sets.select(F.col("doc_id").alias("of"), "shingles")

    def with_sets(docs: DataFrame, label: str) -> DataFrame:
        docs = stored(spark, docs, label)
        return docs.join(shingles, docs["doc_id"] == F.col("of")).drop("of").toDF(*docs.columns, "shingles")

    def compared(labels: DataFrame, groups: DataFrame) -> DataFrame:
        apart = with_sets(groups.where("mixed").select("doc_id", "component", "g"), "similar-groups")
        return merged(spark, labels, apart.groupBy("g").applyInArrow(_link_members, "a long, b long"))

    n = (F.octet_length("shingles") / 8).cast("long").alias("n")
    docs = stored(spark, sets.select("doc_id", F.col("doc_id").alias("component"), n, "rare", "keys"), "similar-documents")
    first = stored(spark, _grouped(docs, 0), "similar-first-groups")
    labels = compared(docs.select("doc_id", "component").distinct(), first)
    for key in range(1, ROUNDS + 1):
        # From now on a component is stood for by its smallest document.
        standing = docs.drop("component").join(labels.where("doc_id = component"), "doc_id")
        labels = compared(labels, _grouped(standing.select("doc_id", "component", "keys"), key))

    members = stored(spark, first.drop("component", "mixed").join(labels, "doc_id"), "similar-members")
    rows = members.select("doc_id", "component", "g", "n", F.explode("rare").alias("token"))
    # What each group has of a shingle: components, and sizes of sets.
    held = rows.groupBy("token", F.col("g").alias("to")).agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("n").alias("low"), F.max("n").alias("high")
    )
    # Shingles that join groups and components.
    open_ = held.groupBy("token").agg(F.min("x").alias("x"), F.max("y").alias("y"), F.count("*").alias("k")).where("x < y and k > 1")
    held = stored(spark, held.join(open_.select("token"), "token", "left_semi"), "similar-held")
    asks = (
        rows.join(held, "token")
        # Pairs inside a group are compared already; sets of too different size can't link.
        .where("g < to and not (x = component and y = component)")
        .where(f"100 * n >= {PERCENT} * low and 100 * high >= {PERCENT} * n")
        .select("doc_id", "component", "to").distinct()
    )
    asks = stored(spark, asks, "similar-asks")
    parts = stored(spark, asks.groupBy("to").agg(F.ceil(F.count("*") / ASKING_DOCS).alias("parts")), "similar-parts")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")
    asking = with_sets(asks.join(parts, "to").select("doc_id", "component", "to", part), "similar-asking")
    answering = members.select("doc_id", "component", F.col("g").alias("to")).join(parts, "to").select(
        "doc_id", "component", "to", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part")
    )
    links = with_sets(answering, "similar-answering").groupBy("to", "part").cogroup(asking.groupBy("to", "part"))
    return merged(spark, labels, links.applyInArrow(_link_asking, "a long, b long"))


def link_similar(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links lead to, itself included."""
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    texts = docs.select(ids, F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    digests = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("bytes"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(spark, digests.join(firsts, "digest"), "similar-copies")

    # Further copies are left out. Their ids make a small table, so that no texts
    # need to move for it; a doc_id that also has a text of its own isn't in it.
    further = copies.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("first")).alias("copy")).where("copy").select("doc_id")
    ones = texts.join(at_hand(stored(spark, further, "similar-further")), "doc_id", "left_anti")
    size = copies.where("doc_id = first").agg(F.sum("bytes")).first()[0] or 0
    sized = stored(spark, with_counts(ones, _extract, _resolve, _SETS, size=size), "similar-sets")
    labels = _components(spark, sized.where(f"shingles is not null and doc_id <> {_NO_ID}").drop("digest", "n_shingles"))
    known = sized.select("doc_id", "digest", "n_shingles").join(labels, "doc_id", "left").select(
        F.col("doc_id").alias("first"), "digest", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    named = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    has_id = F.col("doc_id") != _NO_ID
    return copies.join(known, ["first", "digest"]).select(
        F.when(has_id, F.col("doc_id")).alias("doc_id"), "n_shingles", F.when(has_id, named).alias("component_id")
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every component, columns unchanged: the one
    the component is called by. Of repeated rows one stays; rows without a doc_id
    all stay, since nothing tells them apart."""
    linked = link_similar(spark, docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("extra"), (F.count("*") > 1).alias("repeated")
    )
    linked = stored(spark, linked.where("extra or repeated"), "similar-linked")
    extra = at_hand(linked.where("extra").select("doc_id"))
    kept = docs.join(extra, docs["doc_id"] == extra["doc_id"], "left_anti")
    repeated = at_hand(linked.where("not extra").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, kept["doc_id"] == repeated["doc_id"], "left_anti")
    again = kept.join(repeated, kept["doc_id"] == repeated["doc_id"], "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "text"]))
