"""Prefix trie, source mixing and filter audit against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import filter_audit, jobs, mixing, prefix_trie

DOCS = "doc_id long, text string, lang string, source string, size string, n string"
TURNS = "conv_id long, turn int, role string, text string, depth string"


# Prefix trie


def made_up_turns() -> list[tuple]:
    """Invented chat turns from few texts, so that conversations share much."""
    random = np.random.default_rng(3)
    rows = []
    for c in range(300):
        texts = ["hi", "", None, "été 𝄞"][: 1 + c % 4]
        for t in range(int(random.integers(0, 7))):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", texts[int(random.integers(0, len(texts)))], "x"))
    rows += [(500 + i, None if t == 0 else t, None, "same " * t, "x") for i in range(40) for t in range(3)]
    return rows + [(7, 2, "user", "again", "x")] * 2


def plain_trie(turns: list[tuple], ids: set[int]) -> set[tuple]:
    told = defaultdict(list)
    for c, t, role, text, _ in turns:
        told[c].append((t is not None, t or 0, role or "", text or ""))
    paths = {c: tuple((r, x) for _, _, r, x in sorted(told[c])) for c in ids}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node, held in list(members.items()):
        tree = list(below(node))
        ends = ",".join(str(c) for c in sorted(held) if paths[c] == node)
        rows.add((
            min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
            sum(not children[x] for x in tree), sum((len(members[x]) - 1) * len(x[-1][1]) for x in tree if x),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_trie_equals_a_plain_one_however_it_is_parted(spark, part_bytes):
    turns = made_up_turns()
    ids = {r[0] for r in turns} | {1000, 1001}
    nodes, ends = prefix_trie.build_trie(
        spark, spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"), part_bytes
    )
    got = [tuple(r) for r in jobs.trie_digests(nodes, ends).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(turns, ids)


def test_trie_of_nothing_and_of_rows_without_an_id(spark):
    empty, _ = prefix_trie.build_trie(spark, spark.createDataFrame([], TURNS))
    assert empty.collect() == []
    nodes, _ = prefix_trie.build_trie(spark, spark.createDataFrame([(None, 1, "user", "a", ""), (None, 0, "user", "b", "")], TURNS))
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes.collect()} == {(None, 0, 1), (None, 1, 1), (None, 2, 1)}


# Source mixing


def made_up_docs(n: int = 3000) -> list[tuple]:
    sources = ["web", "web", "web", "web", "books", "news", "Ünder", None, ""]
    return [(i, "w " * (i * 7919 % 61), "en", sources[i % len(sources)], "x", "y") for i in range(n)]


def plain_targets(sizes: dict, weights: dict, share: float, most: int) -> dict:
    """Deal by weight, stop at the limits, and deal the excess again."""
    left, target = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    open_ = set(sizes)
    while left > 1e-6 and open_:
        total, step = sum(weights[s] for s in open_), left
        for s in list(open_):
            more = min(step * weights[s] / total, most * sizes[s] - target[s])
            target[s] += more
            left -= more
            if target[s] >= most * sizes[s] - 1e-9:
                open_.discard(s)
    return target


def test_mix_comes_near_its_targets(spark):
    rows = made_up_docs() + [(1, "w " * 500, "en", "only", "x", "y")]
    docs = spark.createDataFrame(rows, DOCS)
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("source_rank") % 3 + 1).cast("int"))
    sized = mixing.measured(docs)
    plan = mixing.plan_mix(spark, sized, weight)
    taken = mixing.with_copies(sized, plan).collect()

    sizes, got, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in taken:
        sizes[r.source] += r["size"]
        got[r.source] += r.copies * r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = plain_targets(sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}, 1.5, 2)
    told = {r.source: r.target for r in plan.collect()}
    assert told == pytest.approx(want) and sum(told.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(got[s] - want[s]) <= longest[s] / 2 for s in sizes)
    assert max(r.copies for r in taken) == 2

    again = mixing.with_copies(sized.repartition(7), mixing.plan_mix(spark, sized.repartition(5), weight))
    assert sorted((r.doc_id, r["size"], r.copies) for r in again.collect()) == sorted((r.doc_id, r["size"], r.copies) for r in taken)
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in taken)


def test_smaller_mixes_are_parts_of_larger_ones(spark):
    sized = mixing.measured(spark.createDataFrame(made_up_docs(800), DOCS))
    small, large = (
        {(r.doc_id, r.source): r.copies for r in mixing.with_copies(sized, mixing.plan_mix(spark, sized, F.lit(1), share)).collect()}
        for share in (0.2, 0.7)
    )
    assert all(large[k] >= n for k, n in small.items()) and sum(small.values()) < sum(large.values())


def test_mix_of_odd_tables(spark):
    def mix(rows):
        sized = mixing.measured(spark.createDataFrame(rows, DOCS))
        return mixing.with_copies(sized, mixing.plan_mix(spark, sized, F.lit(1)))

    assert mix([]).collect() == []
    assert [(r["size"], r.target, r.copies) for r in mix([(None, None, None, None, None, None)]).collect()] == [(0, 0.0, 0)]
    repeated = mix([(None, "a b", "en", "s", "", "")] * 4).collect()
    assert {r.copies for r in repeated} <= {1, 2} and len({r.copies for r in repeated}) == 1


# Filter audit


def plain_audit(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    def failed(i, doc):
        text = doc[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        out += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        smaller = doc[0] is not None and any(o[0] is not None and o[0] < doc[0] and (o[1] or "") == text for o in docs)
        return out + "E" * smaller

    marks = {i: (sum(x[1] == 1 for x in labels if x[0] == i) > 0, sum(x[2] == 1 for x in labels if x[0] == i) > 0) for i, *_ in labels}
    parts = defaultdict(list)
    for i, doc in enumerate(docs):
        parts[doc[2] or ""].append((failed(i, doc), *marks.get(doc[0], (False, False))))
    rows, shapley = {}, defaultdict(int)
    for part, held in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = held
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                earlier = sum(f in x[0] for x in held) - len(gone)
                left = [x for x in left if f not in x[0]]
                shapley[part, f] += len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), earlier, sum(x[0] == f for x in held), sum(x[1] for x in gone), sum(x[2] for x in gone)
                )
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_applying_every_order(spark):
    words = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "short", words, words, words + " |", words.upper(), "A B C # " * 40, "a b " * 80, words + " x"]
    docs = [(i, texts[i * 7 % len(texts)], [None, "en", "", "de"][i % 4], "s", "", "") for i in range(60)]
    docs += [(3, docs[3][1], "en", "s", "", "")] * 2 + [(None, words, "de", "s", "", "")] * 2
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(4, None, 1), (None, 1, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counts = filter_audit.failed_filters(spark, spark.createDataFrame(docs, DOCS), table)
    got = [tuple(r) for r in filter_audit.audit_orders(spark, counts).collect()]
    want = plain_audit(docs, labels)
    assert len(got) == len(want) == 3 * 600
    assert set(got) == want


def test_audit_of_nothing(spark):
    none = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(spark, filter_audit.failed_filters(spark, *none)).collect() == []
