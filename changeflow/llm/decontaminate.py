"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items are compared as sequences of words. Runs of
SEED_WORDS words that both have are seeds. From them the longest common run is
marked in both texts, then the longest among what is left, and so on, as long as
runs have SEED_WORDS words. A document leaks an item if the tiles cover enough
of the item, in whatever order they stand. Runs are compared by Karp-Rabin
hashes, which give the hash of any run from two sums. Items of fewer than
SEED_WORDS words leak where a document has all their words in one run, so an item
of one common word is found in every document with that word.

The benchmark is taken in blocks of bounded size; each block is held against all
documents where they lie, without moving them, and its result is written before
the next one is read, so that only one or two are in memory.

Defined cases: null and empty texts match nothing; repeated rows are judged row
by row; an empty table on either side gives an empty result; other columns of the
input are ignored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.storage import at_hand, stored
from changeflow.llm.tokens import slices
from changeflow.llm.words import HASHED_CHARS, window_hashes, word_hashes

SEED_WORDS = 5
MIN_COVERAGE = 0.5
#: Bytes of benchmark text that go to every task at once.
BLOCK_BYTES = 16 << 20

_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Runs:
    """Karp-Rabin sums of a word sequence: the hash of any run in one step."""

    powers = [1]

    def __init__(self, words: np.ndarray) -> None:
        self.sums = [0]
        for w in words.tolist():
            self.sums.append((self.sums[-1] * _FACTOR + w) & _MASK)
        while len(self.powers) < len(self.sums):
            self.powers.append(self.powers[-1] * _FACTOR & _MASK)

    def hash(self, start: int, length: int) -> int:
        return (self.sums[start + length] - self.sums[start] * self.powers[length]) & _MASK

    def common(self, i: int, other: Runs, j: int, low: int) -> int:
        """How long the runs from i here and from j there are equal; ``low`` words are."""
        high = min(len(self.sums) - i, len(other.sums) - j) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if self.hash(i, middle) == other.hash(j, middle):
                low = middle
            else:
                high = middle - 1
        return low


def run_starts(
    doc: np.ndarray, windows: dict[int, list[int]], item: np.ndarray, places: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Where common runs of SEED_WORDS words and more start in ``doc`` and ``item``.

    ``windows`` has the places in ``doc`` by the number of their window, ``places``
    the item's places with that number. A run starts where the words before differ;
    places are taken by the word before them, so that the many equal windows
    inside repetitive texts aren't paired with each other."""
    before: dict[int, dict[int | None, list[int]]] = {}
    for j, window in places:
        if window not in before:
            before[window] = defaultdict(list)
            for i in windows[window]:
                before[window][int(doc[i - 1]) if i else None].append(i)
        own = int(item[j - 1]) if j else None
        for word, starts in before[window].items():
            if word is None or word != own:
                yield from ((i, j) for i in starts)


def tile(doc: Runs, item: Runs, starts: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Tiles (place in the document, place in the item, length), longest first.
    ``starts`` are the places where common runs start."""
    heap = [(-doc.common(i, item, j, SEED_WORDS), i, j) for i, j in starts]
    heapq.heapify(heap)
    tiles, doc_marks, item_marks = [], set(), set()
    while heap and len(item_marks) + SEED_WORDS < len(item.sums):
        length, i, j = heapq.heappop(heap)
        free = [k for k in range(-length) if i + k not in doc_marks and j + k not in item_marks]
        if len(free) == -length:
            tiles.append((i, j, -length))
            doc_marks.update(range(i, i - length))
            item_marks.update(range(j, j - length))
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what is left of the run, in one piece each
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= SEED_WORDS:
                    heapq.heappush(heap, (start - k, i + free[start], j + free[start]))
                start = k
    return tiles


def _short_items(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length, the sorted hashes of all items below SEED_WORDS words, and the items."""
    found = {}
    for n in range(1, SEED_WORDS):
        items = np.flatnonzero(ends - starts == n)
        if len(items):
            hashes = window_hashes(words, n)[starts[items]]
            order = np.argsort(hashes, kind="stable")
            found[n] = hashes[order], items[order]
    return found


def _whole_runs(
    words: np.ndarray, ends: np.ndarray, short: dict[int, tuple[np.ndarray, np.ndarray]]
) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, place in the text and length where a text first has a short item."""
    for n, (hashes, items) in short.items():
        windows = window_hashes(words, n)
        first = np.searchsorted(hashes, windows)
        hits = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == windows)
        texts = np.searchsorted(ends, hits, side="right")
        inside = hits + n <= ends[texts]
        hits, texts = hits[inside], texts[inside]
        _, once = np.unique(texts * len(hashes) + first[hits], return_index=True)
        for at, k in zip(hits[once].tolist(), texts[once].tolist(), strict=True):
            g = int(first[at])
            while g < len(hashes) and hashes[g] == windows[at]:
                yield k, int(items[g]), at - (int(ends[k - 1]) if k else 0), n
                g += 1


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


_FOUND = "doc_id long, item_id long, coverage double, doc_words long, tiles array<struct<doc_start: bigint, item_start: bigint, length: bigint>>"


def _leaks_of(docs: DataFrame, items: list[tuple[int, str]], min_coverage: float) -> DataFrame:
    words, ends = word_hashes([t for _, t in items])
    starts = np.concatenate([[0], ends[:-1]])
    owner = np.repeat(np.arange(len(items)), ends - starts)
    grams = window_hashes(words, SEED_WORDS)
    inside = owner[: len(grams)] == owner[SEED_WORDS - 1 :] if len(grams) else np.zeros(0, bool)
    places = np.flatnonzero(inside)
    places = places[np.argsort(grams[places], kind="stable")]
    grams = grams[places]
    short = _short_items(words, starts, ends)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, Runs] = {}
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for part in slices(pc.binary_length(batch["text"]).fill_null(0).to_pylist(), HASHED_CHARS):
                own, own_ends = word_hashes(batch["text"][part].to_pylist())
                lengths = np.diff(own_ends, prepend=0).tolist()
                rows = [
                    (doc_ids[part][k], items[item][0], 1.0, lengths[k], [(at, 0, n)])
                    for k, item, at, n in _whole_runs(own, own_ends, short)
                ]
                windows = window_hashes(own, SEED_WORDS)
                first = np.searchsorted(grams, windows)
                hits = np.flatnonzero(grams[np.minimum(first, len(grams) - 1)] == windows) if len(grams) else first[:0]
                texts_hit = np.searchsorted(own_ends, hits, side="right")
                hits = hits[hits + SEED_WORDS <= own_ends[texts_hit]]
                texts_hit = np.searchsorted(own_ends, hits, side="right")
                cuts = np.flatnonzero(np.diff(texts_hit)) + 1
                for group in np.split(hits, cuts) if len(hits) else []:
                    k = int(np.searchsorted(own_ends, group[0], side="right"))
                    begin = int(own_ends[k - 1]) if k else 0
                    at_window, items_hit = defaultdict(list), defaultdict(list)
                    for at, g in zip((group - begin).tolist(), first[group].tolist(), strict=True):
                        at_window[g].append(at)
                    for g in at_window:
                        for place in places[g : np.searchsorted(grams, grams[g], side="right")].tolist():
                            items_hit[int(owner[place])].append((place - int(starts[owner[place]]), g))
                    doc = None
                    for item, found in items_hit.items():
                        n = int(ends[item] - starts[item])
                        # Tiles lie within the seeds, so these bound what they can cover.
                        if len({j + x for j, _ in found for x in range(SEED_WORDS)}) < min_coverage * n:
                            continue
                        doc = doc or Runs(own[begin : own_ends[k]])
                        if item not in runs:
                            runs[item] = Runs(words[starts[item] : ends[item]])
                        common = run_starts(own[begin : own_ends[k]], at_window, words[starts[item] : ends[item]], found)
                        tiles = tile(doc, runs[item], common)
                        coverage = sum(t[2] for t in tiles) / n
                        if coverage >= min_coverage:
                            rows.append((doc_ids[part][k], items[item][0], coverage, lengths[k], tiles))
                if rows:
                    kind = pa.struct([(x, pa.int64()) for x in ("doc_start", "item_start", "length")])
                    told = [[dict(zip(("doc_start", "item_start", "length"), t, strict=True)) for t in r[4]] for r in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                         pa.array([r[2] for r in rows]), pa.array([r[3] for r in rows], pa.int64()), pa.array(told, pa.list_(kind))],
                        names=["doc_id", "item_id", "coverage", "doc_words", "tiles"],
                    )

    return docs.mapInArrow(search, _FOUND) if len(grams) or short else docs.sparkSession.createDataFrame([], _FOUND)


def find_leaks(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that it leaks:
    doc_id, item_id, the ``coverage`` of the item, the document's number of words
    and the ``tiles``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [stored(spark, _leaks_of(docs, block, min_coverage), "leaks") for block in _blocks(benchmark)]
    # An empty table made here would cost every executor more Python processes to read it.
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], _FOUND)


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that leak a benchmark item, columns unchanged.

    Items of fewer than SEED_WORDS words are common phrases: a document goes for
    one only if it has no other words. Rows that share a doc_id go together; rows
    without one are told apart by their texts."""
    by_text = F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))
    number = F.coalesce(docs["doc_id"].cast("long"), by_text)
    leaks = find_leaks(spark, docs.select(number.alias("doc_id"), "text"), benchmark)
    leaks = leaks.where(f"tiles[0].length >= {SEED_WORDS} or tiles[0].length = doc_words")
    leaking = at_hand(stored(spark, leaks.select("doc_id").distinct(), "leaking").toDF("leaking_id"))
    return docs.join(leaking, number == F.col("leaking_id"), "left_anti")
