"""URL filters: host and path rules looked up in a cascade of Bloom filters.

Which keys can ever be asked for is known beforehand: they all occur in the
corpus. A first Bloom filter holds the rules' keys, a second one the corpus's
keys that the first lets through wrongly, a third one the rules' keys that the
second lets through wrongly, and so on until nothing passes wrongly. The level
at which a key first fails says exactly whether it is listed, so pages are
judged without joining them to the rules.

A rule is a host (meaning all its subdomains too) and a path prefix; the
longest rule that fits a page decides, at equal length the one with the longer
host. Pages that no rule fits are allowed.

Defined cases: a null url, or one without ``://``, has an empty host and path
and fits no rule; repeated rows are judged row by row; an empty table or an
empty rule list is fine; other columns of the input are ignored. A rule list
whose filters would exceed MAX_FILTER_BYTES is refused, since every executor
holds them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from changeflow.llm.storage import stored

MAX_FILTER_BYTES = 64 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class Level:
    """A Bloom filter: its bits as 64-bit words, hash functions per key, and its
    depth in the cascade, by which every level hashes differently."""

    words: np.ndarray
    hashes: int
    depth: int

    def positions(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        steps = np.arange(1, self.hashes + 1, dtype=np.uint64) + np.uint64(1000 * self.depth)
        mixed = (h1[:, None] ^ (h2[:, None] * (2 * steps + np.uint64(1)))) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(8)) % np.uint64(64 * len(self.words))

    def passes(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        at = self.positions(h1, h2)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``."""
    after = F.expr(f"if(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), '')")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(F.coalesce(after, F.lit("")), r"^([^/?#]*)", 1), _UPPER, _LOWER),
        "path": F.regexp_extract(F.coalesce(after, F.lit("")), r"^[^/?#]*([^?#]*)", 1),
    })


def _keys(rules: list[Rule]) -> Column:
    """Every key a page could be listed under: each parent domain with each path
    prefix as long as some rule's."""
    lengths = ", ".join(str(n) for n in sorted({len(r.path) for r in rules})) or "0"
    return F.expr(f"""flatten(transform(sequence(1, size(split(host, '[.]'))), i ->
        transform(filter(array({lengths}), n -> n <= length(path)), n -> named_struct(
            'host', array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.'),
            'path', left(path, n)))))""")


def _level(keys: DataFrame, n: int, false_rate: float, depth: int) -> Level:
    """A filter over the hashes (h1, h2) of ``keys``, n rows. Its bits are set
    by a distributed aggregate; what returns is never larger than the filter."""
    hashes = max(1, round(-math.log2(false_rate)))
    words = max(1, math.ceil(1.45 * n * hashes / 64))
    if 8 * words > MAX_FILTER_BYTES:
        raise ValueError(f"{n} keys need a filter of {8 * words} bytes; the limit is {MAX_FILTER_BYTES}")
    empty = Level(np.zeros(words, dtype=np.uint64), hashes, depth)

    @arrow_udf("array<bigint>")
    def positions(h1: pa.Array, h2: pa.Array) -> pa.Array:
        at = empty.positions(_unsigned(h1), _unsigned(h2))
        ends = np.arange(0, at.size + 1, hashes, dtype=np.int32)
        return pa.ListArray.from_arrays(ends, at.ravel().astype(np.int64))

    bits = (
        keys.select(F.explode(positions("h1", "h2")).alias("at"))
        .groupBy(F.expr("shiftright(at, 6)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits"))
    )
    for row in bits.toLocalIterator():
        empty.words[row["word"]] = np.uint64(row["bits"] & 0xFFFFFFFFFFFFFFFF)
    return empty


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def listed(cascade: list[Level], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Exact membership for keys of the universe the cascade was built over: a
    key that first fails at an even level (from 0) isn't listed, at an odd one it is."""
    answer = np.full(len(h1), len(cascade) % 2 == 1)
    open_ = np.ones(len(h1), dtype=bool)
    for depth, level in enumerate(cascade):
        fails = open_ & ~level.passes(h1, h2)
        answer[fails] = depth % 2 == 1
        open_ &= ~fails
    return answer


def _passes(level: Level):
    @arrow_udf("boolean")
    def passes(h1: pa.Array, h2: pa.Array) -> pa.Array:
        return pa.array(level.passes(_unsigned(h1), _unsigned(h2)))

    return passes


def build_cascade(
    spark: SparkSession, listed_keys: DataFrame, universe: DataFrame, false_rate: float = 0.01
) -> list[Level]:
    """The cascade that separates ``listed_keys`` from the rest of ``universe``
    (columns h1, h2; the universe holds distinct keys)."""
    held = stored(spark, universe.join(listed_keys, ["h1", "h2"], "left_semi"), "url-listed")
    other, cascade = universe.join(listed_keys, ["h1", "h2"], "left_anti"), []
    while n := held.count():
        level = _level(held, n, false_rate, len(cascade))
        cascade.append(level)
        # The keys that pass wrongly are what the next level holds.
        held, other = stored(spark, other.where(_passes(level)("h1", "h2")), "url-passed"), held
        false_rate = 0.5
    return cascade


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides (host and path,
    else null) and the ``verdict`` for every row of ``pages``."""
    parts = with_host_and_path(pages.select("page_id", "url")).select("page_id", "host", "path")
    keyed = parts.select("*", F.inline(F.array(F.struct(_keys(rules).alias("keys")))))
    hashes = {
        "h1": F.transform("keys", lambda k: F.xxhash64(k["host"], k["path"])),
        "h2": F.transform("keys", lambda k: F.xxhash64(k["path"], k["host"])),
    }
    universe = stored(
        spark, keyed.select(F.inline(F.arrays_zip(*(h.alias(n) for n, h in hashes.items())))).distinct(), "url-keys"
    )

    schema = "host string, path string, verdict string"
    table = spark.createDataFrame([(r.host, r.path, r.verdict) for r in rules], schema).select(
        F.xxhash64("host", "path").alias("h1"), F.xxhash64("path", "host").alias("h2"), "verdict"
    )
    known = build_cascade(spark, table, universe)
    # Among the listed keys alone, a second cascade tells the blocked from the allowed.
    blocked = build_cascade(spark, table.where("verdict = 'block'"), table.select("h1", "h2").distinct())

    @arrow_udf("array<tinyint>")
    def verdicts(h1: pa.Array, h2: pa.Array) -> pa.Array:
        a, b = _unsigned(h1.flatten()), _unsigned(h2.flatten())
        found = np.where(listed(known, a, b), np.where(listed(blocked, a, b), 2, 1), 0)
        ends = np.concatenate([[0], np.cumsum(h1.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(ends.astype(np.int32), found.astype(np.int8))

    judged = keyed.withColumns(hashes).withColumn("found", verdicts("h1", "h2"))
    best = F.expr("""array_max(filter(transform(arrays_zip(keys, found), x -> named_struct(
        'length', length(x.keys.host) + length(x.keys.path), 'host', length(x.keys.host),
        'rule', concat(x.keys.host, x.keys.path), 'found', x.found)), x -> x.found > 0))""")
    return judged.select("page_id", "host", "path", best.alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.when(F.col("best.found") == 2, "block").otherwise("allow").alias("verdict"),
    )
