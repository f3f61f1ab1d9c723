"""Corpus-wide counts of hashed items, handed back to the texts that hold them.

Texts are dealt into blocks. Each block sums up its own items and sends one
packed array per range of hashes; each range adds up what all blocks sent and
answers every block in the order it asked. An item that stands in a third of
all texts is thus sent once per block, and no task holds more than its range.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and those whose items make up a range.
BLOCK_BYTES = 6 << 20
RANGE_BYTES = 8 << 20
#: Bytes of text behind each packed array, at least: with more input, blocks and
#: ranges grow by its square root (10 TB: 170 MB), and the arrays only by its size.
ARRAY_BYTES = 3000

#: From texts to (items, how many each text has up to its end, what each counts).
Extract = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: From texts, their items, their ends, the items' totals, and the sums over all
#: ranges of what ``summary`` told, to result rows.
Resolve = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def pack_numbers(x: np.ndarray) -> bytes:
    """Numbers byte by byte, compressed: all lowest bytes first, and so on."""
    planes = np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(data: bytes, kind: str = "<u8") -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(raw.reshape(size, -1).T).view(kind).ravel()


def with_counts(
    texts: DataFrame, extract: Extract, resolve: Resolve, schema: str,
    summary: Callable[[np.ndarray, np.ndarray], list[int]] = lambda items, totals: [], size: int | None = None,
) -> DataFrame:
    """``resolve`` applied to every block of ``texts`` (doc_id, text and others),
    which have ``size`` bytes, counted here if it isn't given."""
    if size is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = math.isqrt(ARRAY_BYTES * size)
    blocks, ranges = (size // max(x, least) + 1 for x in (BLOCK_BYTES, RANGE_BYTES))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    step = -(-(1 << 64) // ranges)

    def ask(table: pa.Table) -> pa.Table:
        items, _, weights = extract(table)
        distinct, place = np.unique(items, return_inverse=True)
        sums = np.bincount(place, weights=weights, minlength=len(distinct)).astype(np.uint64)
        cuts = np.searchsorted(distinct, np.array([r * step for r in range(1, ranges)], dtype=np.uint64))
        parts = zip(np.split(distinct, cuts), np.split(sums, cuts), strict=True)
        rows = [(pack_numbers(np.diff(a, prepend=np.uint64(0))), pack_numbers(b)) for a, b in parts]
        block = table["block"][0].as_py()
        return pa.table({
            "block": pa.array([block] * ranges, pa.int64()), "range": pa.array(range(ranges), pa.int64()),
            "items": pa.array([a for a, _ in rows], pa.binary()), "sums": pa.array([b for _, b in rows], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpack_numbers(x.as_py()), dtype=np.uint64) for x in table["items"]]
        distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.concatenate([unpack_numbers(x.as_py()) for x in table["sums"]])
        totals = np.bincount(place, weights=sums, minlength=len(distinct)).astype(np.uint64)
        told = [int(x) for x in summary(distinct, totals)]
        back = np.split(totals[place], np.cumsum([len(x) for x in asked])[:-1])
        return pa.table({
            "block": table["block"], "range": table["range"], "totals": pa.array([pack_numbers(x) for x in back], pa.binary()),
            "told": pa.array([told] * len(back), pa.list_(pa.int64())),
        })

    def give(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        items, ends, _ = extract(table)
        _, place = np.unique(items, return_inverse=True)
        totals = np.concatenate([unpack_numbers(x.as_py()) for x in answers["totals"]])
        told = np.array(answers["told"].to_pylist(), dtype=np.int64).sum(axis=0)
        return resolve(table, items, ends, totals[place], told)

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, range long, items binary, sums binary")
    answers = asked.groupBy("range").applyInArrow(answer, "block long, range long, totals binary, told array<bigint>")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(give, schema)
