"""Best-fit packing by minimum bin slack: documents into full training sequences.

Every document becomes token ids and an end id. Documents longer than a
sequence are cut into full pieces, the rest standing first. How pieces combine
depends only on how many there are of each length, at most as many numbers as a
sequence has tokens. From these the plan is made: for each sequence the longest
length left is taken, and a subset-sum over bitsets finds the lengths that fill
the remaining room best; that combination is used for as long as its lengths
last. Pieces then find their places by their rank among those of equal length,
which is counted in blocks, so a common length is spread over many tasks.

Defined cases: a null text is empty and gives one piece with the end id only;
repeated rows are packed as documents of their own; an empty table gives an
empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.llm.storage import stored
from changeflow.llm.tokens import encoder, slices

#: Pieces of one length are ranked in this many blocks for each million pieces.
BLOCKS_PER_MILLION = 64


def cut_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, ``copy`` (a number that tells
    repeated rows apart), piece, start, length and ``ids`` (little-endian
    unsigned 32-bit)."""
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, copy long, piece int, start long, length long, ids binary"
    wanted = to_arrow_schema(StructType.fromDDL(schema))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices([len(t or "") for t in texts]):
                rows = []
                encoded = encoder(tokenizer).ids([t or "" for t in texts[part]])
                names = batch["doc_id"][part].to_pylist(), batch["copy"][part].to_pylist()
                for doc, copy, ids in zip(*names, encoded, strict=True):
                    ids += end
                    n = len(ids) // 4
                    first = n % size or size
                    starts = [0, *range(first, n, size)] if n > size else [0]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                        rows.append((doc, copy, piece, a, b - a, ids[4 * a : 4 * b]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), wanted, strict=True)], schema=wanted
                )

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("copy"), "text")
    return rows.mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used, together exactly the
    ``counts`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c}
    plan = []
    while left:
        longest = max(left)
        left[longest] -= 1
        room = size - longest
        lengths = [n for n in sorted(left, reverse=True) if n <= room and left[n]]
        # reach[i]: bit s is set if the first i lengths can sum to s.
        reach, items, all_ = [1], [], (1 << (room + 1)) - 1
        for n in lengths:
            for _ in range(min(left[n], room // n)):
                now = (reach[-1] | reach[-1] << n) & all_
                if now == reach[-1]:
                    break
                reach.append(now)
                items.append(n)
            if reach[-1] >> room & 1:
                break
        best, chosen = reach[-1].bit_length() - 1, [longest]
        for i in range(len(items), 0, -1):
            if not reach[i - 1] >> best & 1:
                chosen.append(items[i - 1])
                best -= items[i - 1]
        left[longest] += 1
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        for n in chosen:
            left[n] -= times
        left = {n: c for n, c in left.items() if c}
        plan.append((chosen, times))
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, runs of ranks that go to one combination: (length, first
    rank, end rank, first sequence, offset in the sequence)."""
    runs, taken, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            start = taken.get(n, 0)
            runs.append((n, start, start + times, sequence, offset))
            taken[n] = start + times
            offset += n
        sequence += times
    return runs


def pack(spark: SparkSession, pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` (copy, piece, length and any others) with their
    ``sequence_id`` and ``offset`` in it. Every sequence is gapless from 0."""
    blocks = max(1, -(-pieces.count() * BLOCKS_PER_MILLION // 1_000_000))
    pieces = pieces.withColumn("p_block", F.pmod(F.xxhash64("copy", "piece"), F.lit(blocks)))
    per_block = stored(spark, pieces.groupBy("length", "p_block").agg(F.count("*").alias("n")), "packing-blocks")
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(_slots(plan_sequences(counts, size))), dtype=np.int64).reshape(-1, 5)

    before = Window.partitionBy("length").orderBy("p_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_block.select("length", "p_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("p_first"))
    inside = Window.partitionBy("length", "p_block").orderBy("copy", "piece")
    ranked = pieces.withColumn("p_rank", F.row_number().over(inside) - 1).join(firsts, ["length", "p_block"])

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, rank))
        # Runs are sorted by length and rank: the last one that begins at or before.
        lows = np.searchsorted(runs[:, 0], n)
        order = np.lexsort((r, n))
        at = np.empty(len(n), dtype=np.int64)
        for k in np.split(order, np.flatnonzero(np.diff(n[order])) + 1) if len(n) else []:
            low, high = lows[k[0]], np.searchsorted(runs[:, 0], n[k[0]], side="right")
            at[k] = low + np.searchsorted(runs[low:high, 1], r[k], side="right") - 1
        found = runs[at]
        return pa.StructArray.from_arrays(
            [pa.array(found[:, 3] + r - found[:, 1]), pa.array(found[:, 4])], names=["sequence_id", "offset"]
        )

    placed = ranked.withColumn("p_place", place("length", F.col("p_first") + F.col("p_rank")))
    return placed.select(
        *(c for c in pieces.columns if c != "p_block"), F.col("p_place.sequence_id"), F.col("p_place.offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids")
    )
