"""Language-model scores by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before, how often it occurs at all, and an equal share for every known word and
one unknown. The mixture weights depend on how often the word before was seen,
in buckets of powers of two. They are learned by expectation-maximisation on
held-out counts: each training word in turn is taken out of the counts that
predict it. All counts are over all training documents.

Defined cases: a null text is empty and has the end token only; repeated rows
count each time; a word never seen in training has a count of 0; an empty table
gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.counts import pack_numbers, unpack_numbers, with_counts
from changeflow.llm.storage import stored
from changeflow.llm.tokens import slices
from changeflow.llm.words import mixed, word_hashes

END = np.uint64(0x5851F42D4C957F2C)
BUCKETS = 48
ROUNDS = 60
_PAIR = np.uint64(1)  # the lowest bit tells pairs from single words


def _token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words with an end token after each text, and where texts end."""
    parts, counts = [], []
    for part in slices([len(t or "") for t in texts], 1 << 20):
        words, ends = word_hashes(texts[part])
        parts.append(np.insert(words, ends, END))
        counts.append(np.diff(ends, prepend=0) + 1)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(parts) & ~_PAIR, np.cumsum(np.concatenate(counts))


def _extract(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, then all pairs of a token with the one before; a text's first
    token follows an end. Only training texts count."""
    tokens, ends = _token_hashes(table["text"].to_pylist())
    before = np.roll(tokens, 1)  # the last token is an end
    pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens) | _PAIR
    training = ~np.array(table["held_out"].to_pylist(), dtype=bool)
    weights = np.repeat(training, np.diff(ends, prepend=0)).astype(np.float64)
    return np.concatenate([tokens, pairs]), ends, np.concatenate([weights, weights])


def _summary(items: np.ndarray, totals: np.ndarray) -> list[int]:
    """Training tokens and how many different ones there are."""
    single = totals[(items & _PAIR) == 0]
    return [int(single.sum()), int(np.count_nonzero(single))]


_RESOLVED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, vocabulary long, "
    "base_score double, single binary, pair binary"
)


def _resolve(table: pa.Table, items: np.ndarray, ends: np.ndarray, totals: np.ndarray, told: np.ndarray) -> pa.Table:
    single, pair = np.split(totals, 2)
    n, v = (int(x) for x in told)
    starts = np.concatenate([[0], ends[:-1]])
    logs = np.log10((single + 0.1) / (n + 0.1 * (v + 1)))
    spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return pa.table({
        "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(ends - starts),
        "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), starts)),
        "train_tokens": pa.array([n] * len(spans), pa.int64()), "vocabulary": pa.array([v] * len(spans), pa.int64()),
        "base_score": pa.array(np.add.reduceat(logs, starts)),
        "single": pa.array([pack_numbers(single[a:b]) for a, b in spans], pa.binary()),
        "pair": pa.array([pack_numbers(pair[a:b]) for a, b in spans], pa.binary()),
    })


def _counts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text the counts of its tokens, of its pairs, and of the tokens before."""
    for a, b in zip(batch["single"], batch["pair"], strict=True):
        single, pair = (unpack_numbers(x.as_py()).astype(np.float64) for x in (a, b))
        yield single, pair, np.roll(single, 1)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context)[1], BUCKETS - 1)


def _held_out_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training words with alike estimates summed up: per bucket and step of a
    quarter power of two in both estimates, packed into one ``cell``, how many and their sums."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        total = batch["train_tokens"][0].as_py() if batch.num_rows else 0
        texts = list(_counts(batch))
        for part in slices([len(x[0]) for x in texts], 1 << 20):
            single, pair, context = (np.concatenate(x) - 1 for x in zip(*texts[part], strict=True))
            p2, p1 = pair / np.maximum(context, 1), single / max(total - 1, 1)
            steps = [np.where(p > 0, np.round(4 * np.log2(np.maximum(p, 1e-99))), 1) for p in (p2, p1)]
            key = (_bucket(context) << 24) + ((steps[0] + 2048).astype(np.int64) << 12) + (steps[1] + 2048).astype(np.int64)
            cells, place = np.unique(key, return_inverse=True)
            made = np.stack([np.bincount(place), np.bincount(place, p2), np.bincount(place, p1)], axis=1)
            for cell, x in zip(cells.tolist(), made, strict=True):
                sums[cell] = sums.get(cell, 0) + x
    values = np.array(list(sums.values())).reshape(-1, 3)
    columns = [pa.array(list(sums), pa.int64()), *(pa.array(x, pa.float64()) for x in values.T)]
    yield pa.RecordBatch.from_arrays(columns, names=["cell", "n", "p2", "p1"])


def learn_weights(bucket: np.ndarray, n: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Expectation-maximisation: per bucket the weights that make ``n`` words
    with these estimates (one column each) most likely."""
    weights = np.full((BUCKETS, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(ROUNDS):
        share = weights[bucket] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        gained = np.full_like(weights, 1e-3)
        np.add.at(gained, bucket, share)
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def score_documents(spark: SparkSession, docs: DataFrame, folds: int = 10) -> DataFrame:
    """Per document: ``held_out`` (crc32 of the id as text divides by ``folds``;
    such documents aren't learned from), n_tokens, n_known, train_tokens,
    ``base_score`` (smoothed single-word counts) and ``score``, both as log10 of
    the text's probability."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0).alias("held_out"),
    )
    resolved = stored(spark, with_counts(rows, _extract, _resolve, _RESOLVED, _summary), "model-counts")
    cells = (
        resolved.where("not held_out")
        .mapInArrow(_held_out_cells, "cell long, n double, p2 double, p1 double")
        .groupBy("cell").agg(F.sum("n"), F.sum("p2"), F.sum("p1"))
        .toPandas().to_numpy()
    )
    first = resolved.select("vocabulary").first()
    even = 1 / ((first[0] if first else 0) + 1)
    n = cells[:, 1]
    estimates = np.stack([cells[:, 2] / n, cells[:, 3] / n, np.full(len(n), even)], axis=1)
    weights = learn_weights(cells[:, 0].astype(np.int64) >> 24, n, estimates)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = max(batch["train_tokens"][0].as_py(), 1) if batch.num_rows else 1
            scores = []
            for single, pair, context in _counts(batch):
                w = weights[_bucket(context)]
                p = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * single / total + w[:, 2] * even
                scores.append(float(np.log10(p).sum()))
            kept = batch.select(["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"])
            yield kept.append_column("score", pa.array(scores, pa.float64()))

    return resolved.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
