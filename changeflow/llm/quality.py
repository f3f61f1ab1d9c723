"""Quality rules for documents: fixed floors, then robust multivariate outliers.

Every document gets a few text statistics. Fixed floors reject fragments and
texts that mostly repeat themselves. The others are judged against their own
language and source: a minimum-covariance-determinant estimate gives the centre
and spread of the bulk of that group, and a document whose transformed
statistics lie too far out by Mahalanobis distance is rejected. All of it is
built-in column functions; groups are only ever aggregated, never gathered.

Defined cases: a null text counts as empty; a null language or source is a
group of its own; repeated rows are judged row by row; an empty table gives an
empty result; columns of the input other than the named ones are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Share of a group that the estimate rests on, and concentration steps taken.
SUBSET_SHARE = 0.75
STEPS = 3

#: Share of a normally distributed group that may lie beyond the bound. Texts
#: have longer tails than that, so it is very small.
TAIL = 1e-9

#: Statistic vectors: a transformed value and the least spread it is given, so
#: that a group whose bulk is identical doesn't reject every small deviation.
#: Length has a wide one, since a long text isn't a bad one. Most texts have no
#: symbols or repeats at all, so there the least spread decides: about one symbol
#: in twenty characters is too many, and repeats alone are left to the floor.
FEATURES: dict[str, tuple[str, float]] = {
    "x_length": ("ln(n_words)", 1.0),
    "x_word": ("ln(word_chars / n_words)", 0.05),
    "x_symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "x_lines": ("ln(1 + n_dup_lines)", 0.5),
    "x_repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
}


def _chi_squared(x: float, degrees: int) -> float:
    """Share of a chi-squared distribution below ``x``."""
    share = math.erf(math.sqrt(x / 2)) if degrees % 2 else 1.0
    for k in range(2 + degrees % 2, degrees + 1, 2):
        share -= (x / 2) ** (k / 2 - 1) * math.exp(-x / 2) / math.gamma(k / 2)
    return share


def _quantile(share: float, degrees: int) -> float:
    """The value that ``share`` of a chi-squared distribution lies below."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_squared(middle, degrees) < share else (low, middle)
    return high


#: Squared Mahalanobis distance beyond which a document is an outlier.
MAX_DISTANCE = _quantile(1 - TAIL, len(FEATURES))

#: The closest SUBSET_SHARE of a normal group spreads less than the whole group;
#: its covariance times this factor is the group's.
CONSISTENCY = SUBSET_SHARE / _chi_squared(_quantile(SUBSET_SHARE, len(FEATURES)), len(FEATURES) + 2)

_GROUP = ["g_lang", "g_source"]
_SPACE = " \t\n\x0b\x0c\r"


def _computed(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns behind a one-row generator: they are then computed once per
    row, however often later expressions use them."""
    made = [(F.expr(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*made))))


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and, as longs: ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words inside three-word
    windows that occur more than once in the text)."""
    body = F.coalesce(F.col(text), F.lit("")).alias("q_text")
    df = _computed(
        docs.select(*keep, body),
        q_words=F.filter(F.split("q_text", "[ \\x09-\\x0D]+"), lambda w: w != ""),
        q_lines=F.filter(F.split("q_text", "\n"), lambda x: F.translate(x, _SPACE, "") != ""),
        word_chars=F.length(F.translate("q_text", _SPACE, "")).cast("long"),
        n_symbols=(F.length("q_text") - F.length(F.translate("q_text", "#*$%&|<>", ""))).cast("long"),
    )
    # Windows as sorted numbers: a hash above, the position in the lowest q_bits.
    # In long texts few bits of the hash are left, so windows that are equal by
    # them are only candidates; those are compared by the whole hash.
    df = _computed(
        df.select(
            *keep, "word_chars", "n_symbols", "q_words",
            F.size("q_words").cast("long").alias("n_words"),
            (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long").alias("n_dup_lines"),
            F.expr("length(bin(size(q_words)))").alias("q_bits"),
        ),
        q_windows="""sort_array(if(n_words < 4, array(), transform(sequence(0, size(q_words) - 3), i ->
            shiftleft(xxhash64(q_words[i], q_words[i + 1], q_words[i + 2]), q_bits) | cast(i as bigint))))""",
    )
    df = _computed(
        df,
        q_near="""filter(transform(q_windows, (x, k) -> if(
              (k > 0 and shiftright(get(q_windows, k - 1), q_bits) = shiftright(x, q_bits))
              or (k + 1 < size(q_windows) and shiftright(get(q_windows, k + 1), q_bits) = shiftright(x, q_bits)),
              cast(x & (shiftleft(1L, q_bits) - 1) as int), -1)), p -> p >= 0)""",
    )
    df = _computed(
        df.drop("q_windows"),
        q_same="""sort_array(transform(q_near, p ->
            struct(xxhash64(q_words[p], q_words[p + 1], q_words[p + 2]) as h, p as p)))""",
    )
    df = _computed(
        df.drop("q_words", "q_near"),
        q_starts="""sort_array(transform(filter(transform(q_same, (x, k) -> if(
              (k > 0 and get(q_same, k - 1).h = x.h) or (k + 1 < size(q_same) and get(q_same, k + 1).h = x.h),
              x.p, -1)), p -> p >= 0), p -> cast(p as bigint)))""",
    )
    repeats = F.expr(
        "aggregate(transform(q_starts, (p, k) -> "
        "if(k + 1 < size(q_starts), least(3L, get(q_starts, k + 1) - p), 3L)), 0L, (a, x) -> a + x)"
    )
    return df.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeats.alias("n_repeat_words")
    )


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's estimate: with W the
    inverse of the covariance's Cholesky factor, the squared length of W(x - m)."""
    names = list(FEATURES)
    total = F.lit(0.0)
    for i in range(len(names)):
        y = F.lit(0.0)
        for j in range(i + 1):
            y = y + F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}"))
        total = total + y * y
    return total


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, whitening matrix and the covariance's determinant (``log_det``) of
    the rows with equal ``keys``, as one row each."""
    names = list(FEATURES)
    d = len(names)
    aggs = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)]
    aggs += [(F.covar_pop(names[i], names[j]) * CONSISTENCY).alias(f"c_{i}_{j}") for i in range(d) for j in range(i + 1)]
    est = rows.groupBy(*keys).agg(*aggs)
    for i, (_, least) in enumerate(FEATURES.values()):
        est = est.withColumn(f"c_{i}_{i}", F.col(f"c_{i}_{i}") + F.lit(least * least))
    for i in range(d):  # Cholesky factor, row by row
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}")
            est = _computed(est, **{f"l_{i}_{j}": value})
    for j in range(d):  # its inverse, column by column
        for i in range(j, d):
            if i == j:
                value = 1 / F.col(f"l_{i}_{i}")
            else:
                value = F.lit(0.0)
                for k in range(j, i):
                    value = value - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
                value = value / F.col(f"l_{i}_{i}")
            est = _computed(est, **{f"w_{i}_{j}": value})
    log_det = sum((2 * F.ln(f"l_{i}_{i}") for i in range(d)), F.lit(0.0)).alias("log_det")
    return est.select(
        *keys, *(f"m_{i}" for i in range(d)), *(f"w_{i}_{j}" for i in range(d) for j in range(i + 1)), log_det
    )


def _starts(rows: DataFrame) -> DataFrame:
    """First estimates of every group, numbered by ``start``: around the median,
    with the quartiles' range of every statistic as its spread, which junk in up
    to a quarter of the group can't move; around the median with the least
    spreads; and the mean and covariance of all rows."""
    quartiles = (F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"r_{i}") for i, n in enumerate(FEATURES))
    middle = rows.groupBy(*_GROUP).agg(*quartiles)
    found = _estimate(rows, _GROUP).drop("log_det").withColumn("start", F.lit(0))
    for start, share in enumerate((1.0, 0.0), 1):
        columns = []
        for i, (_, least) in enumerate(FEATURES.values()):
            spread = share * (F.col(f"r_{i}")[2] - F.col(f"r_{i}")[0]) / 1.349  # of a normal distribution
            columns += [F.col(f"r_{i}")[1].alias(f"m_{i}"), *(F.lit(0.0).alias(f"w_{i}_{j}") for j in range(i))]
            columns.append((1 / F.sqrt(spread * spread + least * least)).alias(f"w_{i}_{i}"))
        found = found.unionByName(middle.select(*_GROUP, *columns, F.lit(start).alias("start")))
    return found


def _group_estimates(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates: from each start, repeatedly
    re-estimate from the closest SUBSET_SHARE of the group's rows; of the results,
    the one whose covariance has the least determinant stands. Estimates and
    bounds are written, so that their size is known and rows needn't move to them."""
    keys = [*_GROUP, "start"]
    est = stored(spark, _starts(rows), "quality-estimate")
    for _ in range(STEPS):
        far = rows.join(est, _GROUP).select(*keys, *FEATURES, _distance().alias("d2"))
        bound = far.groupBy(*keys).agg(F.percentile_approx("d2", SUBSET_SHARE, 1000).alias("q_bound"))
        bound = stored(spark, bound, "quality-bound")
        est = stored(spark, _estimate(far.join(bound, keys).where("d2 <= q_bound"), keys), "quality-estimate")
    values = [c for c in est.columns if c not in _GROUP]
    best = est.groupBy(*_GROUP).agg(F.min_by(F.struct(*values), F.struct("log_det", "start")).alias("best"))
    return stored(spark, best.select(*_GROUP, "best.*").drop("start", "log_det"), "quality-estimate")


def _named(docs: DataFrame) -> DataFrame:
    groups = (F.coalesce(c, F.lit("")).alias(g) for c, g in zip(("lang", "source"), _GROUP, strict=True))
    return docs.select("doc_id", "text", *groups, F.struct(*docs.columns).alias("q_row"))


def _judged(spark: SparkSession, docs: DataFrame, keep: list[str]) -> DataFrame:
    """``judge_quality`` with the columns ``keep`` in place of the doc_id."""
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = text_statistics(_named(docs), [*keep, *_GROUP]).withColumn("base_failed", F.expr(failed))
    stats = stored(spark, stats, "quality-statistics")
    rows = stats.where("not base_failed").select("*", *(F.expr(x).alias(n) for n, (x, _) in FEATURES.items()))
    est = _group_estimates(spark, rows.select(*_GROUP, *FEATURES))
    judged = rows.join(est, _GROUP, "left").withColumn("distance", _distance())
    columns = [*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = judged.select(*columns, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    floor = stats.where("base_failed").select(
        *columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")
    )
    return passed.unionByName(floor)


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): its
    statistics, ``base_failed`` (fewer than MIN_WORDS words, or more than
    MAX_REPEAT_PERCENT of them in repeated windows), ``distance`` (squared, from
    its group's bulk; null if the floors rejected it) and ``kept``."""
    return _judged(spark, docs, ["doc_id"])


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without those that ``judge_quality`` rejects, columns unchanged.
    Rows are judged one by one, also those that share a doc_id or have none. They
    are written along with their statistics, so that no text moves to its verdict."""
    return _judged(spark, docs, ["q_row"]).where("kept is not false").select("q_row.*")
