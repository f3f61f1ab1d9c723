"""Mixing sources to target weights: how often each document enters the mix.

Every document has a fixed place between 0 and 2**60, the hash of its id and
text. A source that is to give more or less than all its words gives the
documents below a threshold once more than the others. The threshold is found by
histograms: words are summed by source and hash bucket, which shows the bucket
where the target is reached, and only that bucket is looked into again, more
finely, until one document is left. The mix is then a filter; nothing is sorted,
and a smaller target takes a part of what a larger one takes.

Built-in functions only. Tables of one row per source are the only ones that a
single task sees whole.

Defined cases: a null text has no words; a null source is a source of its own,
after all others; repeated rows have one place and are taken alike; a document
at the threshold is taken if that comes closer to the target; a source of weight
0 gives nothing; an empty table gives an empty mix; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.storage import stored

#: Bits of a place, and those that each histogram tells apart.
PLACE_BITS = 60
LEVEL_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, ``size`` (words) and ``place`` of every row."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), _place("doc_id", text)
    )


def _place(doc_id: str, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - PLACE_BITS).alias("place")


def source_targets(sources: DataFrame, weight: Column, share: float, most: int) -> DataFrame:
    """``sources`` (source, source_size) with the ``target`` of each.

    All targets together are ``share`` of all words, dealt by ``weight``. None is
    above ``most`` times its source; what that leaves over goes to the others by
    weight. So targets are ``weight`` times one common level or at their limit,
    and the sources that reach their limits first are those with the fewest
    words for their weight."""
    everything = Window.partitionBy()
    ranked = sources.withColumn(
        "source_rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ).withColumn("m_weight", weight.cast("double"))
    full = F.col("source_size") * F.lit(float(most))
    ranked = ranked.withColumns({
        "m_budget": F.sum("source_size").over(everything) * F.lit(share),
        "m_full_at": F.when(F.col("m_weight") > 0, full / F.col("m_weight")),
    })
    order = Window.orderBy(F.col("m_full_at").asc_nulls_last(), "source_rank")
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("m_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The level if all sources before this one are at their limits and no other is.
    levels = ranked.withColumn("m_level", F.try_divide(F.col("m_budget") - before, weights))
    level = F.max(F.when(F.col("m_full_at") > F.col("m_level"), F.col("m_level"))).over(everything)
    target = F.when(F.col("m_weight") > 0, F.least(full, F.coalesce(level * F.col("m_weight"), full)))
    return levels.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _at_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source in ``table``; null is a source."""
    named = table.withColumnRenamed("source", "m_source")
    return rows.join(named, rows["source"].eqNullSafe(named["m_source"]), "left").drop("m_source")


def plan_mix(spark: SparkSession, sized: DataFrame, weight: Column, share: float = 1.5, most: int = 2) -> DataFrame:
    """One row per source of ``sized`` (source, size, place): source_size,
    ``target``, ``copies`` that every document is taken, and ``threshold``, the
    place below which documents are taken once more.

    ``weight`` is an expression over ``source`` and ``source_rank``, the source's
    number from 0 in code point order."""

    def histogram(rows: DataFrame, level: int) -> DataFrame:
        bucket = F.shiftright("place", PLACE_BITS - (level + 1) * LEVEL_BITS).alias("bucket")
        return rows.groupBy("source", bucket).agg(
            F.sum("size").alias("words"), F.min("place").alias("low"), F.max("place").alias("high")
        )

    first = stored(spark, histogram(sized, 0), "mix-histogram")
    targets = source_targets(first.groupBy("source").agg(F.sum("words").alias("source_size")), weight, share, most)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = stored(spark, targets.withColumn("copies", copies), "mix-targets")

    # ``need``: words still to be taken from the buckets that are looked into.
    needs = plan.select("source", (F.col("target") - F.col("copies") * F.col("source_size")).alias("need"))
    rows, buckets, thresholds = sized, first, []
    for level in range(PLACE_BITS // LEVEL_BITS):
        if level:
            buckets = histogram(rows, level)
        order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        told = _at_source(buckets.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0))), needs)
        edge = told.where("before <= need and need < before + words").withColumn("need", F.col("need") - F.col("before"))
        edge = stored(spark, edge.select("source", "need", "words", "low", "high"), "mix-edges")
        taken = F.when(F.col("need") * 2 > F.col("words"), 1).otherwise(0)
        thresholds.append(edge.where("low = high").select("source", (F.col("low") + taken).alias("threshold")))
        split = edge.where("low < high")
        if split.isEmpty():
            break
        inside = _at_source(rows, split.select("source", "low", "high")).where("place between low and high")
        rows, needs = stored(spark, inside.drop("low", "high"), "mix-edge-documents"), split.select("source", "need")
    found = thresholds[0]
    for more in thresholds[1:]:
        found = found.union(more)
    return stored(spark, _at_source(plan, found).fillna(0, ["threshold"]), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (source, place and others) with source_size, target and the
    ``copies`` of each that the mix takes."""
    extra = F.when(F.col("place") < F.col("threshold"), 1).otherwise(0)
    return _at_source(rows, plan).withColumn("copies", F.col("copies") + extra).drop("threshold")


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, columns unchanged, as often as it takes them."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("m_row")
    placed = docs.select(row, "source", _place("doc_id", F.coalesce("text", F.lit(""))))
    times = F.explode(F.expr("if(copies > 0, sequence(1L, copies), array())"))
    return with_copies(placed, plan).select("m_row", times.alias("m_copy")).select("m_row.*")
