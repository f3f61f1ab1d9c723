"""Joins along time: the latest row before a moment, and the row just before.

Both look back over one key's rows in order. A window over the whole key would
put a hot key's history into one task, so rows are windowed per key and time
bucket. What a bucket needs from earlier ones is one row, the last before it,
and comes from a summary with one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.scd import time_bucket


def _carried(lasts: DataFrame, asking: DataFrame | None = None) -> DataFrame:
    """For every (_key, _bucket) of ``lasts`` (with ``_last``) and ``asking`` the
    ``_before``: the last row of the key's earlier buckets."""
    rows = lasts if asking is None else lasts.unionByName(asking, allowMissingColumns=True)
    buckets = rows.groupBy("_key", "_bucket").agg(F.any_value("_last", ignoreNulls=True).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return buckets.select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))


def as_of_join(
    facts: DataFrame, history: DataFrame, key: str, fact_time: str, history_time: str, take: list[str], bucket: str = "day"
) -> DataFrame:
    """Every row of ``facts`` with the columns ``take`` of its key's latest row
    in ``history`` at or before ``fact_time``; NULL where there is none.

    ``history`` has at most one row per key and time. Facts without a key or a
    time match nothing and are not shuffled. ``bucket`` is the time unit that a
    key's rows are split by: the busiest one must fit into a task.
    """
    kinds = {f.name: f.dataType for f in history.schema.fields}
    lacking = F.col(key).isNull() | F.col(fact_time).isNull()
    alone = facts.where(lacking).select(*facts.columns, *(F.lit(None).cast(kinds[c]).alias(c) for c in take))

    taken = F.struct(*take).alias("_taken")
    rows = history.select(F.col(key).alias("_key"), F.col(history_time).alias("_t"), taken)
    known = facts.where(~lacking).select(
        F.col(key).alias("_key"), F.col(fact_time).alias("_t"), F.struct(*facts.columns).alias("_fact")
    )
    rows, known = (df.withColumn("_bucket", time_bucket("_t", bucket)) for df in (rows, known))
    # At equal times the history row comes first.
    both = rows.unionByName(known, allowMissingColumns=True)
    order = Window.partitionBy("_key", "_bucket").orderBy("_t", F.col("_fact").isNotNull())
    found = both.withColumn("_taken", F.last("_taken", ignorenulls=True).over(order)).where("_fact is not null")

    lasts = rows.groupBy("_key", "_bucket").agg(F.max_by("_taken", "_t").alias("_last"))
    carried = _carried(lasts, known.select("_key", "_bucket").distinct())
    joined = found.join(carried, ["_key", "_bucket"], "left").withColumn("_taken", F.coalesce("_taken", "_before"))
    return joined.select("_fact.*", *(F.col(f"_taken.{c}").alias(c) for c in take)).unionByName(alone)


def with_previous(
    df: DataFrame, key: str, time: str, then: list[Column], take: list[str], out: str = "previous", bucket: str = "hour"
) -> DataFrame:
    """``df`` with ``out``, a struct of the columns ``take`` from the key's row
    just before; NULL for its first. Rows are ordered by ``time``, which is never
    NULL, then by ``then``."""
    order = F.struct(F.col(time).alias("_t"), *(c.alias(f"_o{i}") for i, c in enumerate(then)))
    rows = df.withColumns({"_key": F.col(key), "_bucket": time_bucket(time, bucket), "_order": order, "_taken": F.struct(*take)})
    inside = F.lag("_taken").over(Window.partitionBy("_key", "_bucket").orderBy("_order"))
    lasts = rows.groupBy("_key", "_bucket").agg(F.max_by("_taken", "_order").alias("_last"))
    carried = _carried(lasts).toDF("_k", "_b", "_before")
    same = F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_bucket") == F.col("_b"))
    joined = rows.withColumn(out, inside).join(carried, same, "left")
    return joined.select(*df.columns, F.coalesce(out, "_before").alias(out))
