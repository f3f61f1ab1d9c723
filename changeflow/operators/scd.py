"""Slowly changing dimensions over a staged change log.

Type 1 keeps the newest change per key; Type 2 turns every change into a
version valid from its time until the key's next change.

Scale notes:

* The newest row per key is a ``max`` over an ordering struct, a hash
  aggregate with map-side partial aggregation, so a key holding a third of
  all rows is reduced on every mapper before the shuffle.
* Ties (one key, one time) collapse the same way, grouped on (key, time).
* The next change time is a window, but it is partitioned by (key, time
  bucket), so one hot key is split into many bounded window partitions. The
  first time of the following bucket comes from a small per-(key, bucket)
  summary, whose window per key is bounded by the number of buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.keys import millis_text, surrogate_key
from changeflow.operators.staging import load_time, newer_than

OPEN_END = "9999-12-31 00:00:00"
ATTRIBUTES = ["partner_id", "program_id", "program_start_date", "client_name"]
SCD1_COLUMNS = [
    "user_scd1_id", "user_id", "event_type", "partner_id", "program_id", "program_start_date",
    "client_name", "file_path", "updated_at", "loaded_at",
]
SCD2_COLUMNS = [
    "user_scd2_id", "user_id", "event_type", "partner_id", "program_id", "program_start_date",
    "client_name", "valid_from", "valid_to", "is_current", "file_path", "updated_at", "loaded_at",
]


def type_rank(event_type: str = "event_type") -> Column:
    """D over U over I when one key changes several times at one time."""
    e = F.col(event_type)
    return F.when(e == "D", 3).when(e == "U", 2).when(e == "I", 1).otherwise(0)


def latest_per_key(staged: DataFrame, key: str = "user_id", prefer: list[str] | None = None) -> DataFrame:
    """The newest staged row per key, ties by ``prefer`` then the tie rule.

    The tie rule puts D over U over I, then the greatest client_name,
    partner_id, program_id, program_start_date and file_path, NULL lowest.
    """
    prefer = prefer or []
    cols = ["updated_at", *prefer, "_rank", "client_name", "partner_id", "program_id", "program_start_date", "file_path", "event_type"]
    packed = F.struct(
        F.col("updated_at"), *[F.col(c) for c in prefer], type_rank().alias("_rank"),
        F.col("client_name"), F.col("partner_id"), F.col("program_id"), F.col("program_start_date"),
        F.col("file_path"), F.col("event_type"),
    )
    best = staged.groupBy(key).agg(F.max(packed).alias("_w"))
    return best.select(key, *[F.col("_w")[c].alias(c) for c in cols if c != "_rank"])


def collapse_ties(
    staged: DataFrame, key: str = "user_id", ts: str = "updated_at", prefer: list[str] | None = None,
    carry: list[str] | None = None, also: list[str] | None = None,
) -> DataFrame:
    """One row per (key, time): the winner among rows tied at that time.

    ``also`` names further columns to keep; the greatest value wins where rows
    differ in nothing else.

    ``carry`` names further grouping columns that depend on (key, time) only,
    such as a time bucket, so they survive the aggregation.
    """
    prefer = prefer or []
    carry = carry or []
    also = also or []
    cols = [*prefer, "_rank", "client_name", "partner_id", "program_id", "program_start_date", "file_path", "event_type", *also]
    packed = F.struct(
        *[F.col(c) for c in prefer], type_rank().alias("_rank"),
        F.col("client_name"), F.col("partner_id"), F.col("program_id"), F.col("program_start_date"),
        F.col("file_path"), F.col("event_type"), *also,
    )
    best = staged.groupBy(key, *carry, ts).agg(F.max(packed).alias("_w"))
    return best.select(key, *carry, ts, *[F.col("_w")[c].alias(c) for c in cols if c != "_rank"])


def time_bucket(ts: str, bucket: str = "hour") -> Column:
    """The bucket of a time that splits one key's rows into bounded groups."""
    return F.date_trunc(bucket, F.col(ts)).cast("timestamp_ntz")


def next_in_group(df: DataFrame, key: str, ts: str, out: str = "next_ts", bucket: str = "hour") -> DataFrame:
    """Add ``out``: the key's next greater ``ts`` (rows unique per key and ts).

    Rows are windowed per (key, ``bucket`` of ts), so no window partition holds
    more than one bucket of one key. The last row of a bucket takes the first
    time of the key's next non-empty bucket from a per-(key, bucket) summary,
    whose window per key holds one row per bucket. If ``df`` already has a
    ``_bucket`` column (and is partitioned by key and it), that one is used.
    """
    with_b = df if "_bucket" in df.columns else df.withColumn("_bucket", time_bucket(ts, bucket))
    inner = Window.partitionBy(key, "_bucket").orderBy(ts)
    local = with_b.withColumns(
        {"_next_local": F.lead(ts).over(inner), "_first_in_bucket": F.row_number().over(inner) == 1}
    )
    firsts = local.filter("_first_in_bucket").select(key, "_bucket", F.col(ts).alias("_first"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    following = firsts.select(key, "_bucket", F.lead("_first").over(per_key).alias("_next_bucket_first"))
    # A NULL key is a group like any other.
    following = following.toDF("_key", "_at", "_next_bucket_first")
    same = local[key].eqNullSafe(following["_key"]) & (local["_bucket"] == following["_at"])
    joined = local.join(following, same, "left").drop("_key", "_at")
    return joined.withColumn(out, F.coalesce("_next_local", "_next_bucket_first")).drop(
        "_bucket", "_next_local", "_next_bucket_first", "_first_in_bucket"
    )


def scd1(staged: DataFrame, loaded_at: str | dt.datetime | None = None, prefer: list[str] | None = None) -> DataFrame:
    """Type 1 dimension: one row per user, its newest change, deletes included."""
    latest = latest_per_key(staged, "user_id", prefer)
    return latest.select(
        surrogate_key("user_id").alias("user_scd1_id"),
        "user_id", "event_type", *ATTRIBUTES, "file_path", "updated_at",
        load_time(loaded_at).alias("loaded_at"),
    )


def versions(
    collapsed: DataFrame, loaded_at: str | dt.datetime | None = None, bucket: str = "hour", also: list[str] | None = None
) -> DataFrame:
    """Type 2 rows from changes already unique per (user, time)."""
    nxt = next_in_group(collapsed, "user_id", "updated_at", "_next", bucket)
    return nxt.select(
        surrogate_key("user_id", millis_text("updated_at")).alias("user_scd2_id"),
        "user_id", "event_type", *ATTRIBUTES, *(also or []),
        F.col("updated_at").alias("valid_from"),
        F.coalesce(F.col("_next"), F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        "file_path", "updated_at",
        load_time(loaded_at).alias("loaded_at"),
    )


def collapse_for_versions(
    staged: DataFrame, prefer: list[str] | None = None, bucket: str = "hour", also: list[str] | None = None
) -> DataFrame:
    """Changes unique per (user, time), with their time bucket.

    Ties collapse before anything is shuffled, as far as they meet in one
    task, and then by user and time, so no task gets all rows of a busy hour.
    """
    bucketed = staged.withColumn("_bucket", time_bucket("updated_at", bucket))
    return collapse_ties(bucketed, prefer=prefer, carry=["_bucket"], also=also)


def scd2(
    staged: DataFrame, loaded_at: str | dt.datetime | None = None, prefer: list[str] | None = None, bucket: str = "hour",
    also: list[str] | None = None,
) -> DataFrame:
    """Type 2 dimension: every change a version with validity and a current flag.

    ``also`` names further attributes that the staged log carries."""
    return versions(collapse_for_versions(staged, prefer, bucket, also), loaded_at, bucket, also)


def upsert(target: DataFrame, delta: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``target`` replaced by ``delta`` on ``key``; new keys added.

    An anti-join keeps the untouched target rows. Adaptive execution
    broadcasts the delta's keys when they are small at run time, so the
    target is not shuffled for a small increment.
    """
    keys = [key] if isinstance(key, str) else key
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def scd1_increment(target: DataFrame, staged: DataFrame, loaded_at: str | dt.datetime | None = None) -> DataFrame:
    """Type 1 after an increment: users with changes above the mark replaced."""
    mark = target.agg(F.max("updated_at")).scalar()
    delta = scd1(newer_than(staged, mark), loaded_at)
    return upsert(target, delta, "user_scd1_id")


def scd2_increment(target: DataFrame, staged: DataFrame, loaded_at: str | dt.datetime | None = None, bucket: str = "hour") -> DataFrame:
    """Type 2 after an increment.

    Changes above the mark become versions; each affected user's open version
    is closed at that user's earliest new time, keeping its id and file path.
    The result is the target upserted on ``user_scd2_id`` and ``valid_from``:
    ids hold milliseconds, so versions within one share theirs.
    """
    mark = target.agg(F.max("updated_at")).scalar()
    new = collapse_for_versions(newer_than(staged, mark), bucket=bucket)
    new_versions = versions(new, loaded_at, bucket)
    first_new = new.groupBy("user_id").agg(F.min("updated_at").alias("_first_new"))
    closing = (
        target.filter(F.col("is_current"))
        .join(first_new, "user_id", "inner")
        .withColumns(
            {
                "valid_to": F.col("_first_new"),
                "is_current": F.lit(False),
                "loaded_at": load_time(loaded_at),
            }
        )
        .select(*SCD2_COLUMNS)
    )
    return upsert(target, new_versions.unionByName(closing), ["user_scd2_id", "valid_from"])
