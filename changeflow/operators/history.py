"""Questions answered from the Type 2 versions and Type 1 rows.

Consecutive versions of a user are found through the interval chain: a
version's ``valid_to`` is its successor's ``valid_from``. That makes "the next
version" an equi-join on (user, time), which hashes a hot user's versions
over many partitions instead of sorting them all in one window partition.
Per-user summaries are hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.scd import ATTRIBUTES, next_in_group, time_bucket


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def successor_pairs(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Each version joined to the user's next version.

    Output columns are ``user_id``, then ``prev_<c>`` and ``next_<c>`` for each
    of ``columns`` (``valid_from`` always included).
    """
    cols = list(dict.fromkeys(["valid_from", *columns]))
    prev = versions.select("user_id", F.col("valid_to").alias("_link"), *[F.col(c).alias(f"prev_{c}") for c in cols])
    nxt = versions.select("user_id", F.col("valid_from").alias("_link"), *[F.col(c).alias(f"next_{c}") for c in cols])
    return prev.join(nxt, ["user_id", "_link"], "inner").drop("_link")


def deleted_users(versions: DataFrame) -> DataFrame:
    """Users whose current version is a delete, with the partner they last had."""
    agg = versions.groupBy("user_id").agg(
        F.max(F.when(F.col("is_current"), F.struct("valid_from", "event_type"))).alias("_cur"),
        F.max(F.when(F.col("event_type") != "D", F.struct("valid_from", "partner_id"))).alias("_live"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.filter(F.col("_cur.event_type") == "D").select(
        "user_id",
        F.col("_cur.valid_from").alias("deleted_at"),
        F.col("_live.partner_id").alias("last_partner_id"),
        "versions",
    )


def reinserted_users(versions: DataFrame) -> DataFrame:
    """Inserts that directly follow a delete, with the gap in seconds."""
    pairs = successor_pairs(versions, ["event_type"])
    hit = pairs.filter((F.col("prev_event_type") == "D") & (F.col("next_event_type") == "I"))
    return hit.select(
        "user_id",
        F.col("prev_valid_from").alias("deleted_at"),
        F.col("next_valid_from").alias("reinserted_at"),
        (F.unix_timestamp("next_valid_from") - F.unix_timestamp("prev_valid_from")).cast("bigint").alias("gap_seconds"),
    )


def partner_transitions(versions: DataFrame, bucket: str = "hour") -> DataFrame:
    """From-to counts of partner changes between consecutive live versions.

    Deletes are skipped over, so the successor of a live version is the
    user's next live version.
    """
    live = versions.filter(F.col("event_type") != "D").select("user_id", "valid_from", "partner_id")
    with_next = next_in_group(live, "user_id", "valid_from", "_next_from", bucket)
    nxt = live.select("user_id", F.col("valid_from").alias("_next_from"), F.col("partner_id").alias("to_partner_id"))
    pairs = with_next.join(nxt, ["user_id", "_next_from"], "inner").withColumnRenamed("partner_id", "from_partner_id")
    moved = pairs.filter(~F.col("from_partner_id").eqNullSafe(F.col("to_partner_id")))
    return moved.groupBy("from_partner_id", "to_partner_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")
    )


def attribute_churn(versions: DataFrame, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """How often each attribute changes between consecutive versions."""
    pairs = successor_pairs(versions, attributes)
    changed = pairs.select(
        "user_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), (~F.col(f"prev_{a}").eqNullSafe(F.col(f"next_{a}"))).alias("changed"))
                    for a in attributes
                ]
            )
        ).alias("c"),
    ).select("user_id", "c.attribute", "c.changed")
    per_attribute = changed.groupBy("attribute").agg(
        F.count_if("changed").alias("changes"),
        F.count_distinct(F.when(F.col("changed"), F.col("user_id"))).alias("users"),
    )
    names = versions.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    return names.join(per_attribute, "attribute", "left").select(
        "attribute",
        F.coalesce("changes", F.lit(0).cast("bigint")).alias("changes"),
        F.coalesce("users", F.lit(0).cast("bigint")).alias("users"),
    )


def point_in_time(versions: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Each user's live version at ``as_of``."""
    t = _ts(as_of)
    at = versions.filter((F.col("valid_from") <= t) & (t < F.col("valid_to")) & (F.col("event_type") != "D"))
    return at.select("user_id", *ATTRIBUTES, "valid_from")


def changed_between(versions: DataFrame, t1: str | dt.datetime, t2: str | dt.datetime) -> DataFrame:
    """Users with versions starting in [t1, t2), with their state around it."""
    a, b = _ts(t1), _ts(t2)
    vf = F.col("valid_from")
    agg = versions.groupBy("user_id").agg(
        F.count_if((vf >= a) & (vf < b)).alias("changes"),
        F.max(F.when((vf < a) & (a <= F.col("valid_to")), F.struct("valid_from", "event_type"))).alias("_before"),
        F.max(F.when(vf < b, F.struct("valid_from", "event_type", "partner_id"))).alias("_after"),
    )
    return agg.filter(F.col("changes") > 0).select(
        "user_id",
        "changes",
        F.col("_before.event_type").alias("type_before"),
        F.col("_after.event_type").alias("type_after"),
        F.col("_after.partner_id").alias("partner_after"),
    )


def lifecycle_summary(versions: DataFrame) -> DataFrame:
    """Each user's first and last change, versions, deletes and partners."""
    return versions.groupBy("user_id").agg(
        F.min("valid_from").alias("first_seen"),
        F.max("valid_from").alias("last_change"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("event_type") == "D").alias("deletes"),
        F.count_distinct("partner_id").alias("partners"),
        F.coalesce(F.max(F.when(F.col("is_current"), F.col("event_type") == "D")), F.lit(False)).alias("is_deleted"),
    )


def current_by_partner(scd1_rows: DataFrame) -> DataFrame:
    """Live users per (partner, client name), NULL a group of its own."""
    live = scd1_rows.filter(F.col("event_type") != "D")
    return live.groupBy("partner_id", "client_name").agg(F.count(F.lit(1)).alias("users"))


def start_cohorts(scd1_rows: DataFrame) -> DataFrame:
    """Live users per program and program start month."""
    live = scd1_rows.filter(F.col("event_type") != "D")
    return live.groupBy("program_id", F.trunc("program_start_date", "month").alias("start_month")).agg(
        F.count(F.lit(1)).alias("users")
    )


def top_changed(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most staged changes and their share of all changes.

    The top-k is taken per partition before the final merge, so only ``k``
    rows per partition reach the last step.
    """
    total = staged.agg(F.count(F.lit(1))).scalar()
    counts = staged.groupBy("user_id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), F.asc("user_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("user_id"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "user_id", "changes", (F.col("changes") / total).alias("share")
    )


def ties_per_second(staged: DataFrame) -> DataFrame:
    """(user, time) pairs held by several staged rows."""
    payload = F.struct("event_type", *ATTRIBUTES)
    agg = staged.groupBy("user_id", "updated_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("event_type")).alias("event_types"),
        F.count_distinct(payload).alias("distinct_rows"),
    )
    return agg.filter(F.col("rows") >= 2)


def starts_before(versions: DataFrame, queries: DataFrame, bucket: str = "hour") -> DataFrame:
    """For each query (``user_id``, ``_t``, ``_qid``): how many of the user's
    versions start strictly before ``_t``, as ``_before``.

    Starts and queries are counted per (user, time bucket) with a running
    sum, and earlier buckets are added from a per-(user, bucket) summary, so
    no window holds more than one bucket of one user.
    """
    starts = versions.select("user_id", F.col("valid_from").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_qid"))
    asks = queries.select("user_id", "_t", F.lit(0).alias("_kind"), "_qid")
    events = starts.unionByName(asks).withColumn("_b", time_bucket("_t", bucket))
    inside = Window.partitionBy("user_id", "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn("_in", F.sum("_kind").over(inside))
    totals = events.groupBy("user_id", "_b").agg(F.sum("_kind").alias("_n"))
    earlier = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select("user_id", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prefix"))
    answered = running.filter(F.col("_kind") == 0).join(prefix, ["user_id", "_b"], "inner")
    return answered.select("_qid", (F.col("_in") + F.col("_prefix")).alias("_before"))


def consistency_audit(scd1_rows: DataFrame, versions: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row of problem counts over a pair of maintained dimensions.

    ``gaps`` compares each version's end with its successor's start in start
    order. ``overlaps`` counts intersecting version pairs exactly: a pair
    intersects when the later version starts before the earlier one ends, so
    each version contributes the versions that start inside its interval; what
    that counts too often, itself and pairs that start together, is taken off.
    Both use time buckets, so a hot user is split over many tasks.
    """
    per_user = versions.groupBy("user_id").agg(F.count_if("is_current").alias("_current"))
    users = per_user.agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("_current") != 1).alias("bad_current"))

    starts = versions.select("user_id", "valid_from", "valid_to")
    nxt = next_in_group(starts, "user_id", "valid_from", "_next_from", bucket)
    gaps = nxt.agg(
        F.count_if(F.col("_next_from").isNotNull() & (F.col("valid_to") != F.col("_next_from"))).alias("gaps")
    )

    solid = starts.filter(F.col("valid_from") < F.col("valid_to"))
    asked = solid.select(
        "user_id", F.explode(F.create_map(F.lit("end"), "valid_to", F.lit("start"), "valid_from")).alias("_qid", "_t")
    )
    before = starts_before(solid, asked, bucket).select(F.when(F.col("_qid") == "end", F.col("_before")).otherwise(-F.col("_before")).alias("_n"))
    together = solid.groupBy("user_id", "valid_from").count().select(F.expr("-(count * (count + 1) div 2)").alias("_n"))
    overlaps = before.unionAll(together).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("overlaps"))

    current = versions.filter(F.col("is_current")).select(
        "user_id", F.struct("event_type", *ATTRIBUTES, "file_path", "updated_at").alias("_v2")
    )
    one = scd1_rows.select("user_id", F.struct("event_type", *ATTRIBUTES, "file_path", "updated_at").alias("_v1"))
    mismatch = one.join(current, "user_id", "full_outer").agg(
        F.count_if(~F.col("_v1").eqNullSafe(F.col("_v2"))).alias("scd1_mismatch")
    )
    return users.select(
        F.col("users").cast("bigint"),
        F.col("bad_current").cast("bigint"),
        gaps.select("gaps").scalar().alias("gaps"),
        overlaps.select("overlaps").scalar().alias("overlaps"),
        mismatch.select("scd1_mismatch").scalar().alias("scd1_mismatch"),
    )


def partner_users_by_day(versions: DataFrame) -> DataFrame:
    """Per day and partner with any movement: users at the end of the day, and
    those who joined and left since the end of the day before.

    A version counts for the days whose end it covers. It enters its partner on
    the first of them and leaves on the day after the last; where a user's next
    version has the same partner, the two cancel out, as do moves undone within
    a day. Only counts per day are ordered by time, never the versions.
    """
    first, after = F.to_date("valid_from"), F.to_date("valid_to")
    covering = versions.filter((F.col("event_type") != "D") & (first < after))
    leaving = F.struct(F.when(~F.col("is_current"), after).alias("day"), F.lit(-1).alias("move"))
    moves = covering.select("user_id", "partner_id", F.inline(F.array(F.struct(first.alias("day"), F.lit(1).alias("move")), leaving)))
    net = moves.filter("day is not null").groupBy("user_id", "partner_id", "day").agg(F.sum("move").alias("move"))
    days = net.filter("move <> 0").groupBy("day", "partner_id").agg(
        F.count_if(F.col("move") > 0).alias("users_joined"), F.count_if(F.col("move") < 0).alias("users_left")
    )
    so_far = Window.partitionBy("partner_id").orderBy("day")
    users = F.sum(F.col("users_joined") - F.col("users_left")).over(so_far)
    return days.select("day", "partner_id", users.alias("users"), "users_joined", "users_left")
