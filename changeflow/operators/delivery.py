"""Delivery of change records: de-duplication, redelivery, lag and throughput.

A record is identified by (batch_id, record_pos); copies of a pair are exact.
A change is identified by ``event_id`` and may be delivered in several
batches. Every summary here is a hash aggregate whose partial aggregation
runs before the shuffle, so a hot user, shard or change costs no more than
any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.items import DELIVERED, decode_image, envelope_parts, image_states
from changeflow.operators.asof import with_previous
from changeflow.operators.normalize import cdc_type, distinct_records
from changeflow.operators.staging import ATTRIBUTE_COLUMNS, parse_attributes, uncastable_attributes

RECORD_COLUMNS = [
    "event_id", "batch_id", "record_pos", "event_name", "approx_created_at", "sequence_number",
    "shard_id", "keys", "new_image", "old_image", "size_bytes",
]


def lag_seconds(start: str = "approx_created_at", end: str = "invoked_at") -> Column:
    """Seconds from ``start`` to ``end`` as a double, microsecond exact."""
    return (F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1_000_000.0)).cast("double")


def first_attempt_records(records: DataFrame, invocations: DataFrame) -> DataFrame:
    """Distinct records of first-attempt batches, with the batch's ``invoked_at``."""
    recs = distinct_records(records.select("batch_id", "record_pos", "shard_id", "approx_created_at"))
    first = invocations.filter(F.col("attempt") == 1).select("batch_id", "invoked_at")
    return recs.join(first, "batch_id", "inner")


def delivery_lag_by_day(records: DataFrame, invocations: DataFrame) -> DataFrame:
    """Per change date and shard: records, mean and max lag, records over an hour late."""
    lagged = first_attempt_records(records, invocations).withColumn("lag", lag_seconds())
    return lagged.groupBy(F.to_date("approx_created_at").alias("change_date"), "shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > 3600).alias("late_records"),
    )


def delivery_lag_quantiles(records: DataFrame, invocations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per shard: records and approximate 50th, 90th and 99th percentile lag.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most one part in ``accuracy`` of the group's count.
    """
    lagged = first_attempt_records(records, invocations).withColumn("lag", lag_seconds())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lagged.groupBy("shard_id").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "shard_id",
        "records",
        F.col("_q")[0].alias("lag_p50"),
        F.col("_q")[1].alias("lag_p90"),
        F.col("_q")[2].alias("lag_p99"),
    )


def shard_throughput_by_hour(records: DataFrame, invocations: DataFrame) -> DataFrame:
    """Per shard and hour of processing: batches, records and the largest batch."""
    per_batch = distinct_records(records.select("batch_id", "record_pos")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    batches = invocations.filter(F.col("attempt") == 1).select("batch_id", "shard_id", "invoked_at")
    joined = batches.join(per_batch, "batch_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0).cast("bigint")))
    hour = F.date_trunc("hour", "invoked_at").cast("timestamp_ntz").alias("hour")
    return joined.groupBy("shard_id", hour).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("_n").alias("records"), F.max("_n").alias("max_batch")
    )


def redelivered_records(records: DataFrame, invocations: DataFrame) -> DataFrame:
    """Changes delivered in two or more batches."""
    pairs = records.select("event_id", "batch_id").distinct()
    timed = pairs.join(invocations.select("batch_id", "invoked_at"), "batch_id", "inner")
    agg = timed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("invoked_at", "batch_id")).alias("_first"),
        F.max("invoked_at").alias("last_invoked_at"),
    )
    return agg.filter(F.col("deliveries") >= 2).select(
        "event_id", "deliveries", F.col("_first.batch_id").alias("first_batch_id"), "last_invoked_at"
    )


def dedupe_records(records: DataFrame, invocations: DataFrame) -> DataFrame:
    """One row per change: its earliest delivery by batch time, batch, position."""
    timed = records.join(invocations.select("batch_id", "invoked_at"), "batch_id", "inner")
    packed = F.struct("invoked_at", "batch_id", "record_pos", *[c for c in RECORD_COLUMNS if c not in ("batch_id", "record_pos", "event_id")])
    best = timed.groupBy("event_id").agg(F.min(packed).alias("_r"))
    return best.select(*[F.col("event_id") if c == "event_id" else F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS])


def rebuild_item_state(records: DataFrame, invocations: DataFrame, key: str = "user_id") -> DataFrame:
    """Each key's final item, replaying changes in source order.

    Source order is the change time, then the sequence number as an integer;
    it does not depend on when batches were processed. A key whose last
    change is a delete is absent.
    """
    deduped = dedupe_records(records, invocations)
    parts = deduped.withColumn("_e", envelope_parts("new_image", "keys", key)).filter(F.col("_e.status") == DELIVERED)
    packed = F.struct(
        F.col("approx_created_at"),
        # As an integer of any length: more digits are more, equal ones compare as text.
        F.length(F.ltrim(F.col("sequence_number"), F.lit("0"))).alias("_digits"),
        F.ltrim(F.col("sequence_number"), F.lit("0")).alias("_seq"),
        cdc_type("event_name").alias("cdc_type"),
        F.col("_e.item").alias("item"),
        F.col("sequence_number"),
    )
    last = parts.groupBy(F.col("_e.key").alias(key)).agg(F.max(packed).alias("_l"))
    return last.filter(F.col("_l.cdc_type") != "D").select(
        key,
        F.col("_l.item").alias("item"),
        F.col("_l.approx_created_at").alias("last_changed_at"),
        F.col("_l.sequence_number").alias("sequence_number"),
    )


def _tagged_key_text(tagged_json: Column, key: str) -> Column:
    """The key's value of a type-tagged item as text (``S`` as is, ``N`` normalised)."""
    v = F.try_parse_json(tagged_json)
    s = F.try_variant_get(v, f"$.{key}.S", "string")
    number = F.try_variant_get(v, f"$.{key}.N", "string")
    whole = number.try_cast("decimal(38,0)")
    exact = number.try_cast("double") == whole.cast("double")
    n = F.when(exact, whole.cast("string")).otherwise(number.try_cast("double").cast("string"))
    return F.coalesce(s, n)


#: Entries of the sketch that finds hot users.
TRACKED_USERS = 20_000


def hot_users(records: DataFrame, share: float = 0.0075, key: str = "user_id") -> DataFrame:
    """Users with at least ``share`` of all changes, one count per change.

    Users are counted in one pass by a frequent-items sketch of TRACKED_USERS
    entries, whatever their number; a count is off by a few in TRACKED_USERS of
    all changes at most.
    """
    changes = records.select(
        "event_id", F.coalesce(_tagged_key_text(F.col("keys"), key), _tagged_key_text(F.col("new_image"), key)).alias(key)
    )
    one_per_change = changes.groupBy("event_id").agg(F.max(key).alias(key)).filter(F.col(key).isNotNull())
    most = math.ceil(2 / share)
    sketch = one_per_change.agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k({key}, {most}, {max(TRACKED_USERS, most)})").alias("_top")
    )
    found = sketch.select("_total", F.inline("_top").alias(key, "_n"))
    return found.filter(F.col("_n") >= F.col("_total") * F.lit(share)).select(
        key, F.col("_n").cast("double").alias("records_estimate")
    )


def decoded_pairs(records: DataFrame) -> DataFrame:
    """Distinct records whose new and old images are both present and decodable."""
    recs = distinct_records(records.select("batch_id", "record_pos", "event_id", "new_image", "old_image"))
    dec = recs.select(
        "batch_id", "record_pos", "event_id",
        decode_image("new_image").alias("n"), decode_image("old_image").alias("o"),
    )
    return dec.filter(F.col("n.item").isNotNull() & F.col("o.item").isNotNull()).select(
        "batch_id", "record_pos", "event_id",
        F.col("n.item").alias("new_item"), F.col("o.item").alias("old_item"),
        F.try_variant_get(F.try_parse_json("n.item"), "$.user_id", "string").alias("user_id"),
    )


def noop_modifications(records: DataFrame) -> DataFrame:
    """Records whose decoded new item equals the old one.

    Decoded items are canonical JSON text, so text equality is JSON equality.
    """
    pairs = decoded_pairs(records)
    return pairs.filter(F.col("new_item") == F.col("old_item")).select("batch_id", "record_pos", "event_id", "user_id")


def image_diff(records: DataFrame) -> DataFrame:
    """Per modification, the top-level attributes whose decoded values differ."""
    pairs = decoded_pairs(records).withColumns(
        {
            "_old": F.from_json("old_item", "map<string,variant>"),
            "_new": F.from_json("new_item", "map<string,variant>"),
        }
    )
    names = pairs.select(
        "batch_id", "record_pos", "user_id", "_old", "_new",
        F.explode(F.array_union(F.map_keys("_old"), F.map_keys("_new"))).alias("attribute"),
    )
    values = names.select(
        "batch_id", "record_pos", "user_id", "attribute",
        F.to_json(F.col("_old")[F.col("attribute")]).alias("old_value"),
        F.to_json(F.col("_new")[F.col("attribute")]).alias("new_value"),
    )
    return values.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def image_chain(records: DataFrame, invocations: DataFrame, key: str = "user_id") -> DataFrame:
    """One narrow row per change: its key, place in source order, and what its
    images say. Changes without a usable key are left out."""
    states = dedupe_records(records, invocations).withColumn("_s", image_states("keys", "new_image", "old_image", key))
    return states.select(
        "event_id", F.col("_s.key").alias(key), "approx_created_at", "sequence_number", "_s.new_state", "_s.old_state"
    ).filter(F.col(key).isNotNull())


def chain_breaks(chain: DataFrame, key: str = "user_id") -> DataFrame:
    """Changes whose old image isn't the new image of the key's change just
    before: something in between was lost or damaged."""
    # As an integer of any length: more digits are more, equal ones compare as text.
    number = F.ltrim(F.col("sequence_number"), F.lit("0"))
    linked = with_previous(
        chain, key, "approx_created_at", [F.length(number), number, F.col("event_id")], ["event_id", "approx_created_at", "new_state"]
    )
    broken = linked.filter(F.col("previous").isNotNull() & ~F.col("old_state").eqNullSafe(F.col("previous.new_state")))
    return broken.select(
        "event_id", key, F.col("previous.event_id").alias("previous_event_id"),
        lag_seconds("previous.approx_created_at", "approx_created_at").alias("gap_seconds"),
    )


def reconcile(items: DataFrame, versions: DataFrame) -> DataFrame:
    """Users on whom the source's final items and the dimension's current,
    not deleted rows disagree.

    ``problem`` is ``missing`` (only the source has the user), ``not_deleted``
    (only the dimension), ``uncastable`` (the source holds values that staging
    refuses) or ``differs``; ``attributes`` names those concerned.
    """
    source = uncastable_attributes(items.select("user_id", "item", F.col("last_changed_at").alias("source_changed_at")), "item")
    current = versions.filter(F.col("is_current") & (F.col("event_type") != "D"))
    current = current.select("user_id", F.col("updated_at").alias("dimension_updated_at"), F.struct(*ATTRIBUTE_COLUMNS).alias("_d"))
    both = source.join(current, "user_id", "full")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"_d.{c}")), F.lit(c)) for c in sorted(ATTRIBUTE_COLUMNS)
    )))
    one_sided = F.when(F.col("_d").isNull(), "missing").when(F.col("source_changed_at").isNull(), "not_deleted")
    problem = F.coalesce(
        one_sided, F.when(F.size("uncastable") > 0, "uncastable"), F.when(F.size("_differing") > 0, "differs")
    )
    none = F.array().cast("array<string>")
    attributes = F.when(F.col("problem") == "uncastable", F.col("uncastable")).when(F.col("problem") == "differs", F.col("_differing"))
    return both.withColumn("_differing", differing).withColumn("problem", problem).filter("problem is not null").select(
        "user_id", "problem", F.coalesce(attributes, none).alias("attributes"), "source_changed_at", "dimension_updated_at"
    )


def trace_to_versions(outcomes: DataFrame, versions: DataFrame) -> DataFrame:
    """Where each normalised record went.

    ``outcome`` is ``skipped`` or ``rejected`` by the normaliser, ``quarantined``
    by staging, ``version`` if the user's Type 2 version of that second has the
    record's values, or ``superseded`` if another record of that second was
    chosen. Records meet versions by user and second, so a busy user's spread.
    """
    typed = parse_attributes(outcomes)
    held = versions.select(
        F.col("user_id").alias("_user"), F.col("valid_from").alias("_at"), "user_scd2_id",
        F.struct("event_type", *ATTRIBUTE_COLUMNS).alias("_version"),
    )
    staged = (F.col("status") == DELIVERED) & F.col("reason").isNull()
    found = typed.join(held, staged & (F.col("user_id") == F.col("_user")) & (F.col("updated_at") == F.col("_at")), "left")
    same = F.struct(F.col("cdc_type").alias("event_type"), *ATTRIBUTE_COLUMNS).eqNullSafe(F.col("_version"))
    outcome = (
        F.when(F.col("status") != DELIVERED, F.col("status"))
        .when(F.col("reason").isNotNull(), "quarantined")
        .when(same, "version")
        .otherwise("superseded")
    )
    return found.select("batch_id", "record_pos", "event_id", "user_id", outcome.alias("outcome"), "user_scd2_id")
