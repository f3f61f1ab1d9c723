"""The change normaliser: change records to envelopes.

Each delivered change record becomes one envelope ``{user_id, cdc_type,
processing_timestamp, user_attributes}``. The stamp is the processing time of
the record's delivery batch, cut to the second, so every record of a batch
carries the same stamp. All of it is narrow work except the de-duplication of
repeated rows of one (batch, position), which shuffles on that pair, and the
lookup of the batch stamp, a join on ``batch_id`` that adaptive execution
broadcasts when the batch table is small enough at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.items import DELIVERED, REJECTED, SKIPPED, change_parts, decode_image, envelope_parts

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ENVELOPE_COLUMNS = ["user_id", "cdc_type", "processing_timestamp", "user_attributes"]
PARTITION_COLUMNS = ["year", "month", "day"]


def cdc_type(event_name: Column | str) -> Column:
    """INSERT is I, MODIFY is U, REMOVE is D; anything else, NULL included, is U."""
    e = F.col(event_name) if isinstance(event_name, str) else event_name
    return (
        F.when(e == "INSERT", "I").when(e == "MODIFY", "U").when(e == "REMOVE", "D").otherwise("U")
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (batch_id, record_pos).

    Rows sharing the pair are exact copies, so any one of them will do. A
    stream keeps only the pair in its state.
    """
    return records.dropDuplicates(["batch_id", "record_pos"])


def date_partitions(ts: Column | str) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` text of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.date_format(t, "yyyy").alias("year"),
        F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"),
    ]


def batch_stamps(invocations: DataFrame) -> DataFrame:
    """``batch_id`` with its stamp text and the stamp's date partitions."""
    return invocations.select(
        "batch_id",
        F.date_format("invoked_at", STAMP_FORMAT).alias("processing_timestamp"),
        *date_partitions("invoked_at"),
    )


def classify_changes(records: DataFrame, invocations: DataFrame | None = None, key: str = "user_id") -> DataFrame:
    """Every distinct record with its normalisation outcome.

    A batch is stamped with its time in ``invocations``. One that isn't there
    (yet), or any batch without that table, is stamped from the clock.

    Columns: the record's own columns, ``status`` (delivered, skipped or
    rejected), the envelope fields (NULL unless delivered), ``item`` (the
    decoded chosen image) and the date partitions of the stamp.
    """
    recs = distinct_records(records)
    decoded = recs.withColumn("_env", envelope_parts("new_image", "keys", key))
    now = F.current_timestamp()
    clock = [F.date_format(now, STAMP_FORMAT).alias("processing_timestamp"), *date_partitions(now)]
    names = ["processing_timestamp", *PARTITION_COLUMNS]
    if invocations is None:
        stamped = decoded.withColumns(dict(zip(names, clock)))
    else:
        looked_up = decoded.join(batch_stamps(invocations), "batch_id", "left")
        stamped = looked_up.withColumns({n: F.coalesce(F.col(n), c) for n, c in zip(names, clock)})
    return (
        stamped
        .select(
            *recs.columns,
            F.col("_env.status").alias("status"),
            F.col("_env.key").alias(key),
            cdc_type("event_name").alias("cdc_type"),
            "processing_timestamp",
            F.col("_env.attributes").alias("user_attributes"),
            F.col("_env.item").alias("item"),
            *PARTITION_COLUMNS,
        )
    )


def document_records(documents: DataFrame) -> DataFrame:
    """Delivery batches, one JSON ``document`` with a ``Records`` list each, as
    one row per record.

    Adds ``record_pos`` (place in the list, from 0), ``record`` (its own text,
    exactly as it came), ``event_name`` and ``change`` to the other columns. A
    document that isn't one JSON object with such a list stays one row, with
    itself as ``record`` and no ``record_pos``.
    """
    # As the only element of an array, so that text behind the document shows.
    parsed = F.from_json(F.concat(F.lit("["), "document", F.lit("]")), "array<struct<Records: array<string>>>")
    listed = documents.withColumn("_docs", parsed).withColumn("_list", F.when(F.size("_docs") == 1, F.col("_docs")[0]["Records"]))
    others = [c for c in documents.columns if c != "document"]
    # An empty list delivers nothing; a missing one leaves the document itself.
    whole = F.array(F.struct(F.lit(None).cast("int").alias("record_pos"), F.col("document").alias("record")))
    rows = F.transform("_list", lambda r, i: F.struct(i.alias("record_pos"), r.alias("record")))
    records = listed.select(*others, F.inline(F.coalesce(rows, whole)))
    fields = F.from_json("record", "eventName string, dynamodb string")
    return records.withColumn("_f", F.when(F.col("record_pos").isNotNull(), fields)).select(
        *others, "record_pos", "record", F.col("_f.eventName").alias("event_name"), F.col("_f.dynamodb").alias("change")
    )


def classify_documents(documents: DataFrame, handled_at: str | dt.datetime | None = None, key: str = "user_id") -> DataFrame:
    """Every record of batch documents with its outcome, as ``classify_changes``
    gives it, plus ``raw_record`` (the text of a rejected one).

    All records are stamped with the time at which the batch is handled: the
    clock, or ``handled_at``. Nothing is looked up, compared or shuffled, so a
    stream of documents keeps no state.
    """
    now = F.current_timestamp() if handled_at is None else F.lit(handled_at).cast("timestamp_ntz")
    records = document_records(documents)
    decoded = records.withColumn("_env", change_parts("change", key))
    unread = F.col("record_pos").isNull() | ~F.coalesce(F.col("record").startswith("{"), F.lit(False))
    status = F.when(unread, REJECTED).otherwise(F.col("_env.status"))
    others = [c for c in documents.columns if c != "document"]
    return decoded.select(
        *others,
        "record_pos",
        F.col("_env.key").alias(key),
        cdc_type("event_name").alias("cdc_type"),
        F.date_format(now, STAMP_FORMAT).alias("processing_timestamp"),
        F.col("_env.attributes").alias("user_attributes"),
        *date_partitions(now),
        status.alias("status"),
        F.when(status == REJECTED, F.col("record")).alias("raw_record"),
    )


def envelopes(classified: DataFrame, key: str = "user_id") -> DataFrame:
    """The delivered envelopes with their batch position and partitions."""
    return classified.filter(F.col("status") == DELIVERED).select(
        "batch_id", "record_pos", key, "cdc_type", "processing_timestamp", "user_attributes", *PARTITION_COLUMNS
    )


def normalize_changes(records: DataFrame, invocations: DataFrame | None = None, key: str = "user_id") -> DataFrame:
    """Change records to envelopes stamped with their batch's processing time."""
    return envelopes(classify_changes(records, invocations, key), key)


def ndjson_lines(df: DataFrame, key: str = "user_id") -> DataFrame:
    """One JSON line per envelope, ``value``, with the date partitions.

    ``user_attributes`` is embedded as a nested object. Its text is spliced in
    as it is, so numbers keep every digit and nothing is parsed again.
    """
    shell = F.to_json(F.struct(key, "cdc_type", "processing_timestamp"))
    attrs = F.coalesce(F.col("user_attributes"), F.lit("null"))
    return df.withColumn("_shell", shell).select(
        F.concat(
            F.expr("left(_shell, length(_shell) - 1)"), F.lit(',"user_attributes":'), attrs, F.lit("}")
        ).alias("value"),
        *PARTITION_COLUMNS,
    )


def batch_metrics(classified: DataFrame, invocations: DataFrame) -> DataFrame:
    """Per delivery batch: records received, delivered, skipped and rejected.

    Counts are pre-aggregated per batch before the join, and a batch without
    records reports zeros.
    """
    counts = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("status") == DELIVERED).alias("delivered"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"),
    )
    out = invocations.select("batch_id", "shard_id", "attempt").join(counts, "batch_id", "left")
    return out.select(
        "batch_id",
        "shard_id",
        "attempt",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("received", "delivered", "skipped", "rejected")],
    )


def decode_items(records: DataFrame) -> DataFrame:
    """Decoded new and old images of every distinct record, with ok flags."""
    recs = distinct_records(records.select("batch_id", "record_pos", "new_image", "old_image"))
    return (
        recs.select("batch_id", "record_pos", decode_image("new_image").alias("n"), decode_image("old_image").alias("o"))
        .select(
            "batch_id",
            "record_pos",
            F.col("n.item").alias("new_item"),
            F.col("o.item").alias("old_item"),
            F.col("n.ok").alias("new_ok"),
            F.col("o.ok").alias("old_ok"),
        )
    )
