"""Continuous staging, counting, de-duplication and dimension refresh.

Stateless staging uses file sinks, which commit each micro-batch exactly
once. Work that must read what earlier micro-batches wrote (first arrivals,
dimension rebuilds) runs in ``foreachBatch`` and commits into a table store
under the micro-batch id: a replayed micro-batch finds its own commit and
skips it, so no row is written twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import scd, staging
from changeflow.operators.landing_profile import is_parquet_landing
from changeflow.operators.staging import arrival_date
from changeflow.session import session_setting, state_partitions
from changeflow.sources.store import TableStore

LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in staging.LANDING_COLUMNS])
NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("notice_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_kind", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("sequencer", T.StringType()),
    ]
)
FIRST_ARRIVAL_COLUMNS = ["event_id", "batch_id", "record_pos", "event_name", "approx_created_at", "keys"]

# The staged table a stream keeps is partitioned by a hash bucket of the
# user, so rebuilding the affected users reads only their buckets.
USER_BUCKETS = 64
USER_BUCKET = "_user_bucket"


def user_bucket(key: str = "user_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(USER_BUCKETS)).cast("int")


def _start(writer, checkpoint: str, catch_up: bool, interval: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=interval)
    return writer.start(path) if path else writer.start()


def landed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed rows (with their ``object_key``) arriving as Parquet files."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_staging(
    landed: DataFrame, staged_path: str, quarantine_path: str, checkpoint_root: str,
    loaded_at: str | dt.datetime | None = None, catch_up: bool = False, interval: str = "60 seconds",
) -> list[StreamingQuery]:
    """Stage landed rows continuously into a staged and a quarantine file sink."""
    classified = staging.classify_landing(landed, loaded_at)
    staged = staging.staged_rows(classified).writeStream.format("parquet").outputMode("append")
    quarantined = staging.quarantined_rows(classified).writeStream.format("parquet").outputMode("append")
    return [
        _start(staged, f"{checkpoint_root}/staged", catch_up, interval, staged_path),
        _start(quarantined, f"{checkpoint_root}/quarantine", catch_up, interval, quarantine_path),
    ]


def start_daily_counts(
    landed: DataFrame, store: TableStore, checkpoint: str, catch_up: bool = False, interval: str = "60 seconds",
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep rows and distinct users per arrival day and change type.

    The stream's state holds one counter per (day, type, user); each
    micro-batch replaces the small result table, tagged with its id.
    ``partitions`` sizes that state (default: the cluster's parallelism).
    """
    per_user = landed.groupBy(arrival_date().alias("arrival_date"), "cdc_type", "user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        result = batch.groupBy("arrival_date", "cdc_type").agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("users")
        )
        store.replace("daily_change_counts", result, tag=str(epoch))

    writer = per_user.writeStream.outputMode("complete").foreachBatch(publish)
    spark = landed.sparkSession
    with session_setting(spark, "spark.sql.shuffle.partitions", state_partitions(spark, partitions)):
        return _start(writer, checkpoint, catch_up, interval)


def start_first_arrivals(
    records: DataFrame, store: TableStore, checkpoint: str, catch_up: bool = False, interval: str = "60 seconds"
) -> StreamingQuery:
    """Pass each change on once: its first arrival in (batch_id, record_pos) order.

    Within a micro-batch the earliest row per ``event_id`` wins; rows whose
    ``event_id`` was passed on by an earlier micro-batch are dropped, with no
    time limit on how late a repeat may come.
    """

    def first_seen(batch: DataFrame, epoch: int) -> None:
        tag = str(epoch)
        if store.has_tag("first_arrivals", tag):
            return
        packed = F.struct(*[F.col(c) for c in FIRST_ARRIVAL_COLUMNS[1:]])
        best = batch.groupBy("event_id").agg(F.min(packed).alias("_r")).select(
            "event_id", *[F.col(f"_r.{c}").alias(c) for c in FIRST_ARRIVAL_COLUMNS[1:]]
        )
        if store.exists("first_arrivals"):
            best = best.join(store.read("first_arrivals").select("event_id"), "event_id", "left_anti")
        store.append("first_arrivals", best, tag=tag)

    writer = records.select(*FIRST_ARRIVAL_COLUMNS).writeStream.foreachBatch(first_seen)
    return _start(writer, checkpoint, catch_up, interval)


def rebuild_dimensions(store: TableStore, new_staged: DataFrame, loaded_at: str | dt.datetime | None, tag: str) -> None:
    """Rebuild every affected user's versions from all of its staged rows.

    Rows of files that arrive late are therefore placed where they belong,
    unlike the mark-based increment. Users without new rows are untouched.
    """
    affected = new_staged.select(USER_BUCKET, "user_id").distinct()
    history = store.read("user_cdc").join(affected, [USER_BUCKET, "user_id"], "left_semi")
    affected = affected.select("user_id")
    for name, build in (("user_scd2", scd.scd2), ("user_scd1", scd.scd1)):
        rebuilt = build(history, loaded_at)
        if store.exists(name):
            kept = store.read(name).join(affected, "user_id", "left_anti")
            rebuilt = kept.unionByName(rebuilt)
        store.replace(name, rebuilt, tag=tag)


def stage_and_rebuild(store: TableStore, landed_rows: DataFrame, loaded_at: str | dt.datetime | None, tag: str) -> None:
    """Append the staged form of ``landed_rows`` and rebuild affected users.

    Rows meet by bucket before they are written: a bucket then gets a file or a
    few by its size, not one from every task.
    """
    classified = staging.classify_landing(landed_rows, loaded_at)
    outputs = {
        "user_cdc": (staging.STAGED, [*staging.STAGED_COLUMNS, USER_BUCKET]),
        "user_cdc_quarantine": (staging.QUARANTINED, staging.QUARANTINE_COLUMNS),
    }
    rows = staging.outcome_rows(classified).withColumn(USER_BUCKET, user_bucket()).hint("rebalance", USER_BUCKET)
    store.write_outcomes(rows, "_outcome", outputs, kind="append", tag=tag, sub_partition=USER_BUCKET)
    own_part = [c[2] for c in store.commits("user_cdc") if c[3] == tag]
    reader = store.spark.read.schema(store.schema("user_cdc"))
    new_rows = reduce(DataFrame.unionByName, [reader.option("basePath", p).parquet(p) for p in own_part])
    rebuild_dimensions(store, new_rows, loaded_at, tag)
    store.compact("user_cdc", partition_by=[USER_BUCKET])
    store.compact("user_cdc_quarantine")


def start_notice_refresh(
    notices: DataFrame, landed: DataFrame, store: TableStore, checkpoint: str,
    loaded_at: str | dt.datetime | None = None, catch_up: bool = False, interval: str = "60 seconds",
) -> StreamingQuery:
    """Load each newly noticed Parquet landing file once and refresh the dimensions.

    ``landed`` is the landing table with each row's ``object_key``. Notices
    for JSON copies and error files are ignored, and a key noticed again is
    not loaded again. Rows are found by their file alone, whatever dates its
    name or they carry.
    """

    def refresh(batch: DataFrame, epoch: int) -> None:
        tag = str(epoch)
        keys = batch.filter(is_parquet_landing(F.col("object_key"))).select("object_key").distinct()
        if store.exists("loaded_files"):
            keys = keys.join(store.read("loaded_files"), "object_key", "left_anti")
        rows = landed.join(keys, "object_key", "left_semi")
        stage_and_rebuild(store, rows, loaded_at, tag)
        store.append("loaded_files", keys, tag=tag)

    writer = notices.select("object_key").writeStream.foreachBatch(refresh)
    return _start(writer, checkpoint, catch_up, interval)


def start_landing_refresh(
    landed: DataFrame, store: TableStore, checkpoint: str,
    loaded_at: str | dt.datetime | None = None, catch_up: bool = False, interval: str = "60 seconds",
) -> StreamingQuery:
    """Stage each micro-batch of landed rows and refresh the affected users."""

    def refresh(batch: DataFrame, epoch: int) -> None:
        stage_and_rebuild(store, batch, loaded_at, str(epoch))

    writer = landed.writeStream.foreachBatch(refresh)
    return _start(writer, checkpoint, catch_up, interval)
