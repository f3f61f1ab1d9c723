"""Profiles of the landing table, its files and the new-object notices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json_text import parse_whole
from changeflow.operators.delivery import lag_seconds
from changeflow.operators.staging import arrival_date, parse_attributes, stamped_at

PARQUET_PREFIX = "landing/parquet/"
PARQUET_SUFFIX = ".parquet"


def json_type(v: Column) -> Column:
    """The JSON type name of a variant value."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .otherwise("number")
    )


def object_fields(text: Column) -> Column:
    """Top-level fields of a JSON object as ``map<string, variant>``; NULL otherwise."""
    return F.try_variant_get(parse_whole(text), "$", "map<string,variant>")


def daily_change_counts(landing: DataFrame) -> DataFrame:
    """Per arrival day and change type: rows and distinct users."""
    return landing.groupBy(arrival_date().alias("arrival_date"), "cdc_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


def approx_distinct_users_by_day(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival day: rows, and distinct users estimated by HyperLogLog++.

    The sketch per day is a few kilobytes however many users there are.
    """
    return landing.groupBy(arrival_date().alias("arrival_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def attribute_schema(landing: DataFrame, text_col: str = "user_attributes") -> DataFrame:
    """Every top-level attribute name with the rows carrying it and its JSON types."""
    fields = landing.select(F.explode(object_fields(F.col(text_col))).alias("attribute", "_v"))
    return fields.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set(json_type(F.col("_v")))).alias("types")
    )


def key_case_collisions(landing: DataFrame, text_col: str = "user_attributes") -> DataFrame:
    """Attribute names that differ only by letter case."""
    names = landing.select(F.map_keys(object_fields(F.col(text_col))).alias("_k")).filter(F.col("_k").isNotNull())
    spellings = names.select(F.explode("_k").alias("name")).groupBy(F.lower("name").alias("folded_name")).agg(
        F.sort_array(F.collect_set("name")).alias("spellings")
    )
    rows = names.select(F.explode(F.array_distinct(F.transform("_k", lambda k: F.lower(k)))).alias("folded_name")).groupBy(
        "folded_name"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return spellings.filter(F.size("spellings") >= 2).join(rows, "folded_name", "inner")


def landing_file_stats(landing: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per landing file: partition, rows, users, stamp range and notices."""
    files = landing.groupBy("object_key").agg(
        F.max("year").alias("year"),
        F.max("month").alias("month"),
        F.max("day").alias("day"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.min("processing_timestamp").alias("min_stamp"),
        F.max("processing_timestamp").alias("max_stamp"),
    )
    noticed = notices.groupBy("object_key").agg(
        F.count_distinct("notice_id").alias("notices"),
        F.min(F.struct("event_time", "notice_id", "size_bytes")).alias("_first"),
    )
    joined = files.join(noticed, "object_key", "left")
    return joined.select(
        "object_key", "year", "month", "day", "rows", "users", "min_stamp", "max_stamp",
        F.coalesce("notices", F.lit(0).cast("bigint")).alias("notices"),
        F.col("_first.size_bytes").alias("size_bytes"),
    )


def landing_partitions(landing: DataFrame) -> DataFrame:
    """Rows and files per (year, month, day) partition, as zero-padded text."""
    return landing.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("object_key").alias("file_count")
    )


def is_parquet_landing(key: Column) -> Column:
    """Parquet landing files only: not the JSON copies and not error files."""
    return key.startswith(PARQUET_PREFIX) & key.endswith(PARQUET_SUFFIX)


def key_partitions(key: Column) -> list[Column]:
    """``year``, ``month``, ``day`` read from ``year=/month=/day=`` path segments."""
    return [
        F.regexp_extract(key, r"(?:^|/)year=([^/]+)/", 1).alias("year"),
        F.regexp_extract(key, r"(?:^|/)month=([^/]+)/", 1).alias("month"),
        F.regexp_extract(key, r"(?:^|/)day=([^/]+)/", 1).alias("day"),
    ]


def partitions_to_refresh(notices: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Date partitions that received new Parquet landing files since ``since``."""
    fresh = notices.filter((F.col("event_time") >= F.lit(since).cast("timestamp_ntz")) & is_parquet_landing(F.col("object_key")))
    return fresh.groupBy(*key_partitions(F.col("object_key"))).agg(
        F.count_distinct("object_key").alias("new_files"), F.min("event_time").alias("first_notice")
    )


def duplicate_notices(notices: DataFrame) -> DataFrame:
    """Notices delivered more than once; copies share every column."""
    agg = notices.groupBy("notice_id").agg(
        F.max("object_key").alias("object_key"), F.max("event_time").alias("event_time"), F.count(F.lit(1)).alias("copies")
    )
    return agg.filter(F.col("copies") >= 2)


def notice_lag_by_file(landing: DataFrame, notices: DataFrame) -> DataFrame:
    """Per landing file, the seconds from its rows' newest and oldest stamp to the
    first notice about it.

    Stamps that are no time don't count. Files without a notice stay, with NULL.
    """
    files = landing.groupBy("object_key").agg(
        F.max(stamped_at()).alias("newest_stamp"), F.min(stamped_at()).alias("oldest_stamp")
    )
    noticed = notices.groupBy("object_key").agg(F.min("event_time").alias("first_notice"))
    return files.join(noticed, "object_key", "left").select(
        "object_key", "newest_stamp", "oldest_stamp", "first_notice",
        lag_seconds("newest_stamp", "first_notice").alias("lag_s"),
        lag_seconds("oldest_stamp", "first_notice").alias("longest_lag_s"),
    )


def reject_summary(landing: DataFrame) -> DataFrame:
    """Quarantined rows per arrival day and reason, with their share of the day."""
    rejected = (
        parse_attributes(landing)
        .filter(F.col("reason").isNotNull())
        .groupBy(arrival_date().alias("arrival_date"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    totals = landing.groupBy(arrival_date().alias("arrival_date")).agg(F.count(F.lit(1)).alias("_all"))
    return rejected.join(totals, "arrival_date", "inner").select(
        "arrival_date", "reason", "rejected", (F.col("rejected") / F.col("_all")).alias("share")
    )


def quarantine_by_file(landing: DataFrame) -> DataFrame:
    """Quarantined rows per landing file and reason, with the users they hold.

    Points at the files, and so the producer runs, that wrote bad rows.
    """
    failing = parse_attributes(landing).filter(F.col("reason").isNotNull())
    return failing.groupBy("object_key", "year", "month", "day", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


def late_arrivals_by_day(staged_with_partitions: DataFrame) -> DataFrame:
    """Per arrival day: staged rows, those stamped on an earlier day, and the longest delay in days.

    Rows that land after their stamp's day are the ones a mark-based increment
    can skip.
    """
    arrival = arrival_date()
    days_late = F.datediff(arrival, F.to_date("updated_at"))
    return staged_with_partitions.groupBy(arrival.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(days_late >= 1).alias("late_rows"),
        F.max(days_late).alias("max_days_late"),
    )
