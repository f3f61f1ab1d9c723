"""Ingest jobs: change records to landed envelopes, and delivery reports.

The normaliser's outcome for every record is written once to the run folder;
the NDJSON landing, the Parquet landing, the error folder and the batch
metrics are all read from that table. The item decoder therefore runs once
per record, and a lost executor recomputes only its own tasks, never a
downstream sink from scratch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.items import DELIVERED, REJECTED
from changeflow.operators import delivery, normalize, scd
from changeflow.plans.models import stage_into
from changeflow.operators.delivery import RECORD_COLUMNS
from changeflow.session import run_folder, shared_root, use_utc
from changeflow.sources import landing
from changeflow.sources.store import TableStore
from changeflow.sources.tables import read_table

FIRST_LOAD = "2025-11-01 00:00:00"
OUTPUT_COLUMNS = ["batch_id", "record_pos", "user_id", "cdc_type", "processing_timestamp", "user_attributes", "year", "month", "day"]


@dataclass
class LandingRun:
    """The folders one ingest run writes."""

    root: str

    @property
    def outcomes(self) -> str:
        return f"{self.root}/normalised"

    @property
    def json(self) -> str:
        return f"{self.root}/landing/json"

    @property
    def parquet(self) -> str:
        return f"{self.root}/landing/parquet"

    @property
    def errors(self) -> str:
        return f"{self.root}/error-data"


def records_and_batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The change records and their delivery batches, in a UTC session."""
    use_utc(spark)
    return read_table(spark, folder, "change_records"), read_table(spark, folder, "invocations")


def normalise_and_land(spark: SparkSession, records: DataFrame, invocations: DataFrame, run: LandingRun) -> DataFrame:
    """Normalise records once, then land envelopes and rejects from that result.

    Returns the stored outcomes: one row per distinct record with its status,
    envelope fields and partitions.
    """
    classified = normalize.classify_changes(records, invocations)
    raw = F.to_json(F.struct(*RECORD_COLUMNS))
    return land_outcomes(spark, classified.select(
        *OUTPUT_COLUMNS, "event_id", "status", F.when(F.col("status") == REJECTED, raw).alias("raw_record")
    ), run)


def land_outcomes(spark: SparkSession, outcomes: DataFrame, run: LandingRun) -> DataFrame:
    """Store normalisation outcomes, then land envelopes and rejects from there."""
    outcomes.write.mode("errorifexists").parquet(run.outcomes)
    stored = spark.read.parquet(run.outcomes)
    delivered = stored.filter(F.col("status") == DELIVERED)
    landing.write_json_landing(delivered, run.json)
    landing.write_parquet_landing(delivered, run.parquet)
    rejects = stored.filter(F.col("status") == REJECTED).select(F.col("raw_record").alias("value"), "year", "month", "day")
    landing.write_error_lines(rejects, run.errors)
    return stored


def normalize_change_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise every delivered record and land NDJSON, Parquet and errors.

    Returns the delivered envelopes with their batch position; the batch
    metrics of the run are stored beside the landing folders.
    """
    records, invocations = records_and_batches(spark, folder)
    run = LandingRun(run_folder(spark, "normalise"))
    stored = normalise_and_land(spark, records, invocations, run)
    normalize.batch_metrics(stored, invocations).write.parquet(f"{run.root}/batch_metrics")
    return stored.filter(F.col("status") == DELIVERED).select(*OUTPUT_COLUMNS)


def normalize_documents(spark: SparkSession, documents: DataFrame, handled_at: str | None = None) -> DataFrame:
    """Normalise delivery batches as they come: ``documents`` holds a
    ``batch_id`` and a JSON ``document`` with a ``Records`` list.

    Envelopes land as NDJSON and Parquet by date, rejected records in an error
    folder. Returns the delivered envelopes with their place in the batch.
    """
    use_utc(spark)
    run = LandingRun(run_folder(spark, "normalise-documents"))
    stored = land_outcomes(spark, normalize.classify_documents(documents, handled_at), run)
    return stored.filter(F.col("status") == DELIVERED).select(*OUTPUT_COLUMNS)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: received, delivered, skipped and rejected records."""
    records, invocations = records_and_batches(spark, folder)
    return normalize.batch_metrics(normalize.classify_changes(records, invocations), invocations)


def decode_items(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded new and old images of every distinct record."""
    records, _ = records_and_batches(spark, folder)
    return normalize.decode_items(records)


def image_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per modification, the top-level attributes whose decoded old and new values differ."""
    records, _ = records_and_batches(spark, folder)
    return delivery.image_diff(records)


def noop_modifications(spark: SparkSession, folder: str) -> DataFrame:
    """Change records whose decoded new item equals the old one."""
    records, _ = records_and_batches(spark, folder)
    return delivery.noop_modifications(records)


def dedupe_change_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change: its earliest delivery by batch time, batch id and position."""
    records, invocations = records_and_batches(spark, folder)
    return delivery.dedupe_records(records, invocations)


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered in more than one batch, with the first batch and the last delivery time."""
    records, invocations = records_and_batches(spark, folder)
    return delivery.redelivered_records(records, invocations)


def rebuild_item_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's final item replayed in source order; users whose last change is a delete are absent."""
    records, invocations = records_and_batches(spark, folder)
    return delivery.rebuild_item_state(records, invocations)


def delivery_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per change date and shard: records, mean and maximum delay to the normaliser, and late records."""
    records, invocations = records_and_batches(spark, folder)
    return delivery.delivery_lag_by_day(records, invocations)


def approx_delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: records and approximate 50th, 90th and 99th percentile delivery delay."""
    records, invocations = records_and_batches(spark, folder)
    return delivery.delivery_lag_quantiles(records, invocations)


def shard_throughput_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard and processing hour: first-attempt batches, their records and the largest batch."""
    records, invocations = records_and_batches(spark, folder)
    return delivery.shard_throughput_by_hour(records, invocations)


def approx_hot_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users holding at least 0.75% of all changes, with their change counts."""
    records, _ = records_and_batches(spark, folder)
    return delivery.hot_users(records)


def flow_to_dimensions(spark: SparkSession, folder: str, loaded_at: str | None) -> tuple[DataFrame, TableStore]:
    """Normalise and land the change records, stage the Parquet landing with each
    row's landing file as ``file_path``, then build and store both dimensions.

    Returns the normaliser's stored outcomes and the store of the models.
    """
    records, invocations = records_and_batches(spark, folder)
    run = LandingRun(run_folder(spark, "changes-to-dimensions"))
    outcomes = normalise_and_land(spark, records, invocations, run)
    landed = landing.read_parquet_landing(spark, run.parquet)
    store = TableStore(spark, f"{run.root}/models")
    stage_into(store, landed, loaded_at)
    cdc = store.read("user_cdc")
    store.replace("user_scd1", scd.scd1(cdc, loaded_at))
    store.replace("user_scd2", scd.scd2(cdc, loaded_at))
    return outcomes, store


def changes_to_dimensions(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Raw change records all the way to the stored Type 2 dimension."""
    return flow_to_dimensions(spark, folder, loaded_at)[1].read("user_scd2")


def trace_changes(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Every delivered record with the dimension version that holds it, or the step where it ended."""
    outcomes, store = flow_to_dimensions(spark, folder, loaded_at)
    return delivery.trace_to_versions(outcomes, store.read("user_scd2"))


def change_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose old image isn't what the user's change before left behind.

    The images are read once and checkpointed as digests, so the look back over
    each user's changes moves narrow rows only.
    """
    records, invocations = records_and_batches(spark, folder)
    shared_root(spark)
    return delivery.chain_breaks(delivery.image_chain(records, invocations).checkpoint())


def reconcile_source_with_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose current dimension row isn't the source table's final item."""
    return delivery.reconcile(rebuild_item_state(spark, folder), changes_to_dimensions(spark, folder))


def convert_landing(spark: SparkSession, json_path: str, parquet_path: str, error_path: str) -> DataFrame:
    """Convert an NDJSON landing folder to the four-string Parquet landing.

    Lines that are not one JSON object are written with their raw text under
    ``error_path``. Returns the converted rows read back from ``parquet_path``.
    """
    good, bad = landing.convert_json_landing(landing.read_json_lines(spark, json_path))
    landing.write_parquet_landing(good, parquet_path)
    landing.write_error_lines(bad, error_path)
    return landing.read_parquet_landing(spark, parquet_path, with_file=False)


# Reference statements in DuckDB SQL over the input tables, used by the tests
# to check the jobs above row for row.
_FIRST_ATTEMPT_RECORDS = """
    SELECT DISTINCT r.batch_id, r.record_pos, r.shard_id, r.approx_created_at, i.invoked_at,
           (epoch_us(i.invoked_at) - epoch_us(r.approx_created_at)) / 1e6 AS lag
    FROM change_records r JOIN invocations i USING (batch_id) WHERE i.attempt = 1
"""

DEDUPE_CHANGE_RECORDS_SQL = """
SELECT event_id, batch_id, record_pos, event_name, approx_created_at, sequence_number, shard_id, keys, new_image, old_image, size_bytes
FROM (
    SELECT r.*, row_number() OVER (PARTITION BY event_id ORDER BY i.invoked_at, r.batch_id, r.record_pos) AS rn
    FROM change_records r JOIN invocations i USING (batch_id)
) WHERE rn = 1
"""

REDELIVERED_RECORDS_SQL = """
SELECT event_id, count(DISTINCT batch_id) AS deliveries, arg_min(batch_id, (invoked_at, batch_id)) AS first_batch_id,
       max(invoked_at) AS last_invoked_at
FROM change_records JOIN invocations USING (batch_id)
GROUP BY event_id HAVING count(DISTINCT batch_id) >= 2
"""

DELIVERY_LAG_BY_DAY_SQL = f"""
SELECT approx_created_at::DATE AS change_date, shard_id, count(*) AS records, avg(lag) AS mean_lag_s,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 3600) AS late_records
FROM ({_FIRST_ATTEMPT_RECORDS}) GROUP BY ALL
"""

SHARD_THROUGHPUT_BY_HOUR_SQL = """
WITH b AS (
    SELECT i.batch_id, i.shard_id, date_trunc('hour', i.invoked_at) AS hour,
           (SELECT count(DISTINCT r.record_pos) FROM change_records r WHERE r.batch_id = i.batch_id) AS n
    FROM invocations i WHERE i.attempt = 1
)
SELECT shard_id, hour, count(*) AS batches, sum(n) AS records, max(n) AS max_batch FROM b GROUP BY ALL
"""
