"""The normaliser as a stream: change records in, both landing formats out.

Stage one decodes each record once and appends its outcome to an outcomes
folder through a file sink. Stages two to four read that folder as a stream
and append NDJSON envelopes, Parquet envelopes and rejected records, each
through its own file sink. File sinks commit every micro-batch in a log next
to the data, and each query keeps its progress in its own checkpoint, so a
stopped pipeline restarts where it stopped and never writes a record twice.
Stamps come from the batch table, never from the stream's clock, so a
replayed micro-batch writes the same envelopes.

Repeated (batch_id, record_pos) rows are dropped with streaming
de-duplication, whose state lives in the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.items import DELIVERED, REJECTED
from changeflow.operators import normalize
from changeflow.operators.delivery import RECORD_COLUMNS
from changeflow.operators.normalize import PARTITION_COLUMNS, ndjson_lines
from changeflow.session import session_setting, state_partitions
from changeflow.sources.landing import ENVELOPE_FIELDS, balanced_by_date

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("record_pos", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("approx_created_at", T.TimestampNTZType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("keys", T.StringType()),
        T.StructField("new_image", T.StringType()),
        T.StructField("old_image", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)
OUTCOME_COLUMNS = ["batch_id", "record_pos", "user_id", "cdc_type", "processing_timestamp", "user_attributes", "year", "month", "day", "status", "raw_record"]
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("record_pos", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in OUTCOME_COLUMNS[2:]],
    ]
)


@dataclass(frozen=True)
class FlushPolicy:
    """When landing files are cut.

    Every micro-batch closes its files, so ``interval`` bounds how long data
    waits. Files are also cut at a number of records chosen for a target
    size: about 1 MB of NDJSON and 64 MB of Parquet at the given average
    record sizes.
    """

    interval: str = "60 seconds"
    json_bytes: int = 1 << 20
    parquet_bytes: int = 64 << 20
    json_record_bytes: int = 400
    parquet_record_bytes: int = 120

    @property
    def json_records_per_file(self) -> int:
        return max(1, self.json_bytes // self.json_record_bytes)

    @property
    def parquet_records_per_file(self) -> int:
        return max(1, self.parquet_bytes // self.parquet_record_bytes)


@dataclass(frozen=True)
class StreamLayout:
    """Folders of a streaming landing run under one root."""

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

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _trigger(writer, policy: FlushPolicy, catch_up: bool):
    return writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=policy.interval)


def record_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Change records arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_outcomes(
    records: DataFrame, invocations: DataFrame, layout: StreamLayout, policy: FlushPolicy = FlushPolicy(),
    catch_up: bool = False, partitions: int | None = None,
) -> StreamingQuery:
    """Stage one: decode each record once and append its outcome.

    ``partitions`` sizes the de-duplication state (default: the cluster's
    parallelism); it is fixed in the checkpoint at the first start.
    """
    classified = normalize.classify_changes(records, invocations)
    raw = F.to_json(F.struct(*RECORD_COLUMNS))
    outcomes = classified.select(
        *OUTCOME_COLUMNS[:-2], "status", F.when(F.col("status") == REJECTED, raw).alias("raw_record")
    )
    writer = (
        outcomes.writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("outcomes"))
        .outputMode("append")
    )
    spark = records.sparkSession
    with session_setting(spark, "spark.sql.shuffle.partitions", state_partitions(spark, partitions)):
        return _trigger(writer, policy, catch_up).start(layout.outcomes)


def start_landing(
    spark: SparkSession, layout: StreamLayout, policy: FlushPolicy = FlushPolicy(), catch_up: bool = False
) -> list[StreamingQuery]:
    """Stages two to four: NDJSON, Parquet and error sinks fed by the outcomes.

    Rows of a date meet before they are written, so that files follow the size
    of the data and not the number of tasks.
    """
    outcomes = spark.readStream.schema(OUTCOME_SCHEMA).parquet(layout.outcomes)
    delivered = outcomes.filter(F.col("status") == DELIVERED)
    rejected = outcomes.filter(F.col("status") == REJECTED)

    json_writer = (
        balanced_by_date(ndjson_lines(delivered)).writeStream.format("text")
        .partitionBy(*PARTITION_COLUMNS)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", policy.json_records_per_file)
        .option("checkpointLocation", layout.checkpoint("json"))
    )
    parquet_writer = (
        balanced_by_date(delivered.select(*ENVELOPE_FIELDS, *PARTITION_COLUMNS)).writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("maxRecordsPerFile", policy.parquet_records_per_file)
        .option("checkpointLocation", layout.checkpoint("parquet"))
    )
    error_writer = (
        balanced_by_date(rejected.select(F.col("raw_record").alias("value"), *PARTITION_COLUMNS)).writeStream.format("text")
        .partitionBy(*PARTITION_COLUMNS)
        .option("compression", "gzip")
        .option("checkpointLocation", layout.checkpoint("errors"))
    )
    return [
        _trigger(json_writer, policy, catch_up).start(layout.json),
        _trigger(parquet_writer, policy, catch_up).start(layout.parquet),
        _trigger(error_writer, policy, catch_up).start(layout.errors),
    ]


def catch_up_normaliser(
    spark: SparkSession, source: str, invocations: DataFrame, layout: StreamLayout,
    policy: FlushPolicy = FlushPolicy(), files_per_batch: int | None = None,
) -> None:
    """Process everything that has arrived, stage by stage, then stop.

    Each stage resumes from its checkpoint, so calling this again after more
    files arrive processes only the new ones.
    """
    first = start_outcomes(record_stream(spark, source, files_per_batch), invocations, layout, policy, catch_up=True)
    first.awaitTermination()
    for q in start_landing(spark, layout, policy, catch_up=True):
        q.awaitTermination()


def landed_outcomes(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The committed outcomes, as a batch DataFrame."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(layout.outcomes)


def file_report(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Rows and bytes of every committed landing file, per sink."""
    json_files = spark.read.text(layout.json).select(
        F.lit("json").alias("sink"), F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size_bytes")
    )
    parquet_files = spark.read.schema("user_id string").parquet(layout.parquet).select(
        F.lit("parquet").alias("sink"), F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size_bytes")
    )
    return json_files.unionByName(parquet_files).groupBy("sink", "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("size_bytes").alias("size_bytes")
    )
