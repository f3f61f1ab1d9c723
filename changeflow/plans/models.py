"""The model chain as jobs: staging, then the Type 1 and Type 2 dimensions.

Each job takes a session and the folder holding the input tables, writes its
tables under a fresh run folder in the shared root, and returns what it
stored. Load times are parameters so that reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.keys import millis_text, surrogate_key
from changeflow.operators import history, quality, scd, staging
from changeflow.session import run_folder, shared_root, use_utc
from changeflow.sources import lake
from changeflow.sources.store import TableStore
from changeflow.sources.tables import read_table

FIRST_LOAD = "2025-11-01 00:00:00"
SECOND_LOAD = "2025-11-02 00:00:00"
FIRST_UNTIL = "2025-10-11"


def landing_table(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table's envelope, partition and file columns."""
    return read_table(spark, folder, "landed_changes", staging.LANDING_COLUMNS)


def staged_full(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """The staged change log of the whole landing table (not written)."""
    use_utc(spark)
    return staging.stage_changes(landing_table(spark, folder), loaded_at)


def scd2_full_versions(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Type 2 versions of the whole landing table, for reports.

    The staged rows are checkpointed into the shared checkpoint folder first:
    the version build reads its input twice (rows and a per-bucket summary),
    and the checkpoint makes that two reads of typed columns instead of two
    parses of the landed JSON, and cuts the lineage.
    """
    shared_root(spark)
    staged = staged_full(spark, folder, loaded_at).checkpoint()
    return scd.scd2(staged, loaded_at)


def scd1_full_rows(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Type 1 rows of the whole landing table (not written)."""
    return scd.scd1(staged_full(spark, folder, loaded_at), loaded_at)


@dataclass
class ModelRun:
    """Where one run of the chain keeps its tables."""

    store: TableStore

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "ModelRun":
        return cls(TableStore(spark, run_folder(spark, label)))


STAGING_OUTPUTS = {
    "user_cdc": (staging.STAGED, staging.STAGED_COLUMNS),
    "user_cdc_quarantine": (staging.QUARANTINED, staging.QUARANTINE_COLUMNS),
}


def stage_into(
    store: TableStore, landing: DataFrame, loaded_at: str | None, kind: str = "replace",
    keep=None, mark=None, tag: str | None = None,
) -> dict[str, int]:
    """Stage ``landing`` into ``user_cdc`` and its quarantine in one pass.

    The contract is checked before anything is written. Each landed row is
    parsed once; staged and quarantined rows are written together and
    committed as two tables. ``mark`` keeps only staged rows strictly above
    it; ``keep`` limits the quarantined rows. Returns rows per table.
    """
    classified = staging.classify_landing(landing, loaded_at)
    quality.enforce_contract(staging.staged_rows(classified), staging.STAGING_CONTRACT)
    ok = F.col("reason").isNull()
    staged_keep = F.lit(True) if mark is None else (mark.isNull() | (F.col("updated_at") > mark))
    quarantine_keep = F.lit(True) if keep is None else keep
    rows = staging.outcome_rows(classified, F.when(ok, staged_keep).otherwise(quarantine_keep))
    return store.write_outcomes(rows, "_outcome", STAGING_OUTPUTS, kind=kind, tag=tag)


def write_staging(run: ModelRun, landing: DataFrame, loaded_at: str | None) -> dict[str, int]:
    """Stage ``landing`` into ``user_cdc`` and its quarantine, replacing both."""
    return stage_into(run.store, landing, loaded_at)


def model_measures(run: ModelRun, quarantined: int | None = None) -> list[tuple]:
    """(model, row_count, current_count, quarantined, null_failures, duplicate_keys)."""
    store = run.store
    cdc = store.read("user_cdc")
    counts = quality.quality_counts(cdc)
    if quarantined is None:
        quarantined = store.read("user_cdc_quarantine").count()
    rows = [("user_cdc", counts["rows"], None, quarantined, counts["any_null"], counts["duplicate_keys"])]
    if store.exists("user_scd1"):
        rows.append(("user_scd1", store.read("user_scd1").count(), None, 0, None, None))
    if store.exists("user_scd2"):
        s2 = store.read("user_scd2").agg(F.count(F.lit(1)), F.count_if("is_current")).first()
        rows.append(("user_scd2", s2[0], s2[1], 0, None, None))
    return rows


def stage_landing_full(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Stage the whole landing table with contract check, quarantine and tests."""
    use_utc(spark)
    run = ModelRun.fresh(spark, "stage-full")
    write_staging(run, landing_table(spark, folder), loaded_at)
    quality.quality_counts(run.store.read("user_cdc"))
    return run.store.read("user_cdc")


def stage_landing_increment(
    spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL,
    first_load: str | None = FIRST_LOAD, second_load: str | None = SECOND_LOAD,
) -> DataFrame:
    """A first staging run on early arrivals, then an append above the mark."""
    use_utc(spark)
    run = ModelRun.fresh(spark, "stage-increment")
    landing = landing_table(spark, folder)
    write_staging(run, landing.filter(staging.arrived_before(first_until)), first_load)
    stage_increment(run, landing, second_load, first_until)
    return run.store.read("user_cdc")


def stage_increment(run: ModelRun, landing: DataFrame, loaded_at: str | None, first_until: str = FIRST_UNTIL) -> int:
    """Append staged rows strictly above the stored log's mark.

    Rows that do not cast never load and never count toward the mark; those
    that arrived on or after ``first_until`` are appended to the quarantine.
    Rows that are neither are left out by their stamp, before they are parsed.
    The increment must match the stored log's columns and types. Returns the
    number of rows quarantined by this run.
    """
    store = run.store
    mark = staging.high_water_mark(store.read("user_cdc")) if store.exists("user_cdc") else F.lit(None)
    if store.exists("user_cdc"):
        probe = staging.staged_rows(staging.classify_landing(landing.limit(0), loaded_at))
        quality.check_schema_change(probe, store.read("user_cdc").schema)
    keep = ~staging.arrived_before(first_until)
    fresh = landing.filter(mark.isNull() | (staging.stamped_at() > mark) | keep)
    counts = stage_into(store, fresh, loaded_at, kind="append", keep=keep, mark=mark)
    return counts.get("user_cdc_quarantine", 0)


def scd1_full(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Build and store the Type 1 dimension from the staged log."""
    use_utc(spark)
    run = ModelRun.fresh(spark, "scd1-full")
    write_staging(run, landing_table(spark, folder), loaded_at)
    run.store.replace("user_scd1", scd.scd1(run.store.read("user_cdc"), loaded_at))
    return run.store.read("user_scd1")


def scd2_full(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Build and store the Type 2 dimension from the staged log."""
    use_utc(spark)
    run = ModelRun.fresh(spark, "scd2-full")
    write_staging(run, landing_table(spark, folder), loaded_at)
    run.store.replace("user_scd2", scd.scd2(run.store.read("user_cdc"), loaded_at))
    return run.store.read("user_scd2")


def run_chain(
    spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL,
    first_load: str | None = FIRST_LOAD, second_load: str | None = SECOND_LOAD,
) -> tuple[ModelRun, list[tuple], list[tuple]]:
    """The model chain twice: a first build on early arrivals, then increments.

    Run 1 stages the rows that arrived before ``first_until`` and builds both
    dimensions. Run 2 appends staged rows above the log's mark (quarantining
    late arrivals that do not cast) and upserts both dimensions with the rows
    above their own marks. Returns the run and the measures after each run.
    """
    run = ModelRun.fresh(spark, "chain")
    store = run.store
    landing = landing_table(spark, folder)
    write_staging(run, landing.filter(staging.arrived_before(first_until)), first_load)
    cdc = store.read("user_cdc")
    store.replace("user_scd1", scd.scd1(cdc, first_load))
    store.replace("user_scd2", scd.scd2(cdc, first_load))
    first = model_measures(run)

    quarantined = stage_increment(run, landing, second_load, first_until)
    cdc = store.read("user_cdc")
    store.replace("user_scd1", scd.scd1_increment(store.read("user_scd1"), cdc, second_load))
    store.replace("user_scd2", scd.scd2_increment(store.read("user_scd2"), cdc, second_load))
    second = model_measures(run, quarantined=quarantined)
    return run, first, second


def _increment_dimension(
    spark: SparkSession, folder: str, name: str, build, increment,
    first_until: str, first_load: str | None, second_load: str | None,
) -> DataFrame:
    """Build dimension ``name`` on early arrivals, then upsert it above its mark.

    The second run parses only rows stamped after the mark, and those once: they
    are staged into a table of their own, which the upsert reads.
    """
    use_utc(spark)
    run = ModelRun.fresh(spark, name.replace("_", "-"))
    landing = landing_table(spark, folder)
    first = staging.stage_changes(landing.filter(staging.arrived_before(first_until)), first_load)
    run.store.replace(name, build(first, first_load))
    mark = staging.high_water_mark(run.store.read(name))
    fresh = landing.filter(mark.isNull() | (staging.stamped_at() > mark))
    run.store.replace("user_cdc_new", staging.stage_changes(fresh, second_load))
    run.store.replace(name, increment(run.store.read(name), run.store.read("user_cdc_new"), second_load))
    return run.store.read(name)


def scd1_increment(
    spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL,
    first_load: str | None = FIRST_LOAD, second_load: str | None = SECOND_LOAD,
) -> DataFrame:
    """Type 1 after a first build on early arrivals and an upsert above its mark.

    The upsert is written as a new table version, so the first version stays
    readable until it is committed.
    """
    return _increment_dimension(spark, folder, "user_scd1", scd.scd1, scd.scd1_increment, first_until, first_load, second_load)


def scd2_increment(
    spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL,
    first_load: str | None = FIRST_LOAD, second_load: str | None = SECOND_LOAD,
) -> DataFrame:
    """Type 2 after a first build on early arrivals and an upsert above its mark.

    The upsert is written as a new table version, so the first version stays
    readable until it is committed.
    """
    return _increment_dimension(spark, folder, "user_scd2", scd.scd2, scd.scd2_increment, first_until, first_load, second_load)


def widen_history(run: ModelRun, landing: DataFrame, attribute: str, loaded_at: str | None) -> None:
    """Add a text attribute to the stored log and Type 2 dimension, for all past
    rows and versions.

    Ordinary runs refuse a changed schema. Here the log is staged anew from the
    landing table, which still has the attribute, and held against the contract
    with the new column before anything is written. Rows, ids and all other
    columns stay as they are. Each table switches when its new version is
    complete.
    """
    if attribute in [*staging.STAGED_COLUMNS, *staging.LANDING_COLUMNS]:
        raise ValueError(f"{attribute} is a column already")
    wider = T.StructType([*staging.STAGING_CONTRACT.fields, T.StructField(attribute, T.StringType())])
    staged = staging.stage_changes(staging.with_text_attribute(landing, attribute), loaded_at, carry=[attribute])
    quality.enforce_contract(staged, wider)
    run.store.replace("user_cdc", staged)
    run.store.replace("user_scd2", scd.scd2(run.store.read("user_cdc"), loaded_at, also=[attribute]))


def widen_user_history(
    spark: SparkSession, folder: str, attribute: str = "nickname", loaded_at: str | None = FIRST_LOAD
) -> DataFrame:
    """The stored Type 2 dimension after a further attribute was added to it."""
    use_utc(spark)
    run = ModelRun.fresh(spark, "widen")
    landing = landing_table(spark, folder)
    write_staging(run, landing, loaded_at)
    run.store.replace("user_scd2", scd.scd2(run.store.read("user_cdc"), loaded_at))
    widen_history(run, landing, attribute, loaded_at)
    return run.store.read("user_scd2")


#: Tables of the model chain that hold users.
USER_TABLES = ["user_cdc", "user_cdc_quarantine", "user_scd1", "user_scd2"]


def build_models(run: ModelRun, landing: DataFrame, loaded_at: str | None) -> None:
    """Stage ``landing`` and build both dimensions, replacing all four tables."""
    write_staging(run, landing, loaded_at)
    cdc = run.store.read("user_cdc")
    run.store.replace("user_scd1", scd.scd1(cdc, loaded_at))
    run.store.replace("user_scd2", scd.scd2(cdc, loaded_at))


def erase_users(spark: SparkSession, run: ModelRun, table: str, users: DataFrame | None = None) -> int:
    """Erase ``users`` (user_id) from the landing table ``table`` of the catalog
    and from every table of ``run``, whatever their rows hold.

    By default they are those whose current version is a delete; a user who came
    back isn't one. Landing partitions and tables without such users aren't
    written, so a second run changes nothing. Each switches to its new files when
    they are complete. Returns the number of landing partitions rewritten.
    """
    if users is None:
        users = run.store.read("user_scd2").filter(F.col("is_current") & (F.col("event_type") == "D"))
    # Written first: the list must outlast the tables that it comes from.
    run.store.replace("erased_users", users.select("user_id").distinct())
    erased = run.store.read("erased_users")
    rewritten = lake.delete_rows(spark, table, run_folder(spark, "landing-erased"), erased, "user_id")
    for name in filter(run.store.exists, USER_TABLES):
        rows = run.store.read(name)
        if not rows.join(erased, "user_id", "left_semi").isEmpty():
            run.store.replace(name, rows.join(erased, "user_id", "left_anti").select(*rows.columns))
    return rewritten


MEASURE_SCHEMA = (
    "model string, row_count bigint, current_count bigint, quarantined bigint, "
    "null_failures bigint, duplicate_keys bigint"
)


def refresh_models_full(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Stage, build both dimensions from the stored log, then test the log.

    Failing tests are reported in the measures, not raised.
    """
    use_utc(spark)
    run = ModelRun.fresh(spark, "refresh-full")
    write_staging(run, landing_table(spark, folder), loaded_at)
    cdc = run.store.read("user_cdc")
    run.store.replace("user_scd1", scd.scd1(cdc, loaded_at))
    run.store.replace("user_scd2", scd.scd2(cdc, loaded_at))
    return spark.createDataFrame(model_measures(run), MEASURE_SCHEMA)


def refresh_models_incremental(
    spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL,
    first_load: str | None = FIRST_LOAD, second_load: str | None = SECOND_LOAD,
) -> DataFrame:
    """The chain twice, with the stored tables' measures after each run."""
    use_utc(spark)
    _, first, second = run_chain(spark, folder, first_until, first_load, second_load)
    rows = [(1, *m) for m in first] + [(2, *m) for m in second]
    return spark.createDataFrame(rows, "run int, " + MEASURE_SCHEMA)


def quality_report(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """The staged log's seven tests with their failing counts."""
    return quality.quality_report(staged_full(spark, folder, loaded_at))


def contract_check(spark: SparkSession, folder: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Check stand-in outputs against the staging contract before writing them.

    The stand-ins are the staged output unchanged, with an extra column, with
    a retyped column and with a column missing. Only an output that matches
    the contract is written; the others are refused.
    """
    staged = staged_full(spark, folder, loaded_at)
    cases = {
        "ok": staged,
        "extra": staged.withColumn("note", F.lit(None).cast("string")),
        "retyped": staged.withColumn("partner_id", F.col("partner_id").cast("string")),
        "missing": staged.drop("client_name"),
    }
    store = TableStore(spark, run_folder(spark, "contract"))
    for name, df in cases.items():
        try:
            quality.enforce_contract(df, staging.STAGING_CONTRACT)
        except quality.ContractViolation:
            continue
        store.replace(f"user_cdc_{name}", df)
    return quality.contract_report(spark, {n: df.schema for n, df in cases.items()}, staging.STAGING_CONTRACT)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The change, Type 1 and Type 2 keys of every staged row."""
    staged = staged_full(spark, folder)
    return staged.select(
        "user_id",
        "updated_at",
        "user_cdc_id",
        surrogate_key("user_id").alias("user_scd1_id"),
        surrogate_key("user_id", millis_text("updated_at")).alias("user_scd2_id"),
    )


def late_rows_skipped(spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL) -> DataFrame:
    """Landed rows the mark-based increment never stages.

    They arrived on or after ``first_until`` but carry a stamp at or before
    the mark of the first run.
    """
    use_utc(spark)
    staged = staging.stage_changes(landing_table(spark, folder), FIRST_LOAD, keep_partitions=True)
    early = staging.arrived_before(first_until)
    mark = staged.filter(early).agg(F.max("updated_at")).scalar()
    late = staged.filter(~early & (F.col("updated_at") <= mark))
    return late.select("user_id", "event_type", "updated_at", "file_path", "year", "month", "day")


def increment_vs_full_diff(spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL) -> DataFrame:
    """Versions on which the incremental Type 2 dimension and a full rebuild disagree."""
    use_utc(spark)
    run, _, _ = run_chain(spark, folder, first_until)
    cols = [c for c in scd.SCD2_COLUMNS if c != "loaded_at"]
    incremental = run.store.read("user_scd2").select(*cols)
    full = scd.scd2(staged_full(spark, folder)).select(*cols)
    return (
        full.exceptAll(incremental).withColumn("side", F.lit("full_only"))
        .unionByName(incremental.exceptAll(full).withColumn("side", F.lit("increment_only")))
        .select("side", *cols)
    )


def scd_consistency_audit(spark: SparkSession, folder: str, first_until: str = FIRST_UNTIL) -> DataFrame:
    """Problem counts over the incrementally maintained dimensions."""
    use_utc(spark)
    run, _, _ = run_chain(spark, folder, first_until)
    return history.consistency_audit(run.store.read("user_scd1"), run.store.read("user_scd2"))


RESTAGE_DAY = "2025-10-05"


def restage_partition(
    spark: SparkSession, folder: str, day: str = RESTAGE_DAY,
    first_load: str | None = FIRST_LOAD, second_load: str | None = SECOND_LOAD,
) -> DataFrame:
    """Rerun staging for one arrival-date partition, replacing only that partition.

    The staged table is stored partitioned by arrival date; the rerun writes
    with dynamic partition overwrite, so no other partition is rewritten.
    """
    use_utc(spark)
    target = f"{run_folder(spark, 'restage')}/user_cdc"
    landing = landing_table(spark, folder)
    staging.stage_changes(landing, first_load, keep_partitions=True).write.partitionBy(
        "year", "month", "day"
    ).parquet(target)
    restage_day(landing, target, day, second_load)
    return read_partitioned_staging(spark, target)


def restage_day(landing: DataFrame, target: str, day: str, loaded_at: str | None) -> None:
    """Overwrite the staged rows of arrival day ``day`` (``yyyy-MM-dd``) in ``target``."""
    d = dt.date.fromisoformat(day)
    one_day = landing.filter(
        (F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") & (F.col("day") == f"{d.day:02d}")
    )
    # Written to the partition's own folder, so a day without rows is emptied too.
    folder = f"{target}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"
    staging.stage_changes(one_day, loaded_at).write.mode("overwrite").parquet(folder)


def read_partitioned_staging(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned staged table, partitions read as zero-padded text."""
    schema = T.StructType(
        [*staging.STAGING_CONTRACT.fields, *[T.StructField(c, T.StringType()) for c in ("year", "month", "day")]]
    )
    return spark.read.schema(schema).parquet(path)


def envelopes_as_landing(envelopes: DataFrame) -> DataFrame:
    """Envelopes that were never landed, shaped as landing rows.

    They have no landing file, so ``object_key`` (and with it the staged
    ``file_path``) is NULL; the arrival partitions are the stamp's date.
    """
    stamp = F.col("processing_timestamp")
    return envelopes.withColumns(
        {
            "year": F.substring(stamp, 1, 4),
            "month": F.substring(stamp, 6, 2),
            "day": F.substring(stamp, 9, 2),
            "object_key": F.lit(None).cast("string"),
        }
    )


def history_from_envelopes(envelopes: DataFrame, tie_break: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Type 2 versions of an envelope feed; ties in one second go to the greatest ``tie_break``."""
    staged = staging.stage_changes(envelopes_as_landing(envelopes), loaded_at, carry=[tie_break])
    return scd.scd2(staged, loaded_at, prefer=[tie_break])


def current_from_envelopes(envelopes: DataFrame, tie_break: str, loaded_at: str | None = FIRST_LOAD) -> DataFrame:
    """Type 1 rows of an envelope feed; ties go to the greatest ``tie_break``."""
    staged = staging.stage_changes(envelopes_as_landing(envelopes), loaded_at, carry=[tie_break])
    return scd.scd1(staged, loaded_at, prefer=[tie_break])


# Reference statements in DuckDB SQL over the input tables, used by the tests
# to check the jobs above row for row. Load times are the jobs' defaults.
STAGED_CHANGE_LOG_SQL = (Path(__file__).with_name("staged_change_log.sql")).read_text()

_TIE_ORDER = """
    CASE event_type WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
    client_name DESC NULLS LAST, partner_id DESC NULLS LAST, program_id DESC NULLS LAST,
    program_start_date DESC NULLS LAST, file_path DESC NULLS LAST"""

STAGED_WITH_ARRIVAL_SQL = STAGED_CHANGE_LOG_SQL.replace(
    "    ts AS updated_at\nFROM t", "    ts AS updated_at,\n    year, month, day\nFROM t"
)

STAGED_WITH_LOAD_TIME_SQL = f"""
SELECT *, TIMESTAMP '{FIRST_LOAD}' AS loaded_at FROM ({STAGED_CHANGE_LOG_SQL})
"""

TYPE1_DIMENSION_SQL = f"""
WITH staged AS ({STAGED_CHANGE_LOG_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, {_TIE_ORDER}) AS rk
    FROM staged
)
SELECT upper(md5(user_id)) AS user_scd1_id, user_id, event_type, partner_id, program_id,
       program_start_date, client_name, file_path, updated_at, TIMESTAMP '{FIRST_LOAD}' AS loaded_at
FROM ranked WHERE rk = 1
"""

TYPE2_VERSIONS_SQL = f"""
WITH staged AS ({STAGED_CHANGE_LOG_SQL}),
collapsed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY {_TIE_ORDER}) AS rk
        FROM staged
    ) WHERE rk = 1
),
windowed AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS next_at FROM collapsed
)
SELECT upper(md5(user_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'))) AS user_scd2_id,
       user_id, event_type, partner_id, program_id, program_start_date, client_name,
       updated_at AS valid_from, coalesce(next_at, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       next_at IS NULL AS is_current, file_path, updated_at, TIMESTAMP '{FIRST_LOAD}' AS loaded_at
FROM windowed
"""

_STAGED_WITH_NICKNAME_SQL = STAGED_CHANGE_LOG_SQL.replace(
    "    ts AS updated_at\nFROM t",
    "    ts AS updated_at,\n    CASE WHEN json_type(j, '$.nickname') = 'VARCHAR' THEN j ->> '$.nickname' END AS nickname\nFROM t",
)

WIDENED_VERSIONS_SQL = f"""
WITH staged AS ({_STAGED_WITH_NICKNAME_SQL}),
collapsed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY {_TIE_ORDER}, nickname DESC NULLS LAST) AS rk
        FROM staged
    ) WHERE rk = 1
),
windowed AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS next_at FROM collapsed
)
SELECT upper(md5(user_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'))) AS user_scd2_id,
       user_id, event_type, partner_id, program_id, program_start_date, client_name, nickname,
       updated_at AS valid_from, coalesce(next_at, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       next_at IS NULL AS is_current, file_path, updated_at, TIMESTAMP '{FIRST_LOAD}' AS loaded_at
FROM windowed
"""

QUALITY_TESTS_SQL = f"""
WITH staged AS ({STAGED_WITH_LOAD_TIME_SQL})
SELECT 'not_null' AS test, c AS column_name, n AS failures, n = 0 AS passed FROM (
    SELECT unnest(['user_cdc_id', 'user_id', 'event_type', 'file_path', 'updated_at', 'loaded_at']) AS c,
           unnest([count(*) FILTER (WHERE user_cdc_id IS NULL), count(*) FILTER (WHERE user_id IS NULL),
                   count(*) FILTER (WHERE event_type IS NULL), count(*) FILTER (WHERE file_path IS NULL),
                   count(*) FILTER (WHERE updated_at IS NULL), count(*) FILTER (WHERE loaded_at IS NULL)]) AS n
    FROM staged
)
UNION ALL
SELECT 'unique', 'user_cdc_id', count(*), count(*) = 0 FROM (
    SELECT user_cdc_id FROM staged WHERE user_cdc_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
"""

SURROGATE_KEYS_SQL = f"""
SELECT user_id, updated_at, user_cdc_id, upper(md5(user_id)) AS user_scd1_id,
       upper(md5(user_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'))) AS user_scd2_id
FROM ({STAGED_CHANGE_LOG_SQL})
"""

LATE_ROWS_SKIPPED_SQL = f"""
WITH s AS ({STAGED_WITH_ARRIVAL_SQL})
SELECT user_id, event_type, updated_at, file_path, year, month, day FROM s
WHERE year || month || day >= '{FIRST_UNTIL.replace("-", "")}'
  AND updated_at <= (SELECT max(updated_at) FROM s WHERE year || month || day < '{FIRST_UNTIL.replace("-", "")}')
"""
