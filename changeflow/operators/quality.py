"""Data-quality checks: contracts, schema changes, not-null and uniqueness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIFF_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
    ]
)

NOT_NULL_COLUMNS = ["user_cdc_id", "user_id", "event_type", "file_path", "updated_at", "loaded_at"]
UNIQUE_COLUMN = "user_cdc_id"


class ContractViolation(ValueError):
    """An output differs from its column contract."""


def type_text(dtype: T.DataType) -> str:
    return dtype.simpleString().upper()


def schema_differences(actual: T.StructType, expected: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Every difference between two schemas; nullability is ignored.

    ``missing`` and ``extra`` columns, ``type`` changes, and ``order`` for
    each shared column whose rank among the shared columns differs.
    """
    want = {f.name: f.dataType for f in expected.fields}
    have = {f.name: f.dataType for f in actual.fields}
    diffs: list[tuple[str, str, str | None, str | None]] = []
    for f in expected.fields:
        if f.name not in have:
            diffs.append((f.name, "missing", type_text(f.dataType), None))
        elif have[f.name] != f.dataType:
            diffs.append((f.name, "type", type_text(f.dataType), type_text(have[f.name])))
    for f in actual.fields:
        if f.name not in want:
            diffs.append((f.name, "extra", None, type_text(f.dataType)))
    shared_expected = [f.name for f in expected.fields if f.name in have]
    shared_actual = [f.name for f in actual.fields if f.name in want]
    for rank, name in enumerate(shared_expected):
        if shared_actual.index(name) != rank:
            diffs.append((name, "order", type_text(want[name]), type_text(have[name])))
    return diffs


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Return ``df`` unchanged, or raise before anything is written."""
    diffs = schema_differences(df.schema, contract)
    if diffs:
        raise ContractViolation(f"output differs from its contract: {diffs}")
    return df


def check_schema_change(df: DataFrame, stored: T.StructType) -> DataFrame:
    """Fail an increment whose column names or types differ from the stored table's."""
    diffs = [d for d in schema_differences(df.schema, stored)]
    if diffs:
        raise ContractViolation(f"increment schema differs from the stored table: {diffs}")
    return df


def contract_report(spark: SparkSession, cases: dict[str, T.StructType], contract: T.StructType) -> DataFrame:
    """One row per difference of each named schema from the contract."""
    rows = [(case, *d) for case, schema in cases.items() for d in schema_differences(schema, contract)]
    schema = T.StructType([T.StructField("case_name", T.StringType()), *DIFF_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def quality_counts(staged: DataFrame) -> dict[str, object]:
    """The staged log's test measures, in one aggregation job.

    Rows are first counted per change key (with their NULL counts), a hash
    aggregate with map-side partial aggregation, and the per-key counts are
    then summed into one row.
    """
    flags = {c: F.col(c).isNull().cast("bigint") for c in NOT_NULL_COLUMNS}
    any_null = F.greatest(*flags.values())
    per_key = staged.groupBy(UNIQUE_COLUMN).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(any_null).alias("_any_null"),
        *[F.sum(flag).alias(f"_null_{c}") for c, flag in flags.items()],
    )
    row = per_key.agg(
        F.sum("_n").alias("rows"),
        F.sum("_any_null").alias("any_null"),
        F.count_if(F.col(UNIQUE_COLUMN).isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
        *[F.sum(f"_null_{c}").alias(c) for c in NOT_NULL_COLUMNS],
    ).first()
    return {k: (0 if v is None else v) for k, v in row.asDict().items()}


def quality_report(staged: DataFrame) -> DataFrame:
    """Seven test rows: not-null on six columns and uniqueness of the change key."""
    nulls = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_COLUMNS])
    not_null = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit("not_null").alias("test"), F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in NOT_NULL_COLUMNS])
        ).alias("t")
    ).select("t.*")
    dupes = (
        staged.filter(F.col(UNIQUE_COLUMN).isNotNull())
        .groupBy(UNIQUE_COLUMN)
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("failures"))
        .select(F.lit("unique").alias("test"), F.lit(UNIQUE_COLUMN).alias("column_name"), "failures")
    )
    return not_null.unionByName(dupes).withColumn("passed", F.col("failures") == 0)
