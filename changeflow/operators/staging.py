"""Staging: the landing table as a typed, keyed change log.

Every landed envelope becomes one staged row with a surrogate change key,
typed attributes and its landing file. A row whose values do not cast goes to
a quarantine with its raw columns and the first check it fails, instead of
failing the whole load. Staging keeps repeats and ties; the dimensions
collapse them.

Casting is strict and case-sensitive on attribute names:

* ``partner_id``, ``program_id``: a JSON integer or a string of digits that
  fits an INT; absent or JSON null gives NULL.
* ``program_start_date``: a ``yyyy-MM-dd`` string naming a real date.
* ``client_name``: the text unchanged.
* ``processing_timestamp``: ``yyyy-MM-dd HH:mm:ss`` naming a real time, with or
  without a fraction.

The attribute JSON is parsed once per row into a variant, and every check
and extraction reads that one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json_text import parse_whole
from changeflow.functions.keys import surrogate_key

STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_PATTERN = "yyyy-MM-dd"

# The ten-column staging contract, in order.
STAGING_CONTRACT = T.StructType(
    [
        T.StructField("user_cdc_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("partner_id", T.IntegerType()),
        T.StructField("program_id", T.IntegerType()),
        T.StructField("program_start_date", T.DateType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
STAGED_COLUMNS = [f.name for f in STAGING_CONTRACT.fields]
ATTRIBUTE_COLUMNS = ["partner_id", "program_id", "program_start_date", "client_name"]
LANDING_COLUMNS = ["user_id", "cdc_type", "processing_timestamp", "user_attributes", "year", "month", "day", "object_key"]

# Quarantine reasons, in the order the checks run.
REASONS = ["bad_json", "bad_timestamp", "bad_partner_id", "bad_program_id", "bad_program_start_date"]


def load_time(at: str | dt.datetime | None = None) -> Column:
    """The load time as ``timestamp_ntz``: a fixed value, or the clock."""
    if at is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(at).cast("timestamp_ntz")


def _raw_json(v: Column, name: str) -> Column:
    """The attribute's value as JSON text; NULL when absent. A number written
    with a fraction or exponent keeps a mark of it, even if it is whole."""
    value = F.try_variant_get(v, f"$.{name}", "variant")
    text = F.to_json(value)
    fraction = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)") & ~text.rlike("[.eE]")
    return F.when(fraction, F.concat(text, F.lit(".0"))).otherwise(text)


def _cast_attributes(df: DataFrame, attributes: str, stamp: str) -> DataFrame:
    """Add typed attributes, the typed stamp, ``_bad_json`` and the raw values.

    The attribute JSON is parsed once into a variant, and the raw values are
    produced by a one-row generator. A later filter on ``reason`` then cannot
    be pushed below the parse and inline it into every reference, which
    would parse the same text once per check.
    """
    v = F.col("_v")
    parsed = df.withColumn("_v", parse_whole(attributes)).select(
        *df.columns,
        F.inline(
            F.array(
                F.struct(
                    F.col(attributes).isNotNull() & v.isNull(),
                    _raw_json(v, "partner_id"),
                    _raw_json(v, "program_id"),
                    _raw_json(v, "program_start_date"),
                    F.try_variant_get(v, "$.program_start_date", "string"),
                    F.try_variant_get(v, "$.client_name", "string"),
                    stamped_at(stamp),
                ).cast(
                    "struct<_bad_json: boolean, _raw_partner: string, _raw_program: string, _raw_date: string,"
                    " _date_text: string, client_name: string, updated_at: timestamp_ntz>"
                )
            )
        ),
    )

    def int_value(raw: str) -> Column:
        r = F.col(raw)
        return (
            F.when(r.rlike(r"^-?[0-9]+$"), r.try_cast("int"))
            .when(r.rlike(r'^"[0-9]+"$'), F.expr(f"substring({raw}, 2, length({raw}) - 2)").try_cast("int"))
        )

    return parsed.withColumns(
        {
            "partner_id": int_value("_raw_partner"),
            "program_id": int_value("_raw_program"),
            "program_start_date": F.when(
                F.col("_raw_date").startswith('"'), F.try_to_date(F.col("_date_text"), DATE_PATTERN)
            ),
        }
    )


#: Attributes that can fail to cast, with the raw value of each.
_RAW_VALUES = {"partner_id": "_raw_partner", "program_id": "_raw_program", "program_start_date": "_raw_date"}


def _fails(name: str) -> Column:
    """An attribute that is there but doesn't cast."""
    raw = F.col(_RAW_VALUES[name])
    return raw.isNotNull() & (raw != "null") & F.col(name).isNull()


def uncastable_attributes(df: DataFrame, attributes: str) -> DataFrame:
    """``df`` with the typed attributes of a JSON column, and ``uncastable``: the
    sorted names of those that are there but don't cast."""
    typed = _cast_attributes(df.withColumn("_stamp", F.lit(None).cast("string")), attributes, "_stamp")
    failing = F.array_compact(F.array(*(F.when(_fails(c), F.lit(c)) for c in sorted(_RAW_VALUES))))
    return typed.select(*df.columns, *ATTRIBUTE_COLUMNS, failing.alias("uncastable"))


def parse_attributes(df: DataFrame, attributes: str = "user_attributes", stamp: str = "processing_timestamp") -> DataFrame:
    """Add typed attributes, the typed stamp and the first failing check.

    Adds ``partner_id``, ``program_id``, ``program_start_date``,
    ``client_name``, ``updated_at``, ``reason`` (NULL when the row casts) and
    ``raw_value`` (the offending text).
    """
    typed = _cast_attributes(df, attributes, stamp)
    bad_json = F.col("_bad_json")
    bad_ts = F.col("updated_at").isNull()
    bad_partner, bad_program, bad_date = (_fails(c) for c in _RAW_VALUES)
    reason = (
        F.when(bad_json, "bad_json")
        .when(bad_ts, "bad_timestamp")
        .when(bad_partner, "bad_partner_id")
        .when(bad_program, "bad_program_id")
        .when(bad_date, "bad_program_start_date")
    )
    raw_value = (
        F.when(bad_json, F.col(attributes))
        .when(bad_ts, F.col(stamp))
        .when(bad_partner, F.col("_raw_partner"))
        .when(bad_program, F.col("_raw_program"))
        .when(bad_date, F.col("_raw_date"))
    )
    return typed.withColumns({"reason": reason, "raw_value": raw_value}).drop(
        "_bad_json", "_raw_partner", "_raw_program", "_raw_date", "_date_text"
    )


def classify_landing(landing: DataFrame, loaded_at: str | dt.datetime | None = None) -> DataFrame:
    """Landed rows with their staged columns, ``reason`` and ``raw_value``.

    Keeps the raw landing columns, so one pass feeds both the staged table
    and the quarantine.
    """
    parsed = parse_attributes(landing)
    return parsed.withColumns(
        {
            "user_cdc_id": surrogate_key("user_id", "processing_timestamp"),
            "event_type": F.col("cdc_type"),
            "file_path": F.col("object_key"),
            "loaded_at": load_time(loaded_at),
        }
    )


def staged_rows(classified: DataFrame, keep_partitions: bool = False, carry: list[str] | None = None) -> DataFrame:
    """The rows that cast, as the ten contract columns.

    ``keep_partitions`` appends the arrival partitions; ``carry`` appends
    further landing columns, such as a tie-break for changes in one second.
    """
    extra = (["year", "month", "day"] if keep_partitions else []) + list(carry or [])
    return classified.filter(F.col("reason").isNull()).select(*STAGED_COLUMNS, *extra)


def with_text_attribute(landing: DataFrame, name: str) -> DataFrame:
    """``landing`` with the top-level attribute of exactly that name as a column;
    NULL unless it is text."""
    value = F.try_variant_get(parse_whole("user_attributes"), f"$['{name}']", "variant")
    return landing.withColumn(name, F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")))


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """The rows that do not cast: raw landing columns, reason and raw value."""
    return classified.filter(F.col("reason").isNotNull()).select(*LANDING_COLUMNS, "reason", "raw_value")


STAGED = "staged"
QUARANTINED = "quarantined"
QUARANTINE_COLUMNS = [*LANDING_COLUMNS, "reason", "raw_value"]


def outcome_rows(classified: DataFrame, keep: Column | None = None) -> DataFrame:
    """Classified rows tagged with ``_outcome`` (staged or quarantined).

    Columns that the row's outcome does not use are set to NULL, so a staged
    row does not carry its raw attribute text. ``keep`` limits which rows are
    kept at all (a NULL outcome drops the row).
    """
    ok = F.col("reason").isNull()
    outcome = F.when(ok, F.lit(STAGED)).otherwise(F.lit(QUARANTINED))
    if keep is not None:
        outcome = F.when(keep, outcome)
    only_quarantine = [c for c in QUARANTINE_COLUMNS if c not in STAGED_COLUMNS]
    only_staged = [c for c in STAGED_COLUMNS if c not in QUARANTINE_COLUMNS]
    return (
        classified.withColumn("_outcome", outcome)
        .filter(F.col("_outcome").isNotNull())
        .withColumns({c: F.when(~ok, F.col(c)) for c in only_quarantine})
        .withColumns({c: F.when(ok, F.col(c)) for c in only_staged})
    )


def stage_changes(
    landing: DataFrame, loaded_at: str | dt.datetime | None = None, keep_partitions: bool = False, carry: list[str] | None = None
) -> DataFrame:
    """The typed change log of a landing table, quarantined rows left out."""
    return staged_rows(classify_landing(landing, loaded_at), keep_partitions, carry)


def cast_failures(landing: DataFrame) -> DataFrame:
    """Landed rows that staging quarantines, with the first failing check."""
    return (
        parse_attributes(landing)
        .filter(F.col("reason").isNotNull())
        .select("user_id", "processing_timestamp", "object_key", "reason", "raw_value")
    )


def high_water_mark(df: DataFrame, ts_col: str = "updated_at") -> Column:
    """The greatest ``ts_col`` of ``df`` as a scalar subquery (NULL when empty)."""
    return df.agg(F.max(ts_col)).scalar()


def stamped_at(stamp: str = "processing_timestamp") -> Column:
    """A landed row's stamp as a time; NULL if it is none."""
    return F.try_to_timestamp(F.col(stamp), F.lit(STAMP_PATTERN)).cast("timestamp_ntz")


def newer_than(df: DataFrame, mark: Column, ts_col: str = "updated_at") -> DataFrame:
    """Rows strictly newer than ``mark``; a NULL mark keeps every row."""
    return df.filter(mark.isNull() | (F.col(ts_col) > mark))


def arrival_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The arrival date named by the zero-padded partition columns."""
    return F.try_to_date(F.concat_ws("-", F.col(year), F.col(month), F.col(day)), DATE_PATTERN)


def arrived_before(until: str | dt.date) -> Column:
    """Partition predicate on the zero-padded text, so the scan prunes."""
    d = until if isinstance(until, dt.date) else dt.date.fromisoformat(str(until))
    return F.concat(F.col("year"), F.col("month"), F.col("day")) < F.lit(d.strftime("%Y%m%d"))
