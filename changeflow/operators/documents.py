"""Document collection dumps: a full load followed by captured changes.

Rows with ``op`` NULL are the full load; ``I``, ``U`` and ``D`` rows are
captured changes. Latest-state questions are hash aggregates of an ordering
struct per document id, reduced map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json_text import parse_whole, same_json
from changeflow.operators.asof import as_of_join
from changeflow.operators.landing_profile import json_type, object_fields

DOC_COLUMNS = ["_id", "_doc", "op", "captured_at"]
EXPORT_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_doc", T.StringType())])

# CSV dialect of the export: quoted only when needed, quotes doubled, UTF-8,
# gzip, no header, and values kept without trimming. An empty text is written
# as "". Ids and documents are never NULL, so the reader maps no text to NULL
# (its NULL marker is a NUL character) and empty text reads back as empty.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "lineSep": "\n"}


def _latest_struct() -> F.Column:
    """Greatest capture time first; at a tie a delete wins, then the greatest document."""
    return F.struct(
        F.col("captured_at"), F.col("op").eqNullSafe("D").alias("_is_delete"), F.col("_doc"), F.col("op")
    )


def change_counts(docs: DataFrame) -> DataFrame:
    """Rows and distinct documents per capture day and operation."""
    return docs.groupBy(F.to_date("captured_at").alias("capture_date"), "op").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("documents")
    )


def current_state(docs: DataFrame) -> DataFrame:
    """Each document's latest state; deleted documents are left out."""
    latest = docs.groupBy("_id").agg(F.max(_latest_struct()).alias("_l"))
    return latest.filter(~F.coalesce(F.col("_l._is_delete"), F.lit(False))).select(
        "_id", F.col("_l._doc").alias("_doc"), F.col("_l.op").alias("op"), F.col("_l.captured_at").alias("captured_at")
    )


def field_inventory(current: DataFrame) -> DataFrame:
    """Top-level fields of the documents with counts and JSON types.

    Documents that are not JSON objects are counted under a NULL field.
    """
    parsed = current.select(object_fields(F.col("_doc")).alias("_m"))
    fields = parsed.filter(F.col("_m").isNotNull()).select(F.explode("_m").alias("field", "_v"))
    per_field = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sort_array(F.collect_set(json_type(F.col("_v")))).alias("types")
    )
    unparsed = parsed.filter(F.col("_m").isNull()).agg(F.count(F.lit(1)).alias("doc_count")).filter(F.col("doc_count") > 0)
    unparsed = unparsed.select(
        F.lit(None).cast("string").alias("field"), "doc_count", F.array().cast("array<string>").alias("types")
    )
    return per_field.unionByName(unparsed)


def captured_changes(docs: DataFrame) -> DataFrame:
    """One row per distinct captured change: ``_id``, ``op``, ``captured_at`` and
    the document's own ``user_id``, NULL unless it is text. A deleted document
    holds only its id."""
    changes = docs.filter(F.col("op").isNotNull()).distinct()
    user = F.try_variant_get(parse_whole("_doc"), "$.user_id", "variant")
    text = F.when(F.schema_of_variant(user) == "STRING", F.try_variant_get(user, "$", "string"))
    return changes.select("_id", "op", "captured_at", text.alias("user_id"))


def link_to_users(changes: DataFrame, users: DataFrame, versions: DataFrame) -> DataFrame:
    """Captured changes with the keys of both user dimensions.

    ``user_scd2_id`` names the user's version valid at the capture, delete
    versions included, and ``user_scd1_id`` the user. Either is NULL where there
    is no such row, so no change is lost or multiplied.
    """
    placed = as_of_join(changes, versions, "user_id", "captured_at", "valid_from", ["user_scd2_id"])
    named = placed.join(users.select("user_id", "user_scd1_id"), "user_id", "left")
    return named.select("_id", "op", "captured_at", "user_id", "user_scd1_id", "user_scd2_id")


def changes_between(docs: DataFrame, t1: str | dt.datetime, t2: str | dt.datetime) -> DataFrame:
    """Inserts, updates and deletes that turn the collection as of ``t1`` into
    that of ``t2``: ``_id``, ``op``, ``old_doc`` and ``new_doc``.

    Documents compare as JSON values. Only those whose texts differ are parsed
    for it.
    """
    def dump(until: str | dt.datetime, name: str) -> DataFrame:
        state = current_state(docs.filter(F.col("captured_at") <= F.lit(until).cast("timestamp_ntz")))
        return state.select("_id", F.col("_doc").alias(name), F.lit(True).alias(f"_{name}"))

    both = dump(t1, "old_doc").join(dump(t2, "new_doc"), "_id", "full")
    differing = both.filter(~F.col("old_doc").eqNullSafe(F.col("new_doc")) | F.col("_old_doc").isNull() | F.col("_new_doc").isNull())
    op = F.when(F.col("_old_doc").isNull(), "I").when(F.col("_new_doc").isNull(), "D").otherwise("U")
    same = same_json("old_doc", "new_doc")
    changed = differing.withColumn("op", op).withColumn("_same", same)
    return changed.filter((F.col("op") != "U") | ~F.col("_same")).select("_id", "op", "old_doc", "new_doc")


def full_load(docs: DataFrame) -> DataFrame:
    """The distinct full-load rows."""
    return docs.filter(F.col("op").isNull()).select(*DOC_COLUMNS).distinct()


def latest_changes(docs: DataFrame) -> DataFrame:
    """Per document with captured changes, its latest change row, deletes included."""
    changes = docs.filter(F.col("op").isNotNull())
    latest = changes.groupBy("_id").agg(F.max(_latest_struct()).alias("_l"))
    return latest.select(
        "_id", F.col("_l._doc").alias("_doc"), F.col("_l.op").alias("op"), F.col("_l.captured_at").alias("captured_at")
    )


def write_csv_export(docs: DataFrame, folder: str) -> None:
    """Write ``_id`` and ``_doc`` as gzip-compressed CSV files under ``folder``."""
    (
        docs.select("_id", "_doc")
        .write.mode("errorifexists")
        .options(**CSV_WRITE_OPTIONS)
        .option("compression", "gzip")
        .csv(folder)
    )


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back with the same dialect; values may span lines."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def read_document_dump(spark: SparkSession, path: str) -> DataFrame:
    """A JSON Lines dump of a collection: ``_id`` (its ``$oid`` or plain id) and ``_doc``."""
    lines = spark.read.text(path).withColumnRenamed("value", "_doc")
    oid = F.coalesce(F.get_json_object("_doc", "$._id.$oid"), F.get_json_object("_doc", "$._id"))
    return lines.select(oid.alias("_id"), "_doc")
