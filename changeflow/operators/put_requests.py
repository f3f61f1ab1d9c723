"""Rows to type-tagged batch write requests: the inverse of item decoding.

Each row becomes an item of tagged attributes (``{"S": ...}`` for text,
``{"N": ...}`` for numbers, ``{"BOOL": ...}`` for booleans); NULL attributes
are left out. Items are grouped into requests of at most ``batch_size`` put
requests under the table name, the shape a batch write API accepts.

Grouping is distributed: rows are spread over hash buckets of their key and
numbered inside each bucket, so each request collects at most
``batch_size`` items and no bucket has to fit in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_SIZE = 25


def tag(col: str, dtype: T.DataType) -> Column:
    """One attribute as a tagged value; NULL stays NULL and is left out."""
    c = F.col(col)
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNotNull(), F.struct(c.alias("BOOL")))
    if isinstance(dtype, T.NumericType):
        return F.when(c.isNotNull(), F.struct(c.cast("string").alias("N")))
    if isinstance(dtype, T.DateType):
        return F.when(c.isNotNull(), F.struct(F.date_format(c, "yyyy-MM-dd").alias("S")))
    return F.when(c.isNotNull(), F.struct(c.cast("string").alias("S")))


def tagged_items(df: DataFrame, as_text: list[str] | None = None) -> Column:
    """The row as a tagged item; ``as_text`` columns are written as ``S``."""
    as_text = set(as_text or [])
    fields = [
        (tag(f.name, T.StringType()) if f.name in as_text else tag(f.name, f.dataType)).alias(f.name)
        for f in df.schema.fields
    ]
    return F.struct(*fields)


def to_put_requests(
    df: DataFrame, table: str, key: str, as_text: list[str] | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """One row per request: ``request_id``, ``items`` and the request JSON."""
    item = F.to_json(F.struct(F.struct(tagged_items(df, as_text).alias("Item")).alias("PutRequest")))
    # Forty full requests a bucket: at most one request in forty is not full.
    buckets = df.count() // (40 * batch_size) + 1
    bucketed = df.select(
        F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("_bucket"), F.col(key).alias("_key"), item.alias("_item")
    )
    numbered = bucketed.withColumn(
        "_batch", F.floor((F.row_number().over(Window.partitionBy("_bucket").orderBy("_key")) - 1) / batch_size)
    )
    grouped = numbered.groupBy("_bucket", "_batch").agg(
        F.count(F.lit(1)).alias("items"), F.array_join(F.collect_list("_item"), ",").alias("_items")
    )
    return grouped.select(
        F.concat_ws("-", F.col("_bucket").cast("string"), F.col("_batch").cast("string")).alias("request_id"),
        "items",
        F.concat(F.lit('{"' + table + '":['), F.col("_items"), F.lit("]}")).alias("request"),
    )


def request_items(requests: DataFrame, table: str) -> DataFrame:
    """The tagged items inside requests, one row per item, as JSON text."""
    schema = f"struct<`{table}`: array<struct<PutRequest: struct<Item: string>>>>"
    parsed = requests.select(F.from_json("request", schema).alias("_r"))
    return parsed.select(F.explode(f"_r.`{table}`").alias("_p")).select(F.col("_p.PutRequest.Item").alias("item"))
