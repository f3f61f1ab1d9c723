"""Cut a plan by writing it to the shared folder and reading it back, and keep
texts where they are while their ids are looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder

#: Ids that every executor is given at once, at most: about 250 MB of its memory.
IDS_AT_HAND = 4_000_000


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` as a written Parquet table, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def at_hand(ids: DataFrame) -> DataFrame:
    """Written ``ids`` (one column), to join with texts. They go to every executor, so
    that no text moves to be looked up; more than IDS_AT_HAND are left to a usual join."""
    return F.broadcast(ids) if ids.count() <= IDS_AT_HAND else ids
