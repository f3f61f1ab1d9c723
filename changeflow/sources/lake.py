"""Changing a date-partitioned table of the catalog in place, safely.

Plain Parquet has no transactions, but the catalog says where each partition
lies. So new files of a partition are written to a new folder, and only when all
of them are complete does the catalog point there. Until then every reader sees
the old files, and a write that fails changes nothing. Old folders stay; whoever
runs the lake removes them once no reader needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.normalize import PARTITION_COLUMNS
from changeflow.sources.landing import landed_dates, partition_spec

FILE_BYTES = 64 << 20
#: Files written by one job, so that its shuffle stays of a size that Spark tracks easily.
FILES_PER_JOB = 20_000


def _switch(spark: SparkSession, table: str, dates: list[Row], path: str) -> None:
    """Point partitions of ``table`` to their folders under ``path``. A date
    without rows there gets an empty file, so that it stays known."""
    written = set(landed_dates(spark, path).collect())
    for date in dates:
        folder = "/".join([path, *(f"{c}={date[c]}" for c in PARTITION_COLUMNS)])
        if date not in written:
            spark.table(table).drop(*PARTITION_COLUMNS).limit(0).write.parquet(folder)
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition_spec(date)}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def file_plan(table: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Per date partition its ``files``, their ``bytes``, and how many files of
    about ``file_bytes`` would hold them (``wanted``)."""
    file = table.select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("size"))
    sizes = file.distinct().groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    return sizes.withColumn("wanted", F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes)))


def compact(spark: SparkSession, table: str, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the partitions of ``table`` that have more files than they need.

    New files go to the new folder ``path``. No row changes, and no file holds
    rows of two dates. Partitions that are compact already stay where they are.
    """
    source = spark.table(table)
    plan = file_plan(source, file_bytes).where("files > wanted").orderBy(*PARTITION_COLUMNS).collect()
    while plan:
        # Every file to be written is one task; each date has its own range of them.
        total, jobs = 0, []
        while plan and (not jobs or total + plan[0]["wanted"] <= FILES_PER_JOB):
            date = plan.pop(0)
            jobs.append((*(date[c] for c in PARTITION_COLUMNS), total, date["wanted"]))
            total += date["wanted"]
        names = ", ".join(f"{c} string" for c in PARTITION_COLUMNS)
        ranges = spark.createDataFrame(jobs, f"{names}, _first long, _wanted long")
        # By the row's place in its old file, so that repeated rows spread and reruns agree.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
        rows = source.select("*", place).join(ranges, PARTITION_COLUMNS)
        target = (F.col("_first") + F.pmod("_place", "_wanted")).cast("int")
        folder = f"{path}/from-{'-'.join(jobs[0][:3])}"
        parted = rows.repartitionById(total, target).select(*source.columns)
        parted.write.partitionBy(*PARTITION_COLUMNS).parquet(folder)
        _switch(spark, table, ranges.select(*PARTITION_COLUMNS).collect(), folder)


def delete_rows(spark: SparkSession, table: str, path: str, keys: DataFrame, key: str) -> int:
    """Remove the rows of ``table`` whose ``key`` is among ``keys``.

    Only partitions that hold such rows are rewritten, to the new folder
    ``path``. Returns how many there were.
    """
    source = spark.table(table)
    dates = source.join(keys.select(key), key, "left_semi").select(*PARTITION_COLUMNS).distinct().collect()
    if dates:
        touched = source.join(spark.createDataFrame(dates), PARTITION_COLUMNS, "left_semi")
        kept = touched.join(keys.select(key), key, "left_anti").select(*source.columns)
        kept.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
        _switch(spark, table, dates, path)
    return len(dates)
