"""Reading the input tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
