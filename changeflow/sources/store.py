"""Tables on plain Parquet with atomic replace and append.

Plain Parquet has no ``MERGE``, and overwriting a folder that the same plan
reads deletes the input before it is read. So a table here is a folder of
immutable parts plus a commit log:

* ``replace`` writes a new part and commits it as the whole table;
* ``append`` writes a new part and commits it as an addition.

A reader takes the last replaced part and every part appended after it. A
write that fails leaves an uncommitted part that no reader sees, so the old
table stays readable until the new one is committed. A write may carry a
tag, such as a stream's micro-batch id: a write whose tag is already
committed is skipped, so a replayed micro-batch does not write twice. One
writer per table is assumed; the commit log is cached by that writer.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("schema", T.StringType()),
    ]
)

Commit = tuple[int, str, str, str | None, str | None]


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    _log_cache: dict[str, list[Commit]] = field(default_factory=dict, repr=False)

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _log(self, name: str) -> str:
        return f"{self.location(name)}/_commits"

    def commits(self, name: str) -> list[Commit]:
        if name not in self._log_cache:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).json(self._log(name)).collect()
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log_cache[name] = sorted((r.version, r.kind, r.part, r.tag, r.schema) for r in rows)
        return self._log_cache[name]

    def parts(self, name: str) -> list[str]:
        live: list[str] = []
        for _, kind, part, _, _ in self.commits(name):
            if kind == "replace":
                live = [part]
            else:
                live.append(part)
        return live

    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def has_tag(self, name: str, tag: str) -> bool:
        return any(c[3] == tag for c in self.commits(name))

    def schema(self, name: str) -> T.StructType | None:
        """The table's columns as of its last commit."""
        history = self.commits(name)
        text = history[-1][4] if history else None
        return T.StructType.fromJson(json.loads(text)) if text else None

    def read(self, name: str) -> DataFrame:
        parts = self.parts(name)
        if not parts:
            raise LookupError(f"table {name} has no committed data")
        schema = self.schema(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        # Each part is its own root: partition folders inside it (if any) are
        # discovered relative to the part, not across parts.
        frames = [reader.option("basePath", part).parquet(part) for part in parts]
        return reduce(DataFrame.unionByName, frames)

    def _write(self, name: str, df: DataFrame, kind: str, partition_by: list[str] | None, tag: str | None) -> str | None:
        if tag is not None and self.has_tag(name, tag):
            return None
        history = self.commits(name)
        version = (history[-1][0] + 1) if history else 1
        part = f"{self.location(name)}/v{version:06d}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(part)
        self._commit(name, kind, part, tag, df.schema)
        return part

    def _commit(self, name: str, kind: str, part: str, tag: str | None, schema: T.StructType) -> None:
        history = self.commits(name)
        version = (history[-1][0] + 1) if history else 1
        entry = (version, kind, part, tag, schema.json())
        row = self.spark.range(0, 1, 1, 1).select(
            *[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(entry, COMMIT_SCHEMA.fields)]
        )
        row.write.mode("append").json(self._log(name))
        self._log_cache[name] = [*history, entry]

    def write_outcomes(
        self, df: DataFrame, by: str, outputs: dict[str, tuple[str, list[str]]], kind: str = "replace",
        tag: str | None = None, sub_partition: str | None = None,
    ) -> dict[str, int]:
        """Write several tables from one pass over ``df``.

        ``df`` is written once, partitioned by its column ``by`` (and then by
        ``sub_partition``, if given); each table in ``outputs`` (name: (value
        of ``by``, columns)) then commits the folder of its value, read with
        just its columns. Row counts per table come from the same pass.
        Returns them.
        """
        pending = [n for n in outputs if not (tag is not None and self.has_tag(n, tag))]
        if not pending:
            return {}
        first = pending[0]
        history = self.commits(first)
        version = (history[-1][0] + 1) if history else 1
        part = f"{self.location(first)}/v{version:06d}-outcomes"
        seen = Observation("outcomes")
        counted = df.observe(seen, *[F.count_if(F.col(by) == outputs[n][0]).alias(n) for n in pending])
        counted.write.mode("overwrite").partitionBy(by, *([sub_partition] if sub_partition else [])).parquet(part)
        counts = seen.get
        for n in pending:
            value, columns = outputs[n]
            schema = df.select(*columns).schema
            if counts[n]:
                self._commit(n, kind, f"{part}/{by}={value}", tag, schema)
            else:
                empty = self.spark.createDataFrame([], schema)
                nested = [sub_partition] if sub_partition and sub_partition in columns else None
                self._write(n, empty, kind, nested, tag)
        return {n: counts[n] for n in pending}

    def compact(self, name: str, max_parts: int = 32, partition_by: list[str] | None = None) -> None:
        """Rewrite a table whose appends have piled up as one replaced part."""
        if len(self.parts(name)) > max_parts:
            self.replace(name, self.read(name), partition_by=partition_by)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> str | None:
        """Write ``df`` as the whole table; readers switch on commit."""
        return self._write(name, df, "replace", partition_by, tag)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> str | None:
        """Add ``df`` to the table without rewriting existing parts."""
        return self._write(name, df, "append", partition_by, tag)
