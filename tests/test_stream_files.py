"""Streams write files by the size of the data, not one from every task."""

from __future__ import annotations

from pathlib import Path
from changeflow.sources.store import TableStore
from changeflow.streaming import refresh


def files_by_folder(path: Path) -> dict[str, int]:
    found: dict[str, int] = {}
    for file in path.rglob("part-*.parquet"):
        found[str(file.parent)] = found.get(str(file.parent), 0) + 1
    return found


def test_staged_rows_of_a_bucket_share_a_file(spark, tmp_path):
    rows = [
        (str(i % 10), "U", f"2025-10-01 00:{i // 60:02d}:{i % 60:02d}", "{}", "2025", "10", "01", "made/up.parquet")
        for i in range(400)
    ]
    store = TableStore(spark, str(tmp_path))
    refresh.stage_and_rebuild(store, spark.createDataFrame(rows, refresh.LANDED_SCHEMA).repartition(4), None, "0")
    assert set(files_by_folder(tmp_path / "user_cdc").values()) == {1}
    assert store.read("user_cdc").count() == store.read("user_scd2").count() == 400
