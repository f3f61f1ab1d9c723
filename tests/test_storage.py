"""The versioned table store and the document export round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.operators import documents
from changeflow.session import run_folder
from changeflow.sources.store import TableStore


def test_replace_append_and_tags(spark):
    store = TableStore(spark, run_folder(spark, "store-test"))
    store.replace("t", spark.range(3))
    store.append("t", spark.range(3, 5), tag="7")
    store.append("t", spark.range(100, 200), tag="7")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.replace("t", spark.range(10, 12))
    assert sorted(r.id for r in TableStore(spark, store.root).read("t").collect()) == [10, 11]


def test_failed_write_keeps_old_version(spark):
    store = TableStore(spark, run_folder(spark, "store-fail"))
    store.replace("t", spark.range(3))
    with pytest.raises(Exception):
        store.replace("t", spark.range(5).select(F.raise_error(F.lit("write failed")).cast("long").alias("id")))
    assert sorted(r.id for r in TableStore(spark, store.root).read("t").collect()) == [0, 1, 2]


def test_csv_export_round_trip(spark):
    # Documents made up for the test, with every character the CSV dialect must protect.
    docs = [
        ("a1", '{"note": "comma, \\"quote\\" and\\nnewline"}'),
        ("a2", 'line one\nline two\r\nline three'),
        ("a3", '  padded  '),
        ("a4", 'Zürich – Łódź – 東京'),
        ("a5", '"starts with a quote'),
        ("a6", ""),
        ("a1", '{"note": "comma, \\"quote\\" and\\nnewline"}'),
    ]
    df = spark.createDataFrame(docs, "_id string, _doc string")
    target = f"{run_folder(spark, 'export-test')}/docs"
    documents.write_csv_export(df, target)
    back = documents.read_csv_export(spark, target).collect()
    assert sorted(map(tuple, back)) == sorted(docs)


def test_export_of_setting_docs_round_trips(spark, sf001):
    from changeflow.plans import reports

    back = reports.export_documents(spark, sf001)
    source = spark.read.parquet(f"{sf001}/setting_docs.parquet").select("_id", "_doc")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_document_upsert_is_idempotent(spark, sf001):
    from changeflow.operators.scd import upsert
    from changeflow.plans import reports

    docs = reports.setting_docs(spark, sf001)
    store = TableStore(spark, run_folder(spark, "upsert-twice"))
    store.replace("documents", documents.full_load(docs))
    delta = documents.latest_changes(docs)
    store.replace("documents", upsert(store.read("documents"), delta, "_id"))
    once = sorted(map(tuple, store.read("documents").collect()), key=repr)
    store.replace("documents", upsert(store.read("documents"), delta, "_id"))
    twice = sorted(map(tuple, store.read("documents").collect()), key=repr)
    assert once == twice
    assert len({r[0] for r in once}) == len(once)
