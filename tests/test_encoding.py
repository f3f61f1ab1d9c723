"""Encoding rows as tagged write requests, and generated sample users."""

from __future__ import annotations

import json
from changeflow.operators import documents
from changeflow.session import run_folder
from changeflow.sources.synthetic import generate_users


def test_generated_users_are_distinct_and_in_range(spark):
    users = generate_users(spark, 100, first_key=101, key_range=100, seed=7).collect()
    keys = [int(u.user_id) for u in users]
    assert sorted(keys) == list(range(101, 201))
    assert all(2000 <= int(u.partner_id) <= 2005 and 90 <= int(u.program_id) <= 110 for u in users)
    assert all("2020-01-01" <= u.program_start_date <= "2025-10-01" for u in users)


def test_generated_users_do_not_depend_on_partitioning(spark):
    a = generate_users(spark, 25, seed=3, partitions=1).collect()
    b = generate_users(spark, 25, seed=3, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_document_dump_reader(spark):
    # A two-document dump made up for the test.
    folder = run_folder(spark, "dump-test")
    spark.createDataFrame([('{"_id": {"$oid": "65d7e0000000000000000091"}, "a": 1}',), ('{"_id": "x1", "b": [1, 2]}',)], "value string").coalesce(1).write.text(folder)
    got = sorted(tuple(r) for r in documents.read_document_dump(spark, folder).collect())
    assert [g[0] for g in got] == ["65d7e0000000000000000091", "x1"]
