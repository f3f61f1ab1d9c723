"""Jobs that look along time: facts, chains, dumps and the check against the source."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions.json_text import same_json
from changeflow.operators import asof, delivery, normalize
from changeflow.plans import ingest, reports
from tests.oracle import assert_same_rows, duck


def value(text):
    """A document as a value; text that isn't JSON stands for itself."""
    try:
        return ("json", json.loads(text, parse_float=Decimal, parse_int=Decimal))
    except ValueError:
        return ("text", text)


def test_document_facts_match_the_reference_statement(spark, sf001):
    assert_same_rows(reports.document_change_facts(spark, sf001), duck(sf001), reports.DOCUMENT_CHANGE_FACTS_SQL)


def test_as_of_join_equals_looking_at_every_row(spark):
    day = dt.datetime(2025, 10, 1)
    history = [("a", day + dt.timedelta(hours=h), h) for h in (0, 1, 30, 31, 200)] + [("b", day, 7), (None, day, 8)]
    facts = [(k, day + dt.timedelta(hours=h), h) for k in ("a", "b", "c", None) for h in (-5, 0, 1, 29, 30, 100, 300)]
    facts += [("a", None, 0)] + facts[:2]
    got = asof.as_of_join(
        spark.createDataFrame(facts, "k string, at timestamp_ntz, n int"),
        spark.createDataFrame(history, "k string, since timestamp_ntz, v int"), "k", "at", "since", ["v"],
    )

    def latest(k, at):
        earlier = [(t, v) for key, t, v in history if at and key is not None and key == k and t <= at]
        return max(earlier)[1] if earlier else None

    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(*f, latest(*f[:2])) for f in facts], key=repr)


def test_previous_rows_across_time_buckets(spark):
    start = dt.datetime(2025, 10, 1)
    rows = [(k, start + dt.timedelta(minutes=m), i) for k in ("a", None) for i, m in enumerate((0, 0, 1, 59, 60, 500, 501))]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, i int")
    got = asof.with_previous(df, "k", "t", [F.col("i")], ["i"]).select("k", "i", "previous.i").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(k, i, i - 1 if i else None) for k, _, i in rows], key=repr)


def test_chain_breaks_equal_a_walk_through_each_users_changes(spark, sf001):
    records, invocations = ingest.records_and_batches(spark, sf001)
    decoded = normalize.decode_items(records.withColumns({"old_image": F.col("keys")})).collect()
    keyed = {(r.batch_id, r.record_pos): (r.old_item, r.new_item) for r in decoded}
    olds = {(r.batch_id, r.record_pos): r.old_item for r in normalize.decode_items(records).collect()}
    users = defaultdict(list)
    for r in delivery.dedupe_records(records, invocations).collect():
        place = (r.batch_id, r.record_pos)
        found = [json.loads(x).get("user_id") for x in (*keyed[place], olds[place]) if x]
        user = next((str(x) for x in found if x), None)
        if user:
            users[user].append(((r.approx_created_at, int(r.sequence_number), r.event_id), r))
    want = set()
    for user, changes in users.items():
        changes = [r for _, r in sorted(changes, key=lambda c: c[0])]
        for a, b in zip(changes, changes[1:]):
            if (a.new_image is None) != (b.old_image is None) or (a.new_image and value(a.new_image) != value(b.old_image)):
                gap = (b.approx_created_at - a.approx_created_at).total_seconds()
                want.add((b.event_id, user, a.event_id, gap))
    got = [tuple(r) for r in ingest.change_chain_breaks(spark, sf001).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_changes_between_dumps_turn_one_into_the_other(spark, sf001):
    rows = sorted({(r.captured_at, r.op == "D", r._doc, r._id) for r in reports.setting_docs(spark, sf001).collect()})

    def dump(until):
        last = {i: (gone, doc) for at, gone, doc, i in rows if at <= dt.datetime.fromisoformat(until)}
        return {i: doc for i, (gone, doc) in last.items() if not gone}

    old, new = dump(reports.DUMP_BEFORE), dump(reports.DUMP_AFTER)
    want = {(i, "I", None, new[i]) for i in new.keys() - old.keys()} | {(i, "D", old[i], None) for i in old.keys() - new.keys()}
    want |= {(i, "U", old[i], new[i]) for i in old.keys() & new.keys() if value(old[i]) != value(new[i])}
    got = [tuple(r) for r in reports.changes_between_dumps(spark, sf001).collect()]
    assert {r[1] for r in want} == {"I", "U", "D"} and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("a, b, same", [
    ('{"a":1,"b":[1,2]}', ' {"b": [1.0, 2e0], "a": 10e-1}', True),
    ("[1,2]", "[2,1]", False),
    ('"1"', "1", False),
    ("0", "-0.0", True),
    ("12345678901234567890123456789012345678901", "12345678901234567890123456789012345678902", False),
    ("1e400", "10e399", True),
    ("{bad", "{bad", True),
    ("{bad", "{bad ", False),
    ("true", "1", False),
    (None, None, True),
    (None, "null", False),
])
def test_same_json(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(same_json("a", "b").alias("same")).first()
    assert row.same is same


def test_reconciliation_names_every_disagreement(spark):
    at = dt.datetime(2025, 10, 1)
    items = [("same", '{"user_id":"same","partner_id":"1"}'), ("new", "{}"), ("bad", '{"program_id":"x","partner_id":"1.5"}'),
             ("other", '{"client_name":"a","partner_id":2}'), ("gone", "{}")]
    versions = [("same", "U", 1, None, True), ("left", "U", 1, None, True), ("bad", "U", 1, None, True),
                ("other", "U", 1, "b", True), ("gone", "D", None, None, True), ("gone", "I", None, None, False)]
    got = delivery.reconcile(
        spark.createDataFrame([(u, i, at) for u, i in items], "user_id string, item string, last_changed_at timestamp_ntz"),
        spark.createDataFrame(
            [(u, e, p, None, None, c, now, at) for u, e, p, c, now in versions],
            "user_id string, event_type string, partner_id int, program_id int, program_start_date date, client_name string,"
            " is_current boolean, updated_at timestamp_ntz",
        ),
    ).collect()
    assert {r.user_id: (r.problem, r.attributes, r.source_changed_at is None, r.dimension_updated_at is None) for r in got} == {
        "new": ("missing", [], False, True), "gone": ("missing", [], False, True), "left": ("not_deleted", [], True, False),
        "bad": ("uncastable", ["partner_id", "program_id"], False, False),
        "other": ("differs", ["client_name", "partner_id"], False, False),
    }


def test_reconciliation_of_the_whole_flow(spark, sf001):
    found = ingest.reconcile_source_with_dimension(spark, sf001)
    items = {r.user_id for r in ingest.rebuild_item_state(spark, sf001).collect()}
    live = {r.user_id for r in ingest.changes_to_dimensions(spark, sf001).filter("is_current and event_type <> 'D'").collect()}
    by = defaultdict(set)
    for r in found.collect():
        by[r.problem].add(r.user_id)
    assert by["missing"] == items - live and by["not_deleted"] == live - items


def test_batch_documents_reject_single_records(spark):
    # Made-up batches: one record isn't an object, one image isn't, one document is cut off.
    good = '{"eventName":"REMOVE","dynamodb":{"Keys":{"user_id":{"S":"7"}}}}'
    deep = '{"eventName":"INSERT","dynamodb":{"NewImage":{"user_id":{"S":"8"},"a":' + '{"L":[' * 400 + "]}" * 400 + "}}}"
    documents = [
        (1, f'{{"Records":[5,{good},{{"eventName":"INSERT","dynamodb":{{"NewImage":"{{}}"}}}},{deep}]}}'),
        (2, f'{{"Records":[{good}'), (3, '{"Records":[]}'), (4, f'{{"Records":[{good}]}} junk'), (5, "{}"), (6, None),
    ]
    df = spark.createDataFrame(documents, "batch_id long, document string")
    got = normalize.classify_documents(df, "2025-10-01 23:59:59.9").collect()
    assert {(r.batch_id, r.record_pos): r.status for r in got} == {
        (1, 0): "rejected", (1, 1): "delivered", (1, 2): "rejected", (1, 3): "delivered",
        (2, None): "rejected", (4, None): "rejected", (5, None): "rejected", (6, None): "rejected",
    }
    one = next(r for r in got if (r.batch_id, r.record_pos) == (1, 1))
    assert (one.user_id, one.cdc_type, one.processing_timestamp, one.day) == ("7", "D", "2025-10-01 23:59:59", "01")
    assert next(r for r in got if r.batch_id == 4).raw_record == documents[3][1]
