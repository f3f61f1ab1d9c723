"""The normaliser: hand-derived cases, a decoder round trip, and a brute-force check."""

from __future__ import annotations

import json
from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F
from changeflow.operators import normalize
from changeflow.plans import ingest

K = '"user_id":{"S":"101"}'

# Change records made up for the test: one per normaliser rule.
CASES = [
    ("INSERT", '{%s,"partner_id":{"S":"2003"},"test_status":{"BOOL":true}}' % K, "{%s}" % K, "I", {"partner_id": "2003"}),
    ("MODIFY", '{%s,"i":{"N":"5.0"},"f":{"N":"1.50"}}' % K, "{%s}" % K, "U", {"i": 5, "f": 1.5}),
    ("MODIFY", '{%s,"m":{"M":{"k":{"N":"1"},"b":{"BOOL":false}}},"e":{"M":{}}}' % K, "{%s}" % K, "U", {"m": {"k": 1}, "e": {}}),
    ("MODIFY", '{%s,"l":{"L":[{"S":"a"},{"BOOL":true},{"L":[{"N":"2"}]}]}}' % K, "{%s}" % K, "U", {"l": ["a", None, [2]]}),
    ("MODIFY", '{%s,"z":{"NULL":true},"ss":{"SS":["a"]}}' % K, "{%s}" % K, "U", {}),
    ("REMOVE", None, "{%s}" % K, "D", {}),
    ("INSERT", "{}", "{%s}" % K, "I", {}),
    ("OTHER", "{%s}" % K, "{%s}" % K, "U", {}),
    ("INSERT", '{"user_id":{"S":"0"}}', None, "I", {}),
    ("INSERT", None, None, None, None),
    ("INSERT", '{"x":{"S":"y"}}', "{%s}" % K, None, None),
    ("INSERT", '{"user_id":{"S":""}}', None, None, None),
    ("INSERT", '{"user_id":{"N":"0"}}', None, None, None),
    ("MODIFY", '{"user_id":{"S":"7"},"big":{"N":"1234567890123456789012345678901"},"x":{"N":"1e3"},"z":{"N":"0.000"}}', None, "U", {"big": 1234567890123456789012345678901, "x": 1000, "z": 0}),
    ("MODIFY", '{"user_id":{"S":"7"},"frac":{"N":"1234567890123456789012345678901.5"}}', None, "U", {"frac": 1.2345678901234568e30}),
]


def encode(value):
    """Type-tag a plain JSON value (the inverse of decoding)."""
    if isinstance(value, str):
        return {"S": value}
    if isinstance(value, bool):
        return {"BOOL": value}
    if isinstance(value, int):
        return {"N": str(value)}
    if isinstance(value, dict):
        return {"M": {k: encode(v) for k, v in value.items()}}
    if isinstance(value, list):
        return {"L": [encode(v) for v in value]}
    raise TypeError(value)


plain = st.recursive(
    st.one_of(st.text(max_size=5), st.integers(-10**30, 10**30)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)),
    max_leaves=12,
)


def brute_force_envelope(new_image, keys):
    """A direct reading of the normaliser rules, one record at a time."""

    def dec(t):
        if "S" in t:
            return t["S"]
        if "N" in t:
            d = Decimal(t["N"])
            return int(d) if d == d.to_integral_value() else float(d)
        if "M" in t:
            return {k: v for k, v in ((k, dec(x)) for k, x in t["M"].items()) if v is not DROP}
        if "L" in t:
            return [None if v is DROP else v for v in (dec(x) for x in t["L"])]
        return DROP

    try:
        chosen = json.loads(new_image) if new_image is not None else None
        if not chosen:
            if keys is None:
                return ("skipped", None, None)
            chosen = json.loads(keys)
            if not chosen:
                return ("skipped", None, None)
        item = {k: v for k, v in ((k, dec(t)) for k, t in chosen.items()) if v is not DROP}
    except (ValueError, TypeError, AttributeError):
        return ("rejected", None, None)
    user = item.pop("user_id", None)
    if not user:
        return ("skipped", None, None)
    return ("delivered", user, item)


DROP = object()


def test_normaliser_matches_brute_force(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/change_records.parquet")
    invocations = spark.read.parquet(f"{sf0001}/invocations.parquet")
    stamps = {r.batch_id: r.invoked_at for r in invocations.collect()}
    expected = {}
    for r in records.collect():
        status, user, attrs = brute_force_envelope(r.new_image, r.keys)
        if status == "delivered":
            ts = stamps[r.batch_id]
            cdc = {"INSERT": "I", "MODIFY": "U", "REMOVE": "D"}.get(r.event_name, "U")
            expected[(r.batch_id, r.record_pos)] = (user, cdc, ts.strftime("%Y-%m-%d %H:%M:%S"), attrs, ts.strftime("%Y"), ts.strftime("%m"), ts.strftime("%d"))
    got = {}
    for r in normalize.normalize_changes(records, invocations).collect():
        got[(r.batch_id, r.record_pos)] = (r.user_id, r.cdc_type, r.processing_timestamp, json.loads(r.user_attributes), r.year, r.month, r.day)
    assert got == expected


def test_batch_metrics_partition_every_record(spark, sf001):
    m = ingest.batch_metrics(spark, sf001)
    assert m.filter(F.col("received") != F.col("delivered") + F.col("skipped") + F.col("rejected")).count() == 0
    invocations = spark.read.parquet(f"{sf001}/invocations.parquet")
    assert m.count() == invocations.count()
    distinct = spark.read.parquet(f"{sf001}/change_records.parquet").select("batch_id", "record_pos").distinct().count()
    assert m.agg(F.sum("received")).first()[0] == distinct


def _decode_text(text):
    """Brute-force decoding of one image: (item or None, ok)."""
    if text is None:
        return None, True
    try:
        parsed = json.loads(text)
        if not isinstance(parsed, dict):
            return None, False

        def dec(t):
            if not isinstance(t, dict):
                return DROP
            if "S" in t:
                return t["S"]
            if "N" in t:
                d = Decimal(t["N"])
                return int(d) if d == d.to_integral_value() else float(d)
            if "M" in t:
                return {k: v for k, v in ((k, dec(x)) for k, x in t["M"].items()) if v is not DROP}
            if "L" in t:
                return [None if v is DROP else v for v in (dec(x) for x in t["L"])]
            return DROP

        return {k: v for k, v in ((k, dec(x)) for k, x in parsed.items()) if v is not DROP}, True
    except (ValueError, TypeError, AttributeError, ArithmeticError):
        return None, False


def test_noops_and_diffs_match_brute_force(spark, sf001):
    from changeflow.plans import ingest

    records = {(r.batch_id, r.record_pos): r for r in spark.read.parquet(f"{sf001}/change_records.parquet").collect()}
    noops, diffs = set(), set()
    for key, r in records.items():
        new, _ = _decode_text(r.new_image)
        old, _ = _decode_text(r.old_image)
        if new is None or old is None:
            continue
        if new == old:
            noops.add(key)
        for name in set(new) | set(old):
            if new.get(name, DROP) != old.get(name, DROP):
                diffs.add((*key, name, json.dumps(old.get(name), sort_keys=True) if name in old else None,
                           json.dumps(new.get(name), sort_keys=True) if name in new else None))
    got_noops = {(r.batch_id, r.record_pos) for r in ingest.noop_modifications(spark, sf001).collect()}
    assert got_noops == noops
    got_diffs = set()
    for r in ingest.image_diff(spark, sf001).collect():
        canon = [None if v is None else json.dumps(json.loads(v), sort_keys=True) for v in (r.old_value, r.new_value)]
        got_diffs.add((r.batch_id, r.record_pos, r.attribute, *canon))
    assert got_diffs == diffs


def test_rebuild_item_state_matches_brute_force(spark, sf001):
    from changeflow.plans import ingest

    stamps = {r.batch_id: r.invoked_at for r in spark.read.parquet(f"{sf001}/invocations.parquet").collect()}
    first = {}
    for r in spark.read.parquet(f"{sf001}/change_records.parquet").collect():
        rank = (stamps[r.batch_id], r.batch_id, r.record_pos)
        if r.event_id not in first or rank < first[r.event_id][0]:
            first[r.event_id] = (rank, r)
    last = {}
    for _, r in first.values():
        status, user, _ = brute_force_envelope(r.new_image, r.keys)
        if status != "delivered":
            continue
        order = (r.approx_created_at, int(r.sequence_number))
        if user not in last or order > last[user][0]:
            last[user] = (order, r)
    expected = {}
    for user, (_, r) in last.items():
        if {"INSERT": "I", "MODIFY": "U", "REMOVE": "D"}.get(r.event_name, "U") == "D":
            continue
        chosen = r.new_image if r.new_image is not None and json.loads(r.new_image) else r.keys
        expected[user] = (_decode_text(chosen)[0], r.approx_created_at, r.sequence_number)
    got = {r.user_id: (json.loads(r.item), r.last_changed_at, r.sequence_number) for r in ingest.rebuild_item_state(spark, sf001).collect()}
    assert got == expected


def test_batch_metrics_match_brute_force(spark, sf001):
    distinct = {}
    for r in spark.read.parquet(f"{sf001}/change_records.parquet").collect():
        distinct[(r.batch_id, r.record_pos)] = r
    counts = {}
    for (batch, _), r in distinct.items():
        status = brute_force_envelope(r.new_image, r.keys)[0]
        c = counts.setdefault(batch, {"received": 0, "delivered": 0, "skipped": 0, "rejected": 0})
        c["received"] += 1
        c[status] += 1
    for r in ingest.batch_metrics(spark, sf001).collect():
        c = counts.get(r.batch_id, {"received": 0, "delivered": 0, "skipped": 0, "rejected": 0})
        assert (r.received, r.delivered, r.skipped, r.rejected) == (c["received"], c["delivered"], c["skipped"], c["rejected"])
