"""Delivery and quarantine reports against reference SQL."""

from __future__ import annotations

import json

import pytest

from changeflow.operators import delivery
from changeflow.plans import ingest, reports
from tests.oracle import as_multiset, assert_same_rows, duck

CASES = [
    ("dedupe_change_records", ingest.DEDUPE_CHANGE_RECORDS_SQL),
    ("redelivered_records", ingest.REDELIVERED_RECORDS_SQL),
    ("delivery_lag_by_day", ingest.DELIVERY_LAG_BY_DAY_SQL),
    ("shard_throughput_by_hour", ingest.SHARD_THROUGHPUT_BY_HOUR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_report_matches_reference(spark, data_root, folder, name, sql):
    d = str(data_root / folder)
    assert_same_rows(getattr(ingest, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cast_failures_match_reference(spark, data_root, folder):
    d = str(data_root / folder)
    got = reports.attribute_cast_failures(spark, d).collect()
    want = duck(d).execute(reports.ATTRIBUTE_CAST_FAILURES_SQL).fetchall()

    def canon(rows):
        out = []
        for r in rows:
            raw = r[4]
            if r[3] not in ("bad_json", "bad_timestamp"):
                raw = json.dumps(json.loads(raw), sort_keys=True)
            out.append((*r[:4], raw))
        return as_multiset(out)

    assert canon(got) == canon(want)


def test_lag_quantiles_within_bounds(spark, sf001):
    con = duck(sf001)
    lags = con.execute(
        "SELECT shard_id, list(lag ORDER BY lag) FROM (" + ingest._FIRST_ATTEMPT_RECORDS + ") GROUP BY shard_id"
    ).fetchall()
    exact = {shard: values for shard, values in lags}
    got = ingest.approx_delivery_lag_quantiles(spark, sf001).collect()
    assert {r.shard_id for r in got} == set(exact)

    def quantile(values, p):
        import math
        return values[max(0, math.ceil(p * len(values)) - 1)]

    for r in got:
        values = exact[r.shard_id]
        assert r.records == len(values)
        for p, v in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            assert quantile(values, max(0.0, p - 0.01)) - 1e-6 <= v <= quantile(values, min(1.0, p + 0.01)) + 1e-6


def test_distinct_users_estimate_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001).execute(
        "SELECT make_date(year::INT, month::INT, day::INT), count(DISTINCT user_id) FROM landed_changes GROUP BY 1"
    ).fetchall()}
    for r in reports.approx_distinct_users_by_day(spark, sf001).collect():
        assert abs(r.users_estimate - exact[r.arrival_date]) <= 0.05 * exact[r.arrival_date]


def test_hot_users_reported(spark, sf001):
    hot = {r.user_id: r.records_estimate for r in ingest.approx_hot_users(spark, sf001).collect()}
    assert "101" in hot
    records = spark.read.parquet(f"{sf001}/change_records.parquet")
    n = records.select("event_id").distinct().count()
    assert all(v >= 0.005 * n for v in hot.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_record_is_traced_to_its_end(spark, data_root, folder):
    d = str(data_root / folder)
    outcomes, store = ingest.flow_to_dimensions(spark, d, ingest.FIRST_LOAD)
    versions = store.read("user_scd2").collect()
    traced = delivery.trace_to_versions(outcomes, store.read("user_scd2")).collect()
    ends = {(r.batch_id, r.record_pos): (r.status, r.user_id, r.cdc_type, r.processing_timestamp) for r in outcomes.collect()}
    assert len(traced) == len(ends) and {(r.batch_id, r.record_pos) for r in traced} == set(ends)
    by_second = {(v.user_id, str(v.valid_from)): v for v in versions}
    for r in traced:
        status, user, kind, stamp = ends[r.batch_id, r.record_pos]
        if status != "delivered":
            assert (r.outcome, r.user_id, r.user_scd2_id) == (status, None, None)
        elif r.outcome != "quarantined":
            held = by_second[user, stamp]
            assert (r.user_id, r.user_scd2_id) == (user, held.user_scd2_id)
            assert r.outcome == "superseded" or held.event_type == kind
    assert {v.user_scd2_id for v in versions} == {r.user_scd2_id for r in traced if r.outcome == "version"}
    assert store.read("user_cdc_quarantine").count() == sum(r.outcome == "quarantined" for r in traced)
