"""Dimension rules on small hand-built change logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators import scd, staging

LANDING = "user_id string, cdc_type string, processing_timestamp string, user_attributes string, year string, month string, day string, object_key string"


def landed(spark, rows):
    """Landing rows (user, type, stamp, partner, client) made up for the test."""
    out = []
    for user, cdc, stamp, partner, client in rows:
        attrs = "{}" if cdc == "D" else '{"partner_id": %s, "client_name": %s}' % (
            "null" if partner is None else f'"{partner}"', "null" if client is None else f'"{client}"'
        )
        out.append((user, cdc, f"2025-{stamp}", attrs, "2025", stamp[:2], stamp[3:5], f"landing/parquet/{user}-{stamp}.parquet"))
    return spark.createDataFrame(out, LANDING)


RUN1 = [
    ("101", "I", "10-01 12:00:00", "2003", "aws"),
    ("102", "I", "10-01 12:00:00", "2000", "gcp"),
    ("104", "I", "10-01 12:00:00", "2001", "aws"),
    ("101", "U", "10-01 13:00:00", "2004", "aws"),
]
RUN2 = [
    ("101", "U", "10-02 09:00:00", "2004", "aws"),
    ("101", "U", "10-02 10:00:00", None, "azure"),
    ("102", "D", "10-02 09:00:00", None, None),
    ("103", "I", "10-02 09:00:00", "2005", "gcp"),
    ("104", "U", "10-01 13:00:00", "2002", "aws"),
]


def t(s):
    return dt.datetime.fromisoformat(f"2025-{s}")


def test_incremental_scenario(spark):
    first = staging.stage_changes(landed(spark, RUN1), "2025-11-01 00:00:00")
    target = scd.scd2(first, "2025-11-01 00:00:00")
    everything = staging.stage_changes(landed(spark, RUN1 + RUN2), "2025-11-02 00:00:00")
    result = scd.scd2_increment(target, everything, "2025-11-02 00:00:00")
    got = sorted(((r.user_id, r.event_type, r.partner_id, r.valid_from, r.valid_to, r.is_current) for r in result.collect()), key=repr)
    end = dt.datetime(9999, 12, 31)
    assert got == sorted([
        ("101", "I", 2003, t("10-01 12:00:00"), t("10-01 13:00:00"), False),
        ("101", "U", 2004, t("10-01 13:00:00"), t("10-02 09:00:00"), False),
        ("101", "U", 2004, t("10-02 09:00:00"), t("10-02 10:00:00"), False),
        ("101", "U", None, t("10-02 10:00:00"), end, True),
        ("102", "I", 2000, t("10-01 12:00:00"), t("10-02 09:00:00"), False),
        ("102", "D", None, t("10-02 09:00:00"), end, True),
        ("103", "I", 2005, t("10-02 09:00:00"), end, True),
        ("104", "I", 2001, t("10-01 12:00:00"), end, True),
    ], key=repr)
    closed = result.filter((F.col("user_id") == "101") & (F.col("valid_from") == t("10-01 13:00:00"))).first()
    assert closed.loaded_at == dt.datetime(2025, 11, 2)
    assert scd.scd2(everything).count() == 9
    one = scd.scd1_increment(scd.scd1(first), everything, "2025-11-02 00:00:00")
    assert sorted((r.user_id, r.event_type) for r in one.collect()) == [("101", "U"), ("102", "D"), ("103", "I"), ("104", "I")]


def test_ties_collapse_by_type_then_attributes(spark):
    rows = [("7", "I", "10-01 12:00:00", "2001", "a"), ("7", "U", "10-01 12:00:00", "2002", "b"), ("7", "U", "10-01 12:00:00", "2003", "a")]
    staged = staging.stage_changes(landed(spark, rows))
    v = scd.scd2(staged).collect()
    assert len(v) == 1 and v[0].event_type == "U" and v[0].client_name == "b"
    assert scd.scd1(staged).first().partner_id == 2002


def test_empty_target_loads_everything(spark):
    staged = staging.stage_changes(landed(spark, RUN1))
    empty = scd.scd2(staged).limit(0)
    assert scd.scd2_increment(empty, staged).count() == scd.scd2(staged).count()


def test_bad_values_are_quarantined(spark):
    rows = [
        ("1", "U", "2025-10-01 00:00:00", '{"partner_id": "abc"}'),
        ("2", "U", "2025-10-01 00:00:00", '{"program_id": "104.5"}'),
        ("3", "U", "2025-10-01 00:00:00", '{"program_start_date": "2025-02-30"}'),
        ("4", "U", "2025-09-31 00:00:00", '{}'),
        ("5", "U", "2025-10-01 00:00:00", '{"partner_id": "20'),
        ("6", "U", "2025-10-01 00:00:00", '{"partner_id": 2003, "Partner_ID": "x", "program_id": "7", "client_name": "  Ünï "}'),
        ("7", "U", "2025-10-01 00:00:00", None),
    ]
    df = spark.createDataFrame([(*r, "2025", "10", "01", "k") for r in rows], LANDING)
    reasons = {r.user_id: r.reason for r in staging.cast_failures(df).collect()}
    assert reasons == {"1": "bad_partner_id", "2": "bad_program_id", "3": "bad_program_start_date", "4": "bad_timestamp", "5": "bad_json"}
    ok = {r.user_id: r for r in staging.stage_changes(df).collect()}
    assert set(ok) == {"6", "7"}
    assert (ok["6"].partner_id, ok["6"].program_id, ok["6"].client_name) == (2003, 7, "  Ünï ")
    assert ok["7"].partner_id is None


def test_bucketed_next_equals_plain_lead_for_a_hot_key(spark):
    base = dt.datetime(2025, 10, 1)
    # A hot key spread over many hours plus a few quiet keys, made up for the test.
    rows = [("hot", base + dt.timedelta(minutes=7 * i)) for i in range(600)]
    rows += [(f"u{i}", base + dt.timedelta(hours=5 * i + j)) for i in range(20) for j in range(3)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = scd.next_in_group(df, "k", "ts", "nxt").collect()
    want = df.withColumn("nxt", F.lead("ts").over(Window.partitionBy("k").orderBy("ts"))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_audit_counts_overlaps_and_gaps_exactly(spark):
    from changeflow.operators import history

    # Versions of one user made up for the test: two overlapping pairs and three breaks in the chain.
    rows = [
        ("u", "a", "10-01 00:00:00", "10-01 05:00:00", False),
        ("u", "b", "10-01 01:00:00", "10-01 02:00:00", False),
        ("u", "c", "10-01 03:00:00", "10-01 04:00:00", False),
        ("u", "d", "10-01 06:00:00", "10-01 07:00:00", False),
        ("u", "e", "10-01 07:00:00", "9999-12-31 00:00:00", True),
    ]
    versions = spark.createDataFrame(
        [(i, u, "U", None, None, None, None, t(f) if not f.startswith("9999") else None, t(to) if not to.startswith("9999") else dt.datetime(9999, 12, 31), cur, "k", t(f), dt.datetime(2025, 11, 1))
         for u, i, f, to, cur in rows],
        "user_scd2_id string, user_id string, event_type string, partner_id int, program_id int, program_start_date date, client_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, file_path string, updated_at timestamp_ntz, loaded_at timestamp_ntz",
    )
    one = spark.createDataFrame([("u", "U", None, None, None, None, "k", t("10-01 07:00:00"))], "user_id string, event_type string, partner_id int, program_id int, program_start_date date, client_name string, file_path string, updated_at timestamp_ntz")
    row = history.consistency_audit(one, versions).first()
    assert (row.users, row.bad_current, row.overlaps, row.gaps, row.scd1_mismatch) == (1, 0, 2, 3, 0)
    # A version that is there twice overlaps its copy, and both overlap what either did.
    twice = versions.unionAll(versions.where("user_scd2_id = 'b'"))
    assert history.consistency_audit(one, twice).first().overlaps == 4


change = st.tuples(
    st.sampled_from(["1", "2", "3", "0"]),
    st.integers(0, 600),
    st.sampled_from(["I", "U", "D"]),
    st.one_of(st.none(), st.integers(2000, 2003)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(change, min_size=1, max_size=25), st.integers(0, 600))
def test_increment_equals_full_refresh_for_any_split(spark, changes, cut):
    base = dt.datetime(2025, 10, 1)
    rows = []
    for user, minute, cdc, partner in changes:
        stamp = (base + dt.timedelta(minutes=minute)).strftime("%m-%d %H:%M:%S")
        rows.append((user, cdc, stamp, None if cdc == "D" else partner, None if cdc == "D" else "c"))
    all_rows = landed(spark, rows)
    everything = staging.stage_changes(all_rows)
    first = everything.filter(F.col("updated_at") < F.lit(base + dt.timedelta(minutes=cut)))
    cols2 = [c for c in scd.SCD2_COLUMNS if c != "loaded_at"]
    inc2 = scd.scd2_increment(scd.scd2(first), everything).select(cols2)
    full2 = scd.scd2(everything).select(cols2)
    assert sorted(map(repr, inc2.collect())) == sorted(map(repr, full2.collect()))
    cols1 = [c for c in scd.SCD1_COLUMNS if c != "loaded_at"]
    inc1 = scd.scd1_increment(scd.scd1(first), everything).select(cols1)
    full1 = scd.scd1(everything).select(cols1)
    assert sorted(map(repr, inc1.collect())) == sorted(map(repr, full1.collect()))
