"""Rows that ordinary tables seldom hold: made-up inputs for single operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.operators import documents, landing_profile, normalize, scd, staging
from changeflow.session import run_folder, use_utc


def landed(spark, *rows):
    names = "user_id string, cdc_type string, processing_timestamp string, user_attributes string, object_key string"
    stamp = "2025-10-01 12:00:00"
    return spark.createDataFrame([("1", "U", s or stamp, a, "f") for s, a in rows], names).selectExpr(
        "*", "'2025' year", "'10' month", "'01' day"
    )


def test_staging_casts_strictly(spark):
    use_utc(spark)
    rows = landed(
        spark, (None, '{"partner_id":1} x'), (None, '{"partner_id":2003.0}'), (None, '{"partner_id":7,"a":1,"a":2}'),
        ("2025-10-01 12:00:00.500", '{"partner_id":"8"}'), (None, '{"partner_id":9}'),
    )
    got = staging.parse_attributes(rows).select("user_attributes", "reason", "partner_id").collect()
    assert [(r.reason, r.partner_id) for r in got] == [
        ("bad_json", None), ("bad_partner_id", None), (None, 7), (None, 8), (None, 9),
    ]


def records(spark, *images):
    return spark.createDataFrame(
        [(i, 0, "INSERT", None, x) for i, x in enumerate(images)],
        "batch_id long, record_pos int, event_name string, keys string, new_image string",
    )


def test_half_a_surrogate_pair_stops_no_other_record(spark):
    rows = records(spark, '{"user_id":{"S":"1"},"a":{"S":"\\ud800"}}', '{"user_id":{"S":"2"}}')
    got = {r.batch_id: r.status for r in normalize.classify_changes(rows).collect()}
    assert got == {0: "rejected", 1: "delivered"}


def test_records_of_an_unknown_batch_are_stamped_from_the_clock(spark):
    times = spark.sql("SELECT 0L batch_id, timestamp_ntz'2025-10-01 12:00:00' invoked_at")
    rows = normalize.normalize_changes(records(spark, '{"user_id":{"S":"1"}}', '{"user_id":{"S":"2"}}'), times)
    got = {r.batch_id: r.processing_timestamp for r in rows.collect()}
    assert got[0] == "2025-10-01 12:00:00" and got[1] > got[0]


def test_delete_wins_a_tie_against_the_full_load_only(spark):
    docs = spark.sql("""SELECT * FROM VALUES ('a', 'z', NULL, timestamp_ntz'2025-10-01'), ('a', 'b', 'U', timestamp_ntz'2025-10-01'),
        ('b', 'z', NULL, timestamp_ntz'2025-10-01'), ('b', 'b', 'D', timestamp_ntz'2025-10-01') AS t(_id, _doc, op, captured_at)""")
    assert [(r._id, r._doc) for r in documents.current_state(docs).collect()] == [("a", "z")]


def test_carriage_returns_survive_the_export(spark):
    docs = spark.createDataFrame([("1", "a\rb\r\nc\nd")], "_id string, _doc string")
    folder = f"{run_folder(spark, 'returns')}/csv"
    documents.write_csv_export(docs, folder)
    assert documents.read_csv_export(spark, folder).collect() == docs.collect()


def test_versions_of_rows_without_a_user_follow_each_other(spark):
    rows = landed(spark, ("2025-10-01 12:00:00", None), ("2025-10-01 15:00:00", None)).withColumn("user_id", F.lit(None).cast("string"))
    got = scd.scd2(staging.stage_changes(rows)).select("is_current").collect()
    assert sorted(r.is_current for r in got) == [False, True]


def test_a_deeply_nested_item_stops_no_other_record(spark):
    deep = '{"user_id":{"S":"1"},"a":' + '{"L":[' * 30_000 + "]}" * 30_000 + "}"
    rows = records(spark, deep, '{"user_id":{"S":"2"}}')
    assert {r.batch_id: r.status for r in normalize.classify_changes(rows).collect()} == {0: "rejected", 1: "delivered"}
    decoded = normalize.decode_items(rows.withColumn("old_image", F.lit(None).cast("string"))).collect()
    assert {r.batch_id: r.new_ok for r in decoded} == {0: False, 1: True}


def test_increment_keeps_versions_within_a_millisecond(spark):
    use_utc(spark)
    stamps = ["2025-10-01 12:00:00", "2025-10-01 12:00:01.000100", "2025-10-01 12:00:01.000200", "2025-10-01 12:00:01.000300"]
    first, everything = (staging.stage_changes(landed(spark, *((s, "{}") for s in some))) for some in (stamps[:2], stamps))
    columns = [c for c in scd.SCD2_COLUMNS if c != "loaded_at"]
    full = scd.scd2(everything).select(*columns).orderBy("valid_from").collect()
    grown = scd.scd2_increment(scd.scd2(first), everything).select(*columns).orderBy("valid_from").collect()
    assert len(full) == 4 and grown == full


def test_text_behind_an_object_makes_it_no_object(spark):
    rows = landed(spark, (None, '{"a":1} junk'), (None, '{"b":1}'))
    assert [r.attribute for r in landing_profile.attribute_schema(rows).collect()] == ["b"]
