"""Staging and dimension jobs against reference SQL, plus the dimension laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.operators import scd
from changeflow.plans import models
from tests.oracle import assert_same_rows, duck


def test_stage_landing_full_matches_reference(spark, sf001):
    assert_same_rows(models.stage_landing_full(spark, sf001), duck(sf001), models.STAGED_WITH_LOAD_TIME_SQL)


def test_scd1_full_matches_reference(spark, sf001):
    assert_same_rows(models.scd1_full(spark, sf001), duck(sf001), models.TYPE1_DIMENSION_SQL)


def test_scd2_full_matches_reference(spark, sf001):
    assert_same_rows(models.scd2_full(spark, sf001), duck(sf001), models.TYPE2_VERSIONS_SQL)


def test_quality_report_matches_reference(spark, sf001):
    assert_same_rows(models.quality_report(spark, sf001), duck(sf001), models.QUALITY_TESTS_SQL)


def test_surrogate_keys_match_reference(spark, sf001):
    assert_same_rows(models.surrogate_keys(spark, sf001), duck(sf001), models.SURROGATE_KEYS_SQL)


def test_scd1_equals_current_scd2(spark, sf001):
    v = models.scd2_full_versions(spark, sf001).filter("is_current")
    one = models.scd1_full_rows(spark, sf001)
    cols = ["user_id", "event_type", *scd.ATTRIBUTES, "file_path", "updated_at"]
    assert v.select(cols).exceptAll(one.select(cols)).count() == 0
    assert one.select(cols).exceptAll(v.select(cols)).count() == 0


def test_increment_differs_from_full_only_by_late_rows(spark, sf001):
    diff = models.increment_vs_full_diff(spark, sf001)
    late_users = {r.user_id for r in models.late_rows_skipped(spark, sf001).select("user_id").distinct().collect()}
    diff_users = {r.user_id for r in diff.select("user_id").distinct().collect()}
    assert diff_users <= late_users


def test_consistency_audit_is_clean(spark, sf001):
    row = models.scd_consistency_audit(spark, sf001).first()
    assert (row.bad_current, row.gaps, row.overlaps, row.scd1_mismatch) == (0, 0, 0, 0)
    assert row.users > 0


def test_restage_replaces_only_its_partition(spark, sf001):
    out = models.restage_partition(spark, sf001, day="2025-10-05")
    day = out.filter((F.col("year") == "2025") & (F.col("month") == "10") & (F.col("day") == "05"))
    other = out.exceptAll(day)
    assert day.filter(F.col("loaded_at") != F.lit(models.SECOND_LOAD).cast("timestamp_ntz")).count() == 0
    assert other.filter(F.col("loaded_at") != F.lit(models.FIRST_LOAD).cast("timestamp_ntz")).count() == 0
    assert out.count() == models.staged_full(spark, sf001).count()


def test_refresh_models_incremental_measures(spark, sf001):
    from changeflow.operators import staging as st

    landing = models.landing_table(spark, sf001)
    staged = st.stage_changes(landing, keep_partitions=True)
    failures = st.parse_attributes(landing).filter("reason IS NOT NULL")
    early = st.arrived_before(models.FIRST_UNTIL)
    first = staged.filter(early)
    mark = first.agg(F.max("updated_at")).first()[0]
    after = first.unionByName(staged.filter(F.col("updated_at") > F.lit(mark)))

    def measures(rows, quarantined):
        dupes = rows.groupBy("user_cdc_id").count().filter("count > 1").count()
        users = rows.select("user_id").distinct().count()
        versions = rows.select("user_id", "updated_at").distinct().count()
        return {
            "user_cdc": (rows.count(), None, quarantined, 0, dupes),
            "user_scd1": (users, None, 0, None, None),
            "user_scd2": (versions, users, 0, None, None),
        }

    want = {1: measures(first, failures.filter(early).count()), 2: measures(after, failures.filter(~early).count())}
    got = models.refresh_models_incremental(spark, sf001).collect()
    assert len(got) == 6
    for r in got:
        assert (r.row_count, r.current_count, r.quarantined, r.null_failures, r.duplicate_keys) == want[r.run][r.model], r


def test_restaging_twice_gives_the_same_table(spark, sf001):
    from changeflow.session import run_folder

    target = f"{run_folder(spark, 'restage-twice')}/user_cdc"
    landing = models.landing_table(spark, sf001)
    from changeflow.operators import staging as st

    staging_rows = st.stage_changes(landing, models.FIRST_LOAD, keep_partitions=True)
    staging_rows.write.partitionBy("year", "month", "day").parquet(target)
    models.restage_day(landing, target, "2025-10-05", models.SECOND_LOAD)
    once = models.read_partitioned_staging(spark, target).collect()
    models.restage_day(landing, target, "2025-10-05", models.SECOND_LOAD)
    twice = models.read_partitioned_staging(spark, target).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))


def test_increments_leave_old_rows_out_before_parsing(spark, sf001, monkeypatch):
    """Only rows after the mark reach the parser in the second run."""
    seen = []
    stage = models.staging.stage_changes

    def counted(landing, *args, **kwargs):
        seen.append(landing.count())
        return stage(landing, *args, **kwargs)

    monkeypatch.setattr(models.staging, "stage_changes", counted)
    models.scd2_increment(spark, sf001)
    first, second = seen
    total = models.landing_table(spark, sf001).count()
    assert 0 < second and first + second <= total
