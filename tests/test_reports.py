"""Report jobs against reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from changeflow.plans import reports
from tests.oracle import assert_same_rows, duck

CASES = [
    ("daily_change_counts", reports.DAILY_CHANGE_COUNTS_SQL),
    ("deleted_users", reports.DELETED_USERS_SQL),
    ("reinserted_users", reports.REINSERTED_USERS_SQL),
    ("partner_transitions", reports.PARTNER_TRANSITIONS_SQL),
    ("attribute_churn", reports.ATTRIBUTE_CHURN_SQL),
    ("point_in_time_snapshot", reports.POINT_IN_TIME_SQL),
    ("changed_users_between", reports.CHANGED_USERS_BETWEEN_SQL),
    ("user_lifecycle_summary", reports.LIFECYCLE_SUMMARY_SQL),
    ("current_users_by_partner", reports.CURRENT_USERS_BY_PARTNER_SQL),
    ("program_start_cohorts", reports.PROGRAM_START_COHORTS_SQL),
    ("top_changed_users", reports.TOP_CHANGED_USERS_SQL),
    ("ties_per_second", reports.TIES_PER_SECOND_SQL),
    ("landing_file_stats", reports.LANDING_FILE_STATS_SQL),
    ("partitions_to_refresh", reports.PARTITIONS_TO_REFRESH_SQL),
    ("duplicate_notices", reports.DUPLICATE_NOTICES_SQL),
    ("document_change_counts", reports.DOCUMENT_CHANGE_COUNTS_SQL),
    ("document_current_state", reports.DOCUMENT_CURRENT_STATE_SQL),
    ("upsert_by_key", reports.UPSERT_BY_KEY_SQL),
    ("quarantine_by_file", reports.QUARANTINE_BY_FILE_SQL),
    ("late_arrivals_by_day", reports.LATE_ARRIVALS_BY_DAY_SQL),
    ("reject_summary", reports.REJECT_SUMMARY_SQL),
    ("notice_lag_by_file", reports.NOTICE_LAG_BY_FILE_SQL),
    ("partner_users_by_day", reports.PARTNER_USERS_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, sf001, name, sql):
    assert_same_rows(getattr(reports, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_on_odd_rows(spark, data_root, name, sql):
    odd = str(data_root / "odd")
    assert_same_rows(getattr(reports, name)(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_rows_skipped_matches_reference(spark, data_root, folder):
    from changeflow.plans import models

    d = str(data_root / folder)
    assert_same_rows(models.late_rows_skipped(spark, d), duck(d), models.LATE_ROWS_SKIPPED_SQL)
