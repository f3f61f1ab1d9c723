"""Report jobs over the landing table, the dimensions, notices and documents.

Each takes a session and the folder holding the input tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import documents, history, landing_profile, put_requests, staging
from changeflow.operators.scd import upsert
from changeflow.plans import models as models_sql
from changeflow.plans.models import (
    FIRST_LOAD, ModelRun, build_models, landing_table, scd1_full_rows, scd2_full_versions, staged_full,
)
from changeflow.session import run_folder, shared_root, use_utc
from changeflow.sources.store import TableStore
from changeflow.sources.tables import read_table

SNAPSHOT_AT = "2025-10-01 00:00:00"
WINDOW_START = "2025-10-01 00:00:00"
WINDOW_END = "2025-10-08 00:00:00"
REFRESH_SINCE = "2025-10-15 00:00:00"
DUMP_BEFORE = "2025-10-01 00:00:00"
DUMP_AFTER = "2025-10-15 00:00:00"


def deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose current version is a delete: when, the partner they last had, and their number of versions."""
    return history.deleted_users(scd2_full_versions(spark, folder))


def reinserted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts that directly follow a delete of the same user, with the seconds in between."""
    return history.reinserted_users(scd2_full_versions(spark, folder))


def partner_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """From-to counts of partner moves between consecutive live versions, deletes skipped over."""
    return history.partner_transitions(scd2_full_versions(spark, folder))


def partner_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's users at the end of every day on which some joined or left, as a stored snapshot table."""
    store = TableStore(spark, run_folder(spark, "partner-users"))
    store.replace("partner_users_by_day", history.partner_users_by_day(scd2_full_versions(spark, folder)))
    return store.read("partner_users_by_day")


def attribute_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked attribute: changes between consecutive versions and the users that saw one."""
    return history.attribute_churn(scd2_full_versions(spark, folder))


def point_in_time_snapshot(spark: SparkSession, folder: str, as_of: str | dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Each user's live attributes at ``as_of``; users deleted or not yet present then are absent."""
    return history.point_in_time(scd2_full_versions(spark, folder), as_of)


def changed_users_between(
    spark: SparkSession, folder: str, t1: str | dt.datetime = WINDOW_START, t2: str | dt.datetime = WINDOW_END
) -> DataFrame:
    """Users with versions starting in [t1, t2): how many, their type just before t1 and their state at t2."""
    return history.changed_between(scd2_full_versions(spark, folder), t1, t2)


def user_lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first and last change, versions, deletes, partners held and whether deleted now."""
    return history.lifecycle_summary(scd2_full_versions(spark, folder))


def current_users_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Current, not deleted users per partner and exact client name, from the Type 1 rows."""
    return history.current_by_partner(scd1_full_rows(spark, folder))


def program_start_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Current, not deleted users per program and month of program start."""
    return history.start_cohorts(scd1_full_rows(spark, folder))


def top_changed_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` users with most staged changes, with their share of all changes."""
    return history.top_changed(staged_full(spark, folder), k)


def ties_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """(user, second) pairs held by several staged rows: rows, change types and distinct contents."""
    return history.ties_per_second(staged_full(spark, folder))


def daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows and distinct users per arrival day and change type."""
    use_utc(spark)
    return landing_profile.daily_change_counts(landing_table(spark, folder))


def approx_distinct_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per arrival day with a HyperLogLog estimate of distinct users."""
    use_utc(spark)
    return landing_profile.approx_distinct_users_by_day(landing_table(spark, folder))


def landing_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level attribute name in landed envelopes, the rows carrying it and its JSON types."""
    return landing_profile.attribute_schema(landing_table(spark, folder))


def attribute_key_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute names that differ only by letter case, with their spellings and rows."""
    return landing_profile.key_case_collisions(landing_table(spark, folder))


def attribute_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that staging quarantines, with the first failing check and the offending value."""
    use_utc(spark)
    return staging.cast_failures(landing_table(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per arrival day and reason, with their share of that day's landed rows."""
    use_utc(spark)
    return landing_profile.reject_summary(landing_table(spark, folder))


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined landed rows per landing file, partition and reason, with distinct users."""
    use_utc(spark)
    return landing_profile.quarantine_by_file(landing_table(spark, folder))


def notice_lag_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: the seconds from its newest and oldest stamp to its first notice."""
    use_utc(spark)
    return landing_profile.notice_lag_by_file(landing_table(spark, folder), read_table(spark, folder, "object_events"))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: staged rows, rows stamped on an earlier day, and the longest delay in days."""
    use_utc(spark)
    staged = staging.stage_changes(landing_table(spark, folder), keep_partitions=True)
    return landing_profile.late_arrivals_by_day(staged)


def landing_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: partition, rows, users, stamp range, notices and the noticed size."""
    notices = read_table(spark, folder, "object_events", ["object_key", "notice_id", "event_time", "size_bytes"])
    return landing_profile.landing_file_stats(landing_table(spark, folder), notices)


def partitions_to_refresh(spark: SparkSession, folder: str, since: str | dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Date partitions that received new Parquet landing files since ``since``, from the notices."""
    use_utc(spark)
    notices = read_table(spark, folder, "object_events", ["object_key", "event_time"])
    return landing_profile.partitions_to_refresh(notices, since)


def duplicate_notices(spark: SparkSession, folder: str) -> DataFrame:
    """New-object notices delivered more than once, with their number of copies."""
    notices = read_table(spark, folder, "object_events", ["notice_id", "object_key", "event_time"])
    return landing_profile.duplicate_notices(notices)


def setting_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The document dump table: ids, documents, operations and capture times."""
    use_utc(spark)
    return read_table(spark, folder, "setting_docs", documents.DOC_COLUMNS)


def document_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Captured document rows and distinct documents per capture day and operation."""
    return documents.change_counts(setting_docs(spark, folder))


def document_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's latest state from the full load and captured changes, deletes left out."""
    return documents.current_state(setting_docs(spark, folder))


def document_schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of current documents, how many carry each, and their JSON types."""
    return documents.field_inventory(documents.current_state(setting_docs(spark, folder)))


def document_change_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table of captured document changes, each linked to its user
    and to the user's version valid at that moment."""
    use_utc(spark)
    shared_root(spark)
    docs = read_table(spark, folder, "setting_docs")
    run = ModelRun.fresh(spark, "document-facts")
    build_models(run, landing_table(spark, folder), FIRST_LOAD)
    changes = documents.captured_changes(docs).checkpoint()
    facts = documents.link_to_users(changes, run.store.read("user_scd1"), run.store.read("user_scd2"))
    run.store.replace("document_changes", facts)
    return run.store.read("document_changes")


def changes_between_dumps(
    spark: SparkSession, folder: str, t1: str | dt.datetime = DUMP_BEFORE, t2: str | dt.datetime = DUMP_AFTER
) -> DataFrame:
    """The inserts, updates and deletes between two full dumps of the collection."""
    return documents.changes_between(setting_docs(spark, folder), t1, t2)


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Store the full load, then upsert each document's latest change into it.

    The upsert is written as a new table version; the previous version stays
    the readable one until the new one is committed.
    """
    docs = setting_docs(spark, folder)
    store = TableStore(spark, run_folder(spark, "documents"))
    store.replace("documents", documents.full_load(docs))
    delta = documents.latest_changes(docs)
    store.replace("documents", upsert(store.read("documents"), delta, "_id"))
    return store.read("documents")


def put_requests_for_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Current, not deleted users as type-tagged batch write requests.

    The Type 1 rows are encoded as items of the ``user`` table, ids as text,
    at most 25 put requests per request.
    """
    current = scd1_full_rows(spark, folder).filter("event_type != 'D'")
    users = current.select("user_id", "program_start_date", "partner_id", "program_id", "client_name")
    return put_requests.to_put_requests(users, "user", "user_id", as_text=["partner_id", "program_id"])


def export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``_id`` and ``_doc`` as gzip CSV and return the rows read back."""
    target = f"{run_folder(spark, 'export')}/documents"
    documents.write_csv_export(setting_docs(spark, folder), target)
    return documents.read_csv_export(spark, target)



# Reference statements in DuckDB SQL over the input tables, used by the tests
# to check the jobs above row for row.
_VERSIONS = f"WITH versions AS ({models_sql.TYPE2_VERSIONS_SQL})"
_CURRENT = f"WITH current AS ({models_sql.TYPE1_DIMENSION_SQL})"
_STAGED = f"WITH staged AS ({models_sql.STAGED_CHANGE_LOG_SQL})"
_ARRIVAL = "make_date(year::INT, month::INT, day::INT)"

DAILY_CHANGE_COUNTS_SQL = f"""
SELECT {_ARRIVAL} AS arrival_date, cdc_type, count(*) AS rows, count(DISTINCT user_id) AS users
FROM landed_changes GROUP BY ALL
"""

DELETED_USERS_SQL = f"""{_VERSIONS}
SELECT c.user_id, c.valid_from AS deleted_at,
       (SELECT arg_max_null(v.partner_id, v.valid_from) FROM versions v WHERE v.user_id = c.user_id AND v.event_type <> 'D') AS last_partner_id,
       (SELECT count(*) FROM versions v WHERE v.user_id = c.user_id) AS versions
FROM versions c WHERE c.is_current AND c.event_type = 'D'
"""

REINSERTED_USERS_SQL = f"""{_VERSIONS}
SELECT user_id, prev_from AS deleted_at, valid_from AS reinserted_at,
       (epoch(valid_from) - epoch(prev_from))::BIGINT AS gap_seconds
FROM (
    SELECT *, lag(event_type) OVER w AS prev_type, lag(valid_from) OVER w AS prev_from
    FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
) WHERE event_type = 'I' AND prev_type = 'D'
"""

PARTNER_TRANSITIONS_SQL = f"""{_VERSIONS}
SELECT from_partner_id, to_partner_id, count(*) AS moves, count(DISTINCT user_id) AS users
FROM (
    SELECT user_id, partner_id AS to_partner_id,
           lag(partner_id) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_partner_id,
           row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS rn
    FROM versions WHERE event_type <> 'D'
) WHERE rn > 1 AND from_partner_id IS DISTINCT FROM to_partner_id
GROUP BY ALL
"""

ATTRIBUTE_CHURN_SQL = f"""{_VERSIONS},
pairs AS (
    SELECT user_id,
           partner_id IS DISTINCT FROM lag(partner_id) OVER w AS c_partner_id,
           program_id IS DISTINCT FROM lag(program_id) OVER w AS c_program_id,
           program_start_date IS DISTINCT FROM lag(program_start_date) OVER w AS c_program_start_date,
           client_name IS DISTINCT FROM lag(client_name) OVER w AS c_client_name,
           row_number() OVER w AS rn
    FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
)
SELECT a.attribute, count(*) FILTER (WHERE a.changed) AS changes, count(DISTINCT user_id) FILTER (WHERE a.changed) AS users
FROM pairs, LATERAL (VALUES ('partner_id', c_partner_id), ('program_id', c_program_id),
                            ('program_start_date', c_program_start_date), ('client_name', c_client_name)) a(attribute, changed)
WHERE rn > 1 GROUP BY ALL
"""

POINT_IN_TIME_SQL = f"""{_VERSIONS}
SELECT user_id, partner_id, program_id, program_start_date, client_name, valid_from FROM versions
WHERE valid_from <= TIMESTAMP '{SNAPSHOT_AT}' AND TIMESTAMP '{SNAPSHOT_AT}' < valid_to AND event_type <> 'D'
"""

CHANGED_USERS_BETWEEN_SQL = f"""{_VERSIONS}
SELECT user_id,
       count(*) FILTER (WHERE valid_from >= TIMESTAMP '{WINDOW_START}' AND valid_from < TIMESTAMP '{WINDOW_END}') AS changes,
       arg_max(event_type, valid_from) FILTER (WHERE valid_from < TIMESTAMP '{WINDOW_START}' AND TIMESTAMP '{WINDOW_START}' <= valid_to) AS type_before,
       arg_max(event_type, valid_from) FILTER (WHERE valid_from < TIMESTAMP '{WINDOW_END}') AS type_after,
       arg_max_null(partner_id, valid_from) FILTER (WHERE valid_from < TIMESTAMP '{WINDOW_END}') AS partner_after
FROM versions GROUP BY user_id HAVING changes > 0
"""

LIFECYCLE_SUMMARY_SQL = f"""{_VERSIONS}
SELECT user_id, min(valid_from) AS first_seen, max(valid_from) AS last_change, count(*) AS versions,
       count(*) FILTER (WHERE event_type = 'D') AS deletes, count(DISTINCT partner_id) AS partners,
       coalesce(bool_or(is_current AND event_type = 'D'), false) AS is_deleted
FROM versions GROUP BY user_id
"""

CURRENT_USERS_BY_PARTNER_SQL = f"""{_CURRENT}
SELECT partner_id, client_name, count(*) AS users FROM current WHERE event_type <> 'D' GROUP BY ALL
"""

PROGRAM_START_COHORTS_SQL = f"""{_CURRENT}
SELECT program_id, date_trunc('month', program_start_date)::DATE AS start_month, count(*) AS users
FROM current WHERE event_type <> 'D' GROUP BY ALL
"""

TOP_CHANGED_USERS_SQL = f"""{_STAGED}
SELECT rank::INT, user_id, changes, changes / (SELECT count(*) FROM staged) AS share FROM (
    SELECT user_id, count(*) AS changes, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
    FROM staged GROUP BY user_id
) WHERE rank <= 20
"""

TIES_PER_SECOND_SQL = f"""{_STAGED}
SELECT user_id, updated_at, count(*) AS rows, list_sort(list_distinct(list(event_type))) AS event_types,
       count(DISTINCT (event_type, partner_id, program_id, program_start_date, client_name)) AS distinct_rows
FROM staged GROUP BY ALL HAVING count(*) >= 2
"""

LANDING_FILE_STATS_SQL = """
WITH f AS (
    SELECT object_key, max(year) AS year, max(month) AS month, max(day) AS day, count(*) AS rows,
           count(DISTINCT user_id) AS users, min(processing_timestamp) AS min_stamp, max(processing_timestamp) AS max_stamp
    FROM landed_changes GROUP BY object_key
), n AS (
    SELECT object_key, count(DISTINCT notice_id) AS notices, arg_min(size_bytes, (event_time, notice_id)) AS size_bytes
    FROM object_events GROUP BY object_key
)
SELECT f.*, coalesce(n.notices, 0) AS notices, n.size_bytes FROM f LEFT JOIN n USING (object_key)
"""

PARTITIONS_TO_REFRESH_SQL = f"""
SELECT regexp_extract(object_key, '(?:^|/)year=([^/]+)/', 1) AS year,
       regexp_extract(object_key, '(?:^|/)month=([^/]+)/', 1) AS month,
       regexp_extract(object_key, '(?:^|/)day=([^/]+)/', 1) AS day,
       count(DISTINCT object_key) AS new_files, min(event_time) AS first_notice
FROM object_events
WHERE event_time >= TIMESTAMP '{REFRESH_SINCE}' AND starts_with(object_key, 'landing/parquet/') AND ends_with(object_key, '.parquet')
GROUP BY ALL
"""

DUPLICATE_NOTICES_SQL = """
SELECT notice_id, max(object_key) AS object_key, max(event_time) AS event_time, count(*) AS copies
FROM object_events GROUP BY notice_id HAVING count(*) >= 2
"""

DOCUMENT_CHANGE_COUNTS_SQL = """
SELECT captured_at::DATE AS capture_date, op, count(*) AS rows, count(DISTINCT _id) AS documents
FROM setting_docs GROUP BY ALL
"""

DOCUMENT_CURRENT_STATE_SQL = """
SELECT _id, _doc, op, captured_at FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY captured_at DESC, coalesce(op = 'D', false) DESC, _doc DESC) AS rn
    FROM setting_docs
) WHERE rn = 1 AND op IS DISTINCT FROM 'D'
"""

UPSERT_BY_KEY_SQL = """
WITH delta AS (
    SELECT _id, _doc, op, captured_at FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY captured_at DESC, (op = 'D') DESC, _doc DESC) AS rn
        FROM setting_docs WHERE op IS NOT NULL
    ) WHERE rn = 1
), target AS (SELECT DISTINCT _id, _doc, op, captured_at FROM setting_docs WHERE op IS NULL)
SELECT * FROM delta UNION ALL SELECT * FROM target WHERE _id NOT IN (SELECT _id FROM delta)
"""

ATTRIBUTE_CAST_FAILURES_SQL = """
WITH a AS (
    SELECT *, json_valid(user_attributes) AS ok_json,
           try_strptime(processing_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
    FROM landed_changes
), v AS (
    SELECT *,
        CASE WHEN ok_json THEN user_attributes::JSON -> '$."partner_id"' END AS pj,
        CASE WHEN ok_json THEN user_attributes::JSON -> '$."program_id"' END AS gj,
        CASE WHEN ok_json THEN user_attributes::JSON -> '$."program_start_date"' END AS dj
    FROM a
), c AS (
    SELECT *,
        pj IS NOT NULL AND json_type(pj) <> 'NULL' AND NOT coalesce(
            (json_type(pj) IN ('UBIGINT', 'BIGINT') AND TRY_CAST(pj::VARCHAR AS INTEGER) IS NOT NULL)
            OR (json_type(pj) = 'VARCHAR' AND regexp_full_match(pj ->> '$', '[0-9]+') AND TRY_CAST(pj ->> '$' AS INTEGER) IS NOT NULL), false) AS bad_p,
        gj IS NOT NULL AND json_type(gj) <> 'NULL' AND NOT coalesce(
            (json_type(gj) IN ('UBIGINT', 'BIGINT') AND TRY_CAST(gj::VARCHAR AS INTEGER) IS NOT NULL)
            OR (json_type(gj) = 'VARCHAR' AND regexp_full_match(gj ->> '$', '[0-9]+') AND TRY_CAST(gj ->> '$' AS INTEGER) IS NOT NULL), false) AS bad_g,
        dj IS NOT NULL AND json_type(dj) <> 'NULL' AND NOT coalesce(
            json_type(dj) = 'VARCHAR' AND regexp_full_match(dj ->> '$', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(dj ->> '$', '%Y-%m-%d') IS NOT NULL, false) AS bad_d
    FROM v
), r AS (
    SELECT *, CASE
        WHEN user_attributes IS NOT NULL AND NOT ok_json THEN 'bad_json'
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN bad_p THEN 'bad_partner_id'
        WHEN bad_g THEN 'bad_program_id'
        WHEN bad_d THEN 'bad_program_start_date' END AS reason
    FROM c
)
SELECT user_id, processing_timestamp, object_key, reason,
       CASE reason WHEN 'bad_json' THEN user_attributes WHEN 'bad_timestamp' THEN processing_timestamp
                   WHEN 'bad_partner_id' THEN pj::VARCHAR WHEN 'bad_program_id' THEN gj::VARCHAR
                   ELSE dj::VARCHAR END AS raw_value
FROM r WHERE reason IS NOT NULL
"""

_FAILURES_WITH_PARTITIONS = ATTRIBUTE_CAST_FAILURES_SQL.replace(
    "SELECT user_id, processing_timestamp, object_key, reason,", "SELECT user_id, processing_timestamp, object_key, year, month, day, reason,"
)

QUARANTINE_BY_FILE_SQL = f"""
SELECT object_key, year, month, day, reason, count(*) AS rows, count(DISTINCT user_id) AS users
FROM ({_FAILURES_WITH_PARTITIONS}) GROUP BY ALL
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
SELECT {_ARRIVAL} AS arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE {_ARRIVAL} - updated_at::DATE >= 1) AS late_rows,
       max({_ARRIVAL} - updated_at::DATE) AS max_days_late
FROM ({models_sql.STAGED_WITH_ARRIVAL_SQL}) GROUP BY 1
"""

REJECT_SUMMARY_SQL = f"""
WITH f AS ({_FAILURES_WITH_PARTITIONS}),
totals AS (SELECT {_ARRIVAL} AS arrival_date, count(*) AS n FROM landed_changes GROUP BY 1)
SELECT {_ARRIVAL} AS arrival_date, reason, count(*) AS rejected, count(*) / any_value(t.n) AS share
FROM f JOIN totals t ON t.arrival_date = {_ARRIVAL}
GROUP BY 1, 2
"""

DOCUMENT_CHANGE_FACTS_SQL = f"""{_VERSIONS},
changes AS (
    SELECT _id, op, captured_at,
           CASE WHEN json_valid(_doc) AND json_type(_doc, '$.user_id') = 'VARCHAR' THEN _doc ->> '$.user_id' END AS user_id
    FROM (SELECT DISTINCT * FROM setting_docs WHERE op IS NOT NULL)
)
SELECT c._id, c.op, c.captured_at, c.user_id,
       CASE WHEN c.user_id IN (SELECT user_id FROM versions) THEN upper(md5(c.user_id)) END AS user_scd1_id,
       (SELECT v.user_scd2_id FROM versions v
        WHERE v.user_id = c.user_id AND v.valid_from <= c.captured_at AND c.captured_at < v.valid_to) AS user_scd2_id
FROM changes c
"""

NOTICE_LAG_BY_FILE_SQL = """
SELECT f.*, first_notice, (epoch_us(first_notice) - epoch_us(newest)) / 1e6, (epoch_us(first_notice) - epoch_us(oldest)) / 1e6
FROM (
    SELECT object_key, max(t) AS newest, min(t) AS oldest
    FROM (
        SELECT object_key, CASE WHEN regexp_full_match(processing_timestamp, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
            THEN TRY_CAST(processing_timestamp AS TIMESTAMP) END AS t
        FROM landed_changes
    ) GROUP BY ALL
) f LEFT JOIN (SELECT object_key, min(event_time) AS first_notice FROM object_events GROUP BY ALL) n USING (object_key)
"""

# Membership at the end of every single day, compared with the day before.
PARTNER_USERS_BY_DAY_SQL = _VERSIONS + """, days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE + 1, INTERVAL 1 DAY))::DATE AS day FROM versions
), members AS (
    SELECT day, user_id, partner_id FROM versions JOIN days ON valid_from < day + 1 AND day + 1 <= valid_to WHERE event_type <> 'D'
), compared AS (
    SELECT coalesce(t.day, y.day + 1) AS day, CASE WHEN t.day IS NULL THEN y.partner_id ELSE t.partner_id END AS partner_id,
           t.day IS NOT NULL AS today, y.day IS NOT NULL AS yesterday
    FROM members t FULL JOIN members y
    ON t.day = y.day + 1 AND t.user_id = y.user_id AND coalesce(t.partner_id, -1) = coalesce(y.partner_id, -1)
)
SELECT day, partner_id, count(*) FILTER (today), count(*) FILTER (today AND NOT yesterday), count(*) FILTER (yesterday AND NOT today)
FROM compared WHERE day <= (SELECT max(day) FROM days)
GROUP BY ALL HAVING bool_or(today <> yesterday)
"""
