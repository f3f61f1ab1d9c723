"""Changing stored tables in place: compaction, erasure, a further attribute."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.operators.staging import LANDING_COLUMNS
from changeflow.plans import models
from tests.oracle import as_multiset, assert_same_rows, duck


def landed(df):
    return as_multiset(tuple(r) for r in df.select(*LANDING_COLUMNS).collect())


def files(spark, name):
    date = F.concat("year", "month", "day")
    return {tuple(r) for r in spark.table(name).select(date, "_metadata.file_path").distinct().collect()}


def test_widened_history_matches_the_reference_statement(spark, sf001):
    widened = models.widen_user_history(spark, sf001)
    assert_same_rows(widened, duck(sf001), models.WIDENED_VERSIONS_SQL)
    assert widened.filter("nickname is not null").count() > 0


def test_widening_refuses_a_column_that_exists(spark, sf0001):
    with pytest.raises(ValueError, match="partner_id"):
        models.widen_user_history(spark, sf0001, "partner_id")
