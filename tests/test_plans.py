"""Physical plans: one decoder stage, one shuffle for versions, pruned scans."""

from __future__ import annotations

from changeflow.operators import normalize, scd, staging
from changeflow.plans import models
from changeflow.session import run_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normaliser_decodes_in_one_python_stage(spark, sf001):
    records = spark.read.parquet(f"{sf001}/change_records.parquet")
    invocations = spark.read.parquet(f"{sf001}/invocations.parquet")
    plan = plan_text(normalize.normalize_changes(records, invocations))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_versions_collapse_ties_before_the_first_shuffle(spark, sf001):
    stored = f"{run_folder(spark, 'plan-test')}/user_cdc"
    models.staged_full(spark, sf001).write.parquet(stored)
    lines = plan_text(scd.scd2(spark.read.parquet(stored))).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line]
    scans = [i for i, line in enumerate(lines) if "ReadSchema: " in line]
    assert len(scans) == 2
    for scan in scans:
        first = max(i for i in shuffles if i < scan)
        assert "Aggregate(key" in lines[first + 1]


def test_staging_scan_reads_only_landing_columns(spark, sf001):
    plan = plan_text(models.staged_full(spark, sf001))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert read_schema.startswith("struct<user_id:string,cdc_type:string,processing_timestamp:string,user_attributes:string,object_k")
    assert "year" not in read_schema and "month" not in read_schema


def test_arrival_cut_prunes_date_partitions(spark, sf001):
    folder = f"{run_folder(spark, 'plan-prune')}/landing"
    models.landing_table(spark, sf001).write.partitionBy("year", "month", "day").parquet(folder)
    landed = spark.read.schema(
        "user_id string, cdc_type string, processing_timestamp string, user_attributes string, object_key string, year string, month string, day string"
    ).parquet(folder)
    df = landed.filter(staging.arrived_before(models.FIRST_UNTIL))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "concat(year" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
