"""The command-line entry point runs a job and stores its result."""

from __future__ import annotations

import pytest

from changeflow.__main__ import find_job, main
from changeflow.plans import reports
from changeflow.session import run_folder


def test_cli_writes_job_result(spark, sf0001):
    out = f"{run_folder(spark, 'cli-test')}/deleted"
    main(["deleted_users", sf0001, out])
    assert spark.read.parquet(out).count() == reports.deleted_users(spark, sf0001).count()


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
