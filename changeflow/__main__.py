"""Run one job from the command line and store its result as Parquet.

    python -m changeflow scd2_full /data/cdc /data/out/user_scd2
    spark-submit --py-files changeflow.zip -m changeflow deleted_users /data/cdc /data/out/deleted

The job name is a function of ``changeflow.plans.ingest``, ``.models`` or
``.reports`` that takes (spark, folder). On a cluster the session comes from
``spark-submit``; run locally, a local session is built.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from changeflow.plans import ingest, models, reports
from changeflow.session import build_session

MODULES = (ingest, models, reports)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example scd2_full")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session()
    job(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
