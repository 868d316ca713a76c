"""Run one job from the command line.

    python -m shardfit regression.linear_cluster_fit /data/tables [--output /shared/out] [--show 20]

The job is ``<module>.<function>`` from ``shardfit.plans``; it is given the
session and the data folder.  With ``--output`` the result is written there as
Parquet, otherwise the first rows are shown.  The session must name a shared
``spark.checkpoint.dir`` (for example through ``--conf`` of spark-submit).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shardfit", description="Run a shardfit job.")
    parser.add_argument("job", help="<module>.<function> inside shardfit.plans, e.g. digits.fit_digit_mlp")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    module_name, _, function = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"shardfit.plans.{module_name}"), function)
    spark = SparkSession.builder.appName(f"shardfit {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
