"""Run the campaign job from the command line.

    spark-submit --py-files cohortcast.zip cohortcast/__main__.py \
        PLAYS METADATA NOTIFICATIONS CLICKS OUT \
        [--mode compat|documented] [--format csv|parquet] [--overwrite] \
        [--many-files] [--k 240]

or ``python -m cohortcast ...`` for a local session.  Locations may be files,
folders or globs on any file system the session can reach; credentials and
connectors come from the cluster configuration, not from arguments.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortcast.plans.jobs import campaign_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortcast", description=__doc__.splitlines()[0])
    parser.add_argument("plays")
    parser.add_argument("metadata")
    parser.add_argument("notifications")
    parser.add_argument("clicks")
    parser.add_argument("out")
    parser.add_argument("--mode", choices=("compat", "documented"), default="compat")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--overwrite", action="store_true",
                        help="replace existing reports (and rerun a stopped job)")
    parser.add_argument("--many-files", action="store_true",
                        help="let every task write its own report file, for large audiences")
    parser.add_argument("--k", type=int, default=240, help="number of cohorts")
    parser.add_argument("--seed", type=int, default=1)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cohortcast-campaign").getOrCreate()
    top = campaign_job(spark, args.plays, args.metadata, args.notifications, args.clicks,
                       args.out, mode=args.mode, fmt=args.format,
                       save_mode="overwrite" if args.overwrite else "errorifexists",
                       k=args.k, seed=args.seed, single_file=not args.many_files)
    if top is not None:
        top.orderBy("rank").show(truncate=False)


if __name__ == "__main__":
    main()
