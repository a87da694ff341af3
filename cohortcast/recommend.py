"""Recommend unplayed songs to every listener of a play log, from the command line.

    python -m cohortcast.recommend PLAYS OUT [--format csv|parquet] [--songs 10]
        [--overwrite] [--one-file]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortcast.plans.taste import recommend_from_plays
from cohortcast.sources.readers import read_play_log


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortcast.recommend", description=__doc__.splitlines()[0])
    parser.add_argument("plays")
    parser.add_argument("out")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--songs", type=int, default=10, help="songs per listener")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--one-file", action="store_true", help="write the recommendations as one file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cohortcast-recommend").getOrCreate()
    found = recommend_from_plays(read_play_log(spark, args.plays, args.format), args.out, args.songs,
                                 "overwrite" if args.overwrite else "errorifexists", args.one_file)
    print(f"{found.count()} recommendations in {args.out}")


if __name__ == "__main__":
    main()
