"""Run one named query from the command line and write its result.

    spark-submit --py-files quarry.zip quarry/__main__.py users_medal_table /dumps/2017-12 /out/medals
    python -m quarry --list

The result is written as Parquet (default), CSV with a header, or JSON lines into the given
output folder, which must not exist yet. The session comes from the launcher, so cluster
settings (``spark.checkpoint.dir`` among them) are passed with ``--conf`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from quarry import queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="query name, e.g. users_medal_table")
    parser.add_argument("data_dir", nargs="?", help="staged dump folder (<table>.parquet inside)")
    parser.add_argument("output", nargs="?", help="output folder to create")
    parser.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while running")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(sorted(queries.__all__)))
        return 0
    if not (args.query and args.data_dir and args.output):
        parser.error("query, data_dir and output are required")
    if args.query not in queries.__all__:
        parser.error(f"unknown query {args.query!r}; see --list")

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"quarry {args.query}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = getattr(queries, args.query)(spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    elif args.format == "json":
        writer.json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
