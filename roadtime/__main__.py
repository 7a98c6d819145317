"""Command line: run one job on a folder of tables and store or show its result.

    spark-submit --py-files roadtime.zip -m roadtime JOB TABLES_DIR [--out PATH] [--show N]
    python -m roadtime JOB TABLES_DIR --show 20
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from roadtime.plans.catalog import JOBS
from roadtime.sources.sinks import write_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadtime", description="Road-link travel-time analytics on Spark")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding road_links.parquet, link_traversals.parquet, ...")
    parser.add_argument("--out", help="store the result as Parquet at this path")
    parser.add_argument("--replace", action="store_true", help="replace an existing result at --out")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("roadtime").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"roadtime-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        write_parquet(result, args.out, replace=args.replace)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
