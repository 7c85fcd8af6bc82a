"""Run one analysis: ``python -m statframe.plans NAME TABLES OUT`` writes its result as Parquet.

``TABLES`` is the folder of ``<table>.parquet`` inputs; ``--list`` prints the analyses.
"""

from __future__ import annotations

import argparse
import sys

from .catalog import analyses, describe


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statframe.plans", description="Run a statframe analysis on Spark.")
    parser.add_argument("name", nargs="?", help="analysis to run")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="Parquet location of the result (replaced)")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        for name in analyses():
            print(f"{name}: {describe(name)}")
        return 0
    if args.name not in analyses():
        parser.error(f"unknown analysis {args.name!r}; see --list")
    if not args.tables or not args.out:
        parser.error("give the tables folder and the output location")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"statframe-{args.name}").getOrCreate()
    analyses()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
