"""Run a job file: ``python -m statframe.jobs JOB.json [--audit PATH]`` (or through spark-submit)."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .runner import run_job_file


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statframe.jobs", description="Run a statframe job file on Spark.")
    parser.add_argument("job", help="location of the JSON job file (any path Spark can read)")
    parser.add_argument("--audit", help="Parquet location the run's audit rows are appended to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("statframe-job").getOrCreate()
    result = run_job_file(spark, args.job, args.audit)
    for run_id, phase, name, n_columns, n_rows, duration_ms in result.audit:
        print(f"{run_id} {phase:<7} {name:<24} columns={n_columns} rows={n_rows} ms={duration_ms}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
