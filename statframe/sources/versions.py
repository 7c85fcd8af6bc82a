"""Versioned Parquet tables: each publication is a new, complete folder.

A table root holds ``v00001``, ``v00002``, ... Writing a version never
touches earlier ones, and a version counts only once Spark's commit has
written its ``_SUCCESS`` marker, so readers never see a half-written table
and a failed publication can simply be repeated.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{5,})$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def committed_children(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``n`` of sub-folders ``<prefix><n>`` of ``root`` whose write completed."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root``; return its location."""
    spark = df.sparkSession
    done = committed_versions(spark, root)
    location = f"{root.rstrip('/')}/v{(done[-1] + 1) if done else 1:05d}"
    df.write.mode("overwrite").parquet(location)
    return location


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read one committed version, the latest by default."""
    done = committed_versions(spark, root)
    if not done:
        raise FileNotFoundError(f"no committed version under {root}")
    v = done[-1] if version is None else version
    if v not in done:
        raise FileNotFoundError(f"version {v} of {root} is not committed")
    return spark.read.parquet(f"{root.rstrip('/')}/v{v:05d}")
