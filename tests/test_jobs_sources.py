"""Sources, sinks and whole jobs on files written by the tests themselves."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from statframe import identifiers
from statframe.sources import (
    committed_versions,
    read_csv,
    read_version,
    write_csv,
    write_version,
)

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_irregular_csv(spark, scratch_dir):
    path = write_text(f"{scratch_dir}/in/irregular.csv", 'k;a;b\n1;;5\n2;"";6\n3;"x;y";7\n4;z\n5;q;8;extra\n')
    rows = sorted(tuple(r) for r in read_csv(spark, path).collect())
    assert rows == [("1", None, "5"), ("2", None, "6"), ("3", "x;y", "7"), ("4", "z", None), ("5", "q", "8")]


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    # made-up text values with separators, quotes, accents, outer spaces and line breaks
    values = [("1", " padded ", 'say "hi"; bye'), ("2", "Émile", "two\nlines"), ("3", "", None)]
    df = spark.createDataFrame(values, "id string, a string, b string")
    write_csv(df, f"{scratch_dir}/csv")
    back = sorted(tuple(r) for r in read_csv(spark, f"{scratch_dir}/csv").collect())
    assert back == [("1", " padded ", 'say "hi"; bye'), ("2", "Émile", "two\nlines"), ("3", None, None)]


def test_versions(spark, scratch_dir):
    root = f"{scratch_dir}/versions"
    assert committed_versions(spark, root) == []
    write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    assert committed_versions(spark, root) == [1, 2]
    assert read_version(spark, root).count() == 5 and read_version(spark, root, 1).count() == 3


def _job(tmp: str, csv: str, **extra) -> dict:
    job = {
        "inputs": [{"name": "ds1", "format": "csv", "location": csv}],
        "steps": [{"name": "ds_out", "sql": "SELECT id, label FROM ds1 WHERE CAST(size AS INT) < 10",
                   "identifiers": ["id"]}],
        "outputs": [{"name": "ds_out", "location": f"{tmp}/out"}],
    }
    job.update(extra)
    return job


def test_csv_round_trip_of_a_dirty_table(spark, tables, scratch_dir):
    src = spark.read.parquet(os.path.join(tables, "odd", "unit_returns.parquet"))
    write_csv(src, f"{scratch_dir}/returns_csv")
    back = read_csv(spark, f"{scratch_dir}/returns_csv")
    assert back.columns == src.columns
    expected = src.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in src.columns])
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_analysis_from_the_command_line(spark, tables, scratch_dir, capsys):
    from statframe.plans.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "returns_latest:" in listed and "obs_latest:" in listed
    assert main(["register_projection", os.path.join(tables, "odd"), f"{scratch_dir}/proj"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/proj").columns == ["unit_id", "name", "activity_code", "region_code", "employees"]
