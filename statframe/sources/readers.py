"""Readers and writers for the formats a job can name.

CSV is read with ';' as separator and a header, every column as a string
(no schema inference, so nothing is scanned twice and values keep their
exact text). Parquet describes itself. Outputs are always Parquet and replace
what was at the location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_DEFAULTS = {
    "sep": ";",
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, location: str, **options) -> DataFrame:
    """';'-separated text with a header; all columns strings, empty fields null.

    Quoted fields may hold ';', doubled quotes and line breaks. Outer spaces
    inside values are kept.
    """
    opts = {**CSV_DEFAULTS, **{k: str(v) for k, v in options.items()}}
    return spark.read.options(**opts).csv(location)


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def write_parquet(ds: DataFrame, location: str, **options) -> None:
    """Write ``ds`` as Parquet, replacing whatever was at ``location``."""
    ds.write.mode("overwrite").options(**options).parquet(location)


def publish_parquet(ds: DataFrame, location: str) -> DataFrame:
    """Write ``ds`` to ``location`` as ``write_parquet`` does, and return the table as written."""
    write_parquet(ds, location)
    return ds.sparkSession.read.parquet(location)


def write_csv(ds: DataFrame, location: str, **options) -> None:
    """Write ``ds`` as ';'-separated text with a header, quoting where needed."""
    opts = {
        "sep": ";",
        "header": "true",
        "quote": '"',
        "escape": '"',
        "quoteAll": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "",
        **{k: str(v) for k, v in options.items()},
    }
    ds.write.mode("overwrite").options(**opts).csv(location)
