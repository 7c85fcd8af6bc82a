"""Sources and sinks: CSV, Parquet and JDBC readers, Parquet writers."""
from .readers import publish_parquet, read_csv, read_parquet, write_csv, write_parquet
from .versions import committed_versions, read_version, write_version

__all__ = [
    "committed_versions",
    "publish_parquet",
    "read_csv",
    "read_parquet",
    "read_version",
    "write_csv",
    "write_parquet",
    "write_version",
]
