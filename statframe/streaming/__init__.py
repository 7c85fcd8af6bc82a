"""Structured Streaming pipelines that keep tables current as files arrive."""

from .register import CHANGES_SCHEMA, merge_register_changes, publish_register, published_registers, read_register
from .returns import (
    RAW_RETURNS_SCHEMA,
    StreamGroup,
    compact_latest_returns,
    daily_return_counts,
    ingest_returns,
    merge_latest,
    read_daily_counts,
    read_latest_returns,
    read_raw_returns,
    upsert_latest_returns,
)

__all__ = [
    "CHANGES_SCHEMA",
    "RAW_RETURNS_SCHEMA",
    "StreamGroup",
    "compact_latest_returns",
    "daily_return_counts",
    "ingest_returns",
    "merge_latest",
    "merge_register_changes",
    "publish_register",
    "published_registers",
    "read_register",
    "read_daily_counts",
    "read_latest_returns",
    "read_raw_returns",
    "upsert_latest_returns",
]
