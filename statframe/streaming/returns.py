"""Streaming pipelines fed by files of raw returns arriving in a folder.

All three pipelines read the folder with Structured Streaming's file source
(new files only, any order) and keep their progress in a checkpoint folder,
so a stop at any moment followed by a restart neither loses nor repeats
input. Outputs are written so that replaying a micro-batch is harmless:

* ``ingest_returns`` types each row and appends it once per ``return_id`` to
  a Parquet table through the exactly-once file sink; the set of ids already
  written lives in the state store.
* ``upsert_latest_returns`` writes each batch's newest return per
  (unit_id, period); readers take the newest row per key over a periodic
  compaction and the batches after it. It needs no state store.
* ``daily_return_counts`` counts distinct returns and distinct units per day
  in the state store and republishes the small per-day result each trigger.

State stores keep their rows in RocksDB, so they may exceed memory, unless the
session names another provider.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.returns import LATEST_COLUMNS, type_returns
from ..sources.versions import committed_children

LATEST_SCHEMA = (
    "return_id string, unit_id bigint, period string, turnover decimal(20,2), exports decimal(20,2), "
    "employees bigint, active boolean, received_at timestamp_ntz"
)
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RAW_RETURNS_SCHEMA = (
    "return_id string, unit_id string, reporter_id string, period string, region_code string, "
    "activity_code string, turnover string, exports string, employees string, active_flag string, "
    "received_at string, comment string"
)


def read_raw_returns(spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int | None = None,
                     **options) -> DataFrame:
    """Stream of raw return rows from files arriving under ``source``."""
    reader = spark.readStream.format(fmt).schema(RAW_RETURNS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        options = {"sep": ";", "header": "true", "multiLine": "true", "escape": '"', **options}
    return reader.options(**options).load(source)


def _triggered(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB and save what each batch changed.

    A stream copies the session's settings when it starts, so they are put back
    afterwards. A provider that the session names stays.
    """
    given = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    if given[STATE_PROVIDER]:
        yield
        return
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in given.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ingest_returns(
    spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Type arriving returns and append each ``return_id`` once to the Parquet table ``target``."""
    typed = type_returns(read_raw_returns(spark, source, fmt, files_per_batch)).dropDuplicates(["return_id"])
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    with _state_on_disk(spark):
        return _triggered(writer.outputMode("append"), available_now).start()


def _newest(rows: DataFrame) -> DataFrame:
    order = F.struct(
        F.col("received_at").isNotNull().alias("has_time"), "received_at", "return_id",
        "turnover", "exports", "employees", "active",
    )
    return rows.groupBy("unit_id", "period").agg(F.max(order).alias("_b"))


def _unpack(best: DataFrame) -> DataFrame:
    return best.select(*[F.col(c) if c in ("unit_id", "period") else F.col(f"_b.{c}").alias(c) for c in LATEST_COLUMNS])


def merge_latest(current: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Merge changed rows into a current-returns table by (unit_id, period), newest wins."""
    rows = changed.select(*LATEST_COLUMNS)
    if current is not None:
        rows = current.select(*LATEST_COLUMNS).unionByName(rows)
    return _unpack(_newest(rows))


def upsert_latest_returns(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, fmt: str = "parquet",
    files_per_batch: int | None = None, available_now: bool = True, compact_every: int = 20,
) -> StreamingQuery:
    """Keep a table holding the current return of each (unit_id, period).

    Each micro-batch writes the newest of its own rows per key under its
    number (rewritten whole if the batch is replayed). Because the newest row
    per key does not depend on the order rows arrive in, the table is the
    newest row per key over the latest compaction plus the batches after it,
    and every ``compact_every`` batches a compaction folds them into one copy.
    A micro-batch therefore costs its own size, not the table's, and nothing
    is remembered between batches.
    """
    typed = type_returns(read_raw_returns(spark, source, fmt, files_per_batch))
    keyed = typed.where(F.col("unit_id").isNotNull() & F.col("period").isNotNull())
    root = table_root.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        _unpack(_newest(batch)).write.mode("overwrite").parquet(f"{root}/batches/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_latest_returns(spark, root, batch_id)

    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _triggered(writer, available_now).start()


def _current(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """Newest row per key over the latest compaction and the committed batches after it."""
    compactions = committed_children(spark, root, "compacted_through=")
    if through is not None:
        compactions = [c for c in compactions if c <= through]
    last = compactions[-1] if compactions else -1
    base = spark.read.parquet(f"{root}/compacted_through={last}") if compactions else None
    batches = [
        b for b in committed_children(spark, f"{root}/batches", "batch=")
        if b > last and (through is None or b <= through)
    ]
    if not batches:
        return base.select(*LATEST_COLUMNS) if base is not None else spark.createDataFrame([], LATEST_SCHEMA)
    rows = (
        spark.read.schema(LATEST_SCHEMA + ", batch int").parquet(f"{root}/batches")
        .where(F.col("batch").isin(*batches))
        .drop("batch")
    )
    return merge_latest(base, rows)


def read_latest_returns(spark: SparkSession, table_root: str) -> DataFrame:
    """The current returns table kept by ``upsert_latest_returns``."""
    return _current(spark, table_root.rstrip("/"))


def compact_latest_returns(spark: SparkSession, table_root: str, through: int) -> None:
    """Fold the latest compaction and the batches up to ``through`` into one copy."""
    root = table_root.rstrip("/")
    _current(spark, root, through).write.mode("overwrite").parquet(f"{root}/compacted_through={through}")


class StreamGroup:
    """Several streaming queries that make up one pipeline, awaited and stopped together."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def daily_return_counts(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, fmt: str = "parquet",
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamGroup:
    """Returns and units received per calendar day, kept current as files arrive.

    Two small stateful aggregations: distinct return ids per day, and
    distinct (day, unit) pairs per day. The state store remembers what was
    counted, so a replayed or late file adds nothing twice and nothing is
    dropped for lateness; each trigger rewrites the (one row per day)
    result tables whole, which is harmless to repeat.
    """
    typed = type_returns(read_raw_returns(spark, source, fmt, files_per_batch))
    rows = typed.where(F.col("received_at").isNotNull()).select(
        F.to_date("received_at").alias("received_date"), "return_id", "unit_id"
    )
    per_return = rows.dropDuplicates(["return_id"]).groupBy("received_date").agg(F.count(F.lit(1)).alias("n_returns"))
    per_unit = (
        rows.where(F.col("unit_id").isNotNull())
        .dropDuplicates(["received_date", "unit_id"])
        .groupBy("received_date")
        .agg(F.count(F.lit(1)).alias("n_units"))
    )
    root, ckpt = out_root.rstrip("/"), checkpoint.rstrip("/")

    def publish(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            # not coalesce(1), which would update every state store in that one task
            batch.repartition(1).write.mode("overwrite").parquet(f"{root}/{name}")

        return write

    queries = []
    with _state_on_disk(spark):
        for name, agg in (("returns_per_day", per_return), ("units_per_day", per_unit)):
            writer = agg.writeStream.outputMode("complete").option("checkpointLocation", f"{ckpt}/{name}")
            queries.append(_triggered(writer.foreachBatch(publish(name)), available_now).start())
    return StreamGroup(queries)


def read_daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The day totals: days with returns, with 0 units where none had a unit id."""
    root = out_root.rstrip("/")
    returns = spark.read.parquet(f"{root}/returns_per_day")
    units = spark.read.parquet(f"{root}/units_per_day")
    joined = returns.join(units, "received_date", "left")
    return joined.select("received_date", "n_returns", F.coalesce(F.col("n_units"), F.lit(0)).cast("bigint").alias("n_units"))
