"""Streaming merge of the register change feed into the register.

Changes arrive as files in any order, possibly repeated. Each micro-batch
writes only the change summary of its own rows (per unit: the first insert,
the last change time and, per field, the latest change carrying a value),
under its batch number and rewritten whole on replay. Summaries fold by
minimum and maximum, so they combine correctly whatever order the changes
arrived in.

Every few batches the register is published: a complete Parquet table with all
changes so far merged into it, under ``register/batches=N`` where N is the
number of micro-batches it holds. It starts as a copy of the snapshot, which is
not read again. A published register is never changed, so readers of an earlier
one are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.register import REGISTER_COLUMNS, apply_summary, change_summary, fold_summaries
from ..sources.versions import committed_children

CHANGES_SCHEMA = (
    "change_id bigint, unit_id bigint, op string, changed_at timestamp_ntz, unit_name string, "
    "region_code string, activity_code string, size_class string, employees int, death_date date"
)


def merge_register_changes(
    spark: SparkSession, snapshot: str, source: str, table_root: str, checkpoint: str, fmt: str = "parquet",
    files_per_batch: int | None = None, available_now: bool = True, publish_every: int = 20,
) -> StreamingQuery:
    """Merge change files into the register under ``table_root`` as they arrive.

    ``snapshot`` is the register's location before any change; it is read when
    the table doesn't exist yet.
    """
    stream = spark.readStream.format(fmt).schema(CHANGES_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    changes = stream.load(source)
    root = table_root.rstrip("/")
    if not published_registers(spark, root):
        register = spark.read.parquet(snapshot).select(*REGISTER_COLUMNS, F.lit(False).alias("from_feed"))
        register.write.mode("overwrite").parquet(f"{root}/register/batches=0")

    def merge(batch: DataFrame, batch_id: int) -> None:
        change_summary(batch).write.mode("overwrite").parquet(f"{root}/summaries/batch={batch_id}")
        if (batch_id + 1) % publish_every == 0:
            publish_register(spark, root, batch_id + 1)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def published_registers(spark: SparkSession, table_root: str) -> list[int]:
    """How many micro-batches each published register holds, in order."""
    return committed_children(spark, f"{table_root.rstrip('/')}/register", "batches=")


def _merged(spark: SparkSession, root: str, batches: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The register after the first ``batches`` micro-batches (all by default), and its change summary."""
    last = published_registers(spark, root)[-1]
    register = spark.read.parquet(f"{root}/register/batches={last}")
    new = [b for b in committed_children(spark, f"{root}/summaries", "batch=") if b >= last and (batches is None or b < batches)]
    if not new:
        return register, None
    summary = spark.read.parquet(*[f"{root}/summaries/batch={b}" for b in new])
    if last:
        summary = summary.unionByName(spark.read.parquet(f"{root}/summary/batches={last}"))
    summary = fold_summaries(summary)
    # units that the feed created are built anew, since an earlier insert may have arrived late
    return apply_summary(register.where(~F.col("from_feed")), summary), summary


def publish_register(spark: SparkSession, table_root: str, batches: int) -> None:
    """Write the register with its first ``batches`` micro-batches merged; one that is there already stays."""
    root = table_root.rstrip("/")
    if batches in published_registers(spark, root):
        return  # a replayed batch holds the same changes
    register, summary = _merged(spark, root, batches)
    # the summary comes first: a register counts once it is complete
    summary.write.mode("overwrite").parquet(f"{root}/summary/batches={batches}")
    register.write.mode("overwrite").parquet(f"{root}/register/batches={batches}")


def read_register(spark: SparkSession, table_root: str) -> DataFrame:
    """The register with every change received so far: the last published one and the batches after it."""
    return _merged(spark, table_root.rstrip("/"))[0].select(*REGISTER_COLUMNS)
