"""Loading deliveries whole or not at all.

A delivery is what one reporter sent on one day. If any of its values doesn't
cast to its type, none of its returns is loaded; the bad values are listed so
that the reporter can mend them. A value that is missing is not bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import is_bad
from ..jobs import Input, Job, Output, Step, run_job
from ..operators import null_safe_join
from .returns import distinct_returns, typed_components
from .tables import table_path

# Raw components that must cast, with the typed component that holds the result.
TESTED = {
    "unit_id": "unit_id", "period": "period", "turnover": "turnover", "exports": "exports", "employees": "employees",
    "active_flag": "active", "received_at": "received_at",
}
DELIVERY = ("reporter_id", "received_day")


def check_deliveries(raw: DataFrame) -> DataFrame:
    """Each distinct return, typed (struct ``typed``), with its delivery and its ``bad`` (component, value) pairs."""
    rows = distinct_returns(raw).select(F.struct("*").alias("raw"), F.struct(*typed_components()).alias("typed"))
    pairs = F.array(*[
        F.when(is_bad(F.col(f"raw.{r}"), F.col(f"typed.{t}")), F.struct(F.lit(r).alias("component"), F.col(f"raw.{r}").alias("value")))
        for r, t in TESTED.items()
    ])
    return rows.select(
        F.col("raw.reporter_id").alias("reporter_id"),
        F.date_format("typed.received_at", "dd/MM/yyyy").alias("received_day"),
        "typed", F.filter(pairs, lambda p: p.isNotNull()).alias("bad"),
    )


def delivery_outcomes(checked: DataFrame) -> DataFrame:
    """One row per delivery: its returns, its bad values, and whether it is loaded."""
    n_bad = F.sum(F.size("bad")).cast("long")
    return checked.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("n_returns"), n_bad.alias("n_bad"), (n_bad == 0).alias("loaded"))


def loaded_returns(checked: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The typed returns of deliveries without a bad value."""
    return null_safe_join(checked, outcomes.where("loaded").select(*DELIVERY), DELIVERY).select("typed.*")


def refused_values(checked: DataFrame) -> DataFrame:
    """Every bad value, with its return and component; each of them made a delivery be refused."""
    return checked.select(*DELIVERY, F.col("typed.return_id").alias("return_id"), F.inline("bad"))


def strict_delivery_job(returns_location: str, out_dir: str) -> Job:
    """Job writing the loaded returns, the refused values and one row per delivery.

    Every output replaces the one before as a whole, so a stopped job that is
    run again leaves no part of a refused delivery.
    """
    here, out = __name__, out_dir.rstrip("/")
    return Job(
        inputs=(Input("returns", "parquet", returns_location),),
        steps=(
            Step("checked", transform=f"{here}:check_deliveries", inputs=("returns",), persist=True),
            Step("deliveries", transform=f"{here}:delivery_outcomes", inputs=("checked",)),
            Step("loaded", transform=f"{here}:loaded_returns", inputs=("checked", "deliveries")),
            Step("refused", transform=f"{here}:refused_values", inputs=("checked",)),
        ),
        outputs=(Output("loaded", f"{out}/loaded"), Output("refused", f"{out}/refused"), Output("deliveries", f"{out}/deliveries")),
    )


def run_strict_delivery(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Load the returns under ``base`` delivery by delivery into ``out_dir``; return the written deliveries."""
    run_job(spark, strict_delivery_job(table_path(base, "unit_returns"), out_dir))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/deliveries")
