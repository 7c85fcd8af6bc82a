"""Jobs around incoming returns: the extract step, input profiling and the
validation job that splits typed returns into valid rows and a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cast_boolean, cast_integer, null_if_empty, strip
from ..jobs import Input, Job, Output, Step, profile, run_job
from ..jobs.runner import load_input
from ..operators import calc, filter_rows, keep
from ..roles import IDENTIFIER, set_roles
from .returns import distinct_returns, type_returns
from .tables import table_path

# Reasons a typed return is quarantined, in the order they are tested.
REASONS = ("no_unit", "no_period", "no_turnover", "unknown_unit")

PRODUCTION_TABLES = ("unit_returns", "business_register", "register_changes", "series_obs", "code_items", "hierarchy_rules")


def small_active_returns(raw: DataFrame, max_employees: int = 10) -> DataFrame:
    """The shipped extract step: active returns of units with fewer than ``max_employees``.

    Declares ``return_id`` the identifier, casts ``employees`` to integer and
    ``active_flag`` to boolean, keeps rows where both hold, and keeps the
    unit id with outer white space removed.
    """
    ds = set_roles(raw, identifiers=["return_id"])
    typed = calc(
        ds,
        {
            "return_id": F.col("return_id"),
            "employees": cast_integer("employees"),
            "active_flag": cast_boolean("active_flag"),
            "unit_id": null_if_empty(strip("unit_id")),
        },
        {"return_id": IDENTIFIER},
    )
    kept = filter_rows(typed, F.col("active_flag") & (F.col("employees") < max_employees))
    return keep(kept, "unit_id")


def input_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row and column count of every input of a job that loads the production tables."""
    inputs = [Input(name=t, format="parquet", location=table_path(base, t)) for t in PRODUCTION_TABLES]
    return profile({i.name: load_input(spark, i) for i in inputs})


def classify_returns(typed: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct typed returns with the first failing reason, or null when valid."""
    known = register.select("unit_id").distinct().select("unit_id", F.lit(True).alias("_known"))
    distinct = distinct_returns(typed)
    # rows without a unit cannot match; keeping them out of the join keeps a null key from piling into one task
    with_unit = distinct.where(F.col("unit_id").isNotNull()).join(known, "unit_id", "left").select(*distinct.columns, "_known")
    without_unit = distinct.where(F.col("unit_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    rows = with_unit.unionByName(without_unit)
    reason = (
        F.when(F.col("unit_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("period").isNull(), F.lit(REASONS[1]))
        .when(F.col("turnover").isNull(), F.lit(REASONS[2]))
        .when(F.col("_known").isNull(), F.lit(REASONS[3]))
    )
    return rows.withColumn("reason", reason).drop("_known")


def classify_raw_returns(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Type raw returns and give each distinct one its quarantine reason (null when valid)."""
    return classify_returns(type_returns(raw), register)


def valid_returns(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def quarantined_returns(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("return_id", "reason")


def validation_summary(classified: DataFrame) -> DataFrame:
    outcome = F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome")
    return classified.groupBy(outcome).agg(F.count(F.lit(1)).alias("n_rows"))


def validation_quarantine_job(
    returns_location: str, register_location: str, valid_location: str, quarantine_location: str, summary_location: str
) -> Job:
    """Job typing the returns and writing valid rows, quarantined rows and a summary."""
    here = __name__
    return Job(
        inputs=(
            Input("returns", "parquet", returns_location),
            Input("register", "parquet", register_location),
        ),
        steps=(
            Step("classified", transform=f"{here}:classify_raw_returns", inputs=("returns", "register"), persist=True),
            Step("valid", transform=f"{here}:valid_returns", inputs=("classified",)),
            Step("quarantine", transform=f"{here}:quarantined_returns", inputs=("classified",)),
            Step("summary", transform=f"{here}:validation_summary", inputs=("classified",)),
        ),
        outputs=(
            Output("valid", valid_location),
            Output("quarantine", quarantine_location),
            Output("summary", summary_location),
        ),
    )


def run_validation_quarantine(
    spark: SparkSession, base: str, out_dir: str, audit_location: str | None = None
) -> DataFrame:
    """Run the validation job over the tables under ``base``; return the written quarantine."""
    out = out_dir.rstrip("/")
    job = validation_quarantine_job(
        table_path(base, "unit_returns"), table_path(base, "business_register"),
        f"{out}/valid", f"{out}/quarantine", f"{out}/summary",
    )
    run_job(spark, job, audit_location=audit_location)
    return spark.read.parquet(f"{out}/quarantine")
