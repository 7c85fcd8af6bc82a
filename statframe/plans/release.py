"""Jobs before a release: the gate that holds back contradictory tables, and the productivity index."""

from __future__ import annotations

from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs import Input, Job, Output, Step, run_job
from ..operators import HierarchyRule, check_hierarchy, null_safe_join
from ..roles import set_roles
from .observations import BALANCE_TOLERANCE, OBS_IDENTIFIERS, latest_observations
from .tables import table_path

# A table is published as a whole: one activity of a dataflow in one period, over all areas.
TABLE = ("dataflow", "activity", "time_period")
ERROR, WARNING = 1, 2


def gate_rules() -> list[HierarchyRule]:
    """Relations between the indicators of one cell; errors hold a table back, warnings don't."""
    return [
        HierarchyRule("G1", "TURN", (("DOM", 1), ("EXP", 1), ("OTH", 1)), "=", "E_SUM", ERROR),
        HierarchyRule("G2", "TURN", (("DOM", 1), ("EXP", 1)), ">=", "E_PARTS", ERROR),
        HierarchyRule("G3", "EXP", (("OTH", 1),), ">", "W_EXPORTS", WARNING, when=F.col("ref_area") != "XTR"),
    ]


def gate_failures(latest: DataFrame) -> DataFrame:
    """Every broken rule of the current observations, with imbalance, error code and level."""
    cells = set_roles(latest.select(*OBS_IDENTIFIERS, "obs_value"), identifiers=OBS_IDENTIFIERS, measures=["obs_value"])
    return check_hierarchy(cells, gate_rules(), "indicator", mode="non_null", tolerance=BALANCE_TOLERANCE, digits=1)


def gate_outcomes(latest: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per table: its errors, warnings and error codes, and whether it is released."""
    none = latest.select(*TABLE, F.lit(None).cast("string").alias("errorcode"), F.lit(None).cast("int").alias("errorlevel"))
    n_errors = F.count_if(F.col("errorlevel") == ERROR)
    return none.unionByName(failures.select(*none.columns)).groupBy(*TABLE).agg(
        n_errors.alias("n_errors"),
        F.count_if(F.col("errorlevel") == WARNING).alias("n_warnings"),
        F.nullif(F.array_join(F.array_sort(F.collect_set("errorcode")), ","), F.lit("")).alias("errorcodes"),
        (n_errors == 0).alias("released"),
    )


def released_observations(latest: DataFrame, outcomes: DataFrame) -> DataFrame:
    return null_safe_join(latest, outcomes.where("released").select(*TABLE), TABLE)


def release_gate_job(observations_location: str, out_dir: str) -> Job:
    """Job writing the failures, the outcome of every table, and the observations of released tables."""
    here, out = __name__, out_dir.rstrip("/")
    return Job(
        inputs=(Input("observations", "parquet", observations_location),),
        steps=(
            Step("latest", transform=latest_observations, inputs=("observations",), persist=True),
            Step("failures", transform=f"{here}:gate_failures", inputs=("latest",), persist=True),
            Step("outcomes", transform=f"{here}:gate_outcomes", inputs=("latest", "failures")),
            Step("released", transform=f"{here}:released_observations", inputs=("latest", "outcomes")),
        ),
        outputs=(Output("failures", f"{out}/failures"), Output("released", f"{out}/released"), Output("outcomes", f"{out}/outcomes")),
    )


def run_release_gate(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Run the gate over the observations under ``base``; return the written outcomes."""
    run_job(spark, release_gate_job(table_path(base, "series_obs"), out_dir))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/outcomes")


def run_productivity_index(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Turnover, employment and productivity as indexes (2021 = 100), by the job file beside this module."""
    out = out_dir.rstrip("/")
    text = Path(__file__).with_name("productivity_index.json").read_text()
    job = Job.from_json(Template(text).substitute(observations=table_path(base, "series_obs"), productivity=f"{out}/productivity"))
    run_job(spark, job, audit_location=f"{out}/audit")
    return spark.read.parquet(f"{out}/productivity")
