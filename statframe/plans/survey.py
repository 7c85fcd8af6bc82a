"""The survey frame and what is built on it: response, non-response,
imputation, publication tables, enterprise consolidation and area roll-ups.

The frame pairs every register unit with each survey quarter in which it is
alive. Instead of a cross join with a quarter table, each unit expands its
own alive span with ``explode(sequence(...))``, so the work is linear in the
output and no pair is ever generated only to be filtered away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import calibrate, draw_sample, estimate_totals, hierarchy, load_hierarchy, protect_cells, unit_rates
from ..roles import set_roles
from ..sources import publish_parquet
from .returns import EXTRA_REGIO, REGIONS, inner_from, latest_from
from .tables import load

# Quarters covered by the survey frame.
FIRST_QUARTER = "2019Q1"
LAST_QUARTER = "2024Q4"

# Cells with fewer reporting units than this are confidential.
MIN_CELL_UNITS = 3


def _quarter_number(year: Column, quarter: Column) -> Column:
    return year * 4 + (quarter - 1)


def _quarter_of_text(q: str) -> int:
    return int(q[:4]) * 4 + int(q[-1]) - 1


def _quarter_of_code(period: Column) -> Column:
    """Quarter number of a normalised 'yyyyQn' code, without pattern matching."""
    return _quarter_number(F.substring(period, 1, 4).cast("int"), F.substring(period, 6, 1).cast("int"))


def _quarter_of_date(d: Column) -> Column:
    return _quarter_number(F.year(d), F.quarter(d))


def frame_units(register: DataFrame, first: str = FIRST_QUARTER, last: str = LAST_QUARTER, carry=()) -> DataFrame:
    """(unit_id, period) for every quarter in [first, last] where the unit is alive.

    Alive in a quarter: born on or before its last day, and not dead before
    its first day. ``carry`` lists register columns to keep on each row.
    """
    lo = F.greatest(F.lit(_quarter_of_text(first)), _quarter_of_date(F.col("birth_date")))
    hi_death = F.coalesce(_quarter_of_date(F.col("death_date")), F.lit(_quarter_of_text(last)))
    hi = F.least(F.lit(_quarter_of_text(last)), hi_death)
    quarters = F.when(lo <= hi, F.sequence(lo, hi))
    expanded = register.select("unit_id", *carry, F.explode(quarters).alias("_q"))
    period = F.concat(F.floor(F.col("_q") / 4).cast("string"), F.lit("Q"), (F.col("_q") % 4 + 1).cast("string"))
    return expanded.select("unit_id", period.alias("period"), *carry)


def survey_frame_units(spark: SparkSession, base: str) -> DataFrame:
    """Units alive in each survey quarter."""
    return set_roles(frame_units(load(spark, base, "business_register")), identifiers=["unit_id", "period"])


def survey_nonresponse(spark: SparkSession, base: str) -> DataFrame:
    """Frame units of a quarter with no current return for it."""
    frame = frame_units(load(spark, base, "business_register"), carry=("region_code", "size_class"))
    latest = latest_from(spark, base, ()).select("unit_id", "period")
    return frame.join(latest, ["unit_id", "period"], "left_anti")


def response_rate_by_stratum(spark: SparkSession, base: str) -> DataFrame:
    """Responding frame units over all frame units per region, size class and quarter."""
    frame = frame_units(load(spark, base, "business_register"), carry=("region_code", "size_class"))
    responded = (
        latest_from(spark, base, ("turnover",)).where(F.col("turnover").isNotNull()).select("unit_id", "period", F.lit(1).alias("_resp"))
    )
    j = frame.join(responded, ["unit_id", "period"], "left")
    return j.groupBy("region_code", "size_class", "period").agg(
        F.count(F.lit(1)).alias("n_frame"),
        F.count("_resp").alias("n_responding"),
        (F.count("_resp") / F.count(F.lit(1))).cast("double").alias("rate"),
    )


def carry_forward_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Frame turnover: reported ('R'), else carried forward from the last reported quarter ('I').

    Frame rows and reported quarters are stacked and ordered by quarter within
    each unit; the window holds one unit's quarters only.
    """
    frame = frame_units(load(spark, base, "business_register")).select("unit_id", "period", F.lit(True).alias("_frame"))
    reported = (
        latest_from(spark, base, ("turnover",))
        .where(F.col("turnover").isNotNull())
        .select("unit_id", "period", F.lit(False).alias("_frame"), "turnover")
    )
    stacked = frame.withColumn("turnover", F.lit(None).cast("decimal(20,2)")).unionByName(reported)
    q = _quarter_of_code(F.col("period"))
    by_unit = Window.partitionBy("unit_id").orderBy(q)
    same = by_unit.rangeBetween(0, 0)
    before = by_unit.rangeBetween(Window.unboundedPreceding, -1)
    own = F.max("turnover").over(same)
    prev = F.last("turnover", ignorenulls=True).over(before)
    out = stacked.select("unit_id", "period", "_frame", own.alias("_own"), prev.alias("_prev")).where(F.col("_frame"))
    return out.select(
        "unit_id",
        "period",
        F.coalesce(F.col("_own"), F.col("_prev")).cast("decimal(20,2)").alias("turnover"),
        F.when(F.col("_own").isNotNull(), F.lit("R")).when(F.col("_prev").isNotNull(), F.lit("I")).alias("flag"),
    )


def quarterly_turnover_statistics(spark: SparkSession, base: str, min_units: int = MIN_CELL_UNITS) -> DataFrame:
    """Turnover per region, activity section and quarter, small cells suppressed."""
    inner = inner_from(spark, base).where(F.col("turnover").isNotNull())
    section = F.upper(F.substring("activity_code", 1, 1))
    cells = inner.groupBy("region_code", section.alias("section"), "period").agg(
        # (unit_id, period) is the key of current returns: rows are distinct units
        F.count(F.lit(1)).alias("n_units"),
        F.sum("turnover").cast("decimal(38,2)").alias("_total"),
    )
    small = F.col("n_units") < min_units
    return cells.select(
        "region_code", "section", "period", "n_units",
        F.when(~small, F.col("_total")).alias("total"),
        small.alias("confidential"),
    )


def enterprise_group_totals(spark: SparkSession, base: str) -> DataFrame:
    """Current returns of local units consolidated to their enterprise per quarter."""
    inner = inner_from(spark, base)
    return inner.groupBy("enterprise_id", "period").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count("turnover").alias("n_reported"),
        F.sum("turnover").cast("decimal(38,2)").alias("turnover"),
        F.sum("employees").cast("bigint").alias("employees"),
    )


def returns_area_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Survey turnover rolled up from regions to macro-regions, national and mainland totals."""
    inner = inner_from(spark, base).where(F.col("region_code").isin(*REGIONS, EXTRA_REGIO) & F.col("turnover").isNotNull())
    regional = inner.groupBy("region_code", "period").agg(F.sum("turnover").cast("decimal(38,2)").alias("turnover"))
    regional = set_roles(regional, identifiers=["region_code", "period"], measures=["turnover"])
    rules = load_hierarchy(load(spark, base, "hierarchy_rules"), "HR_AREA")
    out = hierarchy(regional, rules, "region_code", mode="partial_zero")
    return out.select("region_code", "period", F.col("turnover").cast("decimal(38,2)").alias("turnover"))


def turnover_estimates(spark: SparkSession, base: str) -> DataFrame:
    """Turnover grossed up to the survey frame per activity section and quarter, stratified by size class."""
    section = F.upper(F.substring("activity_code", 1, 1))
    units = load(spark, base, "business_register").withColumn("section", section)
    reported = latest_from(spark, base, ("turnover",)).select("unit_id", "period", "turnover")
    frame = frame_units(units, carry=("section", "size_class")).join(reported, ["unit_id", "period"], "left")
    return estimate_totals(frame, "turnover", ["section", "period"], ["size_class"])


def run_turnover_estimation(spark: SparkSession, base: str, location: str) -> DataFrame:
    """Write the turnover estimates to ``location``, replacing earlier ones; return them as written."""
    return publish_parquet(turnover_estimates(spark, base), location)


def survey_sample(spark: SparkSession, base: str, quarter: str = LAST_QUARTER, share: int = 10) -> DataFrame:
    """Sample of the frame units of a quarter: one in ``share`` units, allocated to activity sections and size classes."""
    section = F.upper(F.substring("activity_code", 1, 1))
    units = load(spark, base, "business_register").withColumn("section", section)
    frame = frame_units(units, quarter, quarter, carry=("section", "size_class", "employees"))
    return draw_sample(frame, "unit_id", "employees", ["section", "size_class"], share)


def calibration_frame(register: DataFrame, reported: DataFrame) -> DataFrame:
    """Frame rows with region, section and size class, and whether a turnover was ``reported`` (unit_id, period, turnover)."""
    units = register.withColumn("section", F.upper(F.substring("activity_code", 1, 1)))
    frame = frame_units(units, carry=("region_code", "section", "size_class"))
    known = reported.where(F.col("turnover").isNotNull()).select("unit_id", "period", F.lit(True).alias("responded"))
    return frame.join(known, ["unit_id", "period"], "left").withColumn("responded", F.coalesce("responded", F.lit(False)))


def response_propensity(spark: SparkSession, base: str, first: str = "2024Q1") -> DataFrame:
    """How likely each frame unit is to respond in the quarters from ``first`` on, learned from those before.

    What decides is how often the unit itself responded: size, section and
    region hardly tell anything beyond that.
    """
    reported = latest_from(spark, base, ("turnover",)).where(F.col("period") < first)
    frame = calibration_frame(load(spark, base, "business_register"), reported)
    rates = unit_rates(frame.withColumn("past", F.col("period") < first), "unit_id", "responded", "past")
    coming = frame_units(load(spark, base, "business_register"), first)
    return coming.join(rates, "unit_id").select("unit_id", "period", F.col("rate").alias("probability"))


def run_survey_calibration(spark: SparkSession, base: str, location: str) -> DataFrame:
    """Write the calibrated weight of every responding frame row to ``location``, replacing earlier ones."""
    frame = calibration_frame(load(spark, base, "business_register"), latest_from(spark, base, ("turnover",)))
    weights = calibrate(frame, "responded", ["period"], ["region_code", "section", "size_class"])
    return publish_parquet(weights.select("unit_id", "period", "weight"), location)


def turnover_disclosure_control(spark: SparkSession, base: str) -> DataFrame:
    """Turnover per region, activity section and quarter, with cells hidden that would tell about one enterprise."""
    rows = inner_from(spark, base).where(F.col("turnover").isNotNull())
    rows = rows.select("region_code", F.upper(F.substring("activity_code", 1, 1)).alias("section"), "period", "enterprise_id", "turnover")
    # regions that share their first two characters are published with the total of their macro-region
    block = [F.col("section"), F.col("period"), F.substring("region_code", 1, 2)]
    cells = protect_cells(rows, "turnover", "enterprise_id", ["region_code", "section", "period"], block, "region_code", MIN_CELL_UNITS)
    return cells.withColumnRenamed("n_contributors", "n_enterprises")
