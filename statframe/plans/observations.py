"""The published observation store: current values, revisions, dataset
arithmetic between indicators, time-series operators and hierarchy checks.

``series_obs`` keeps every release (vintage) of every observation. The
current store (``latest_observations``) keeps the latest vintage of each
(series_key, time_period). A dataset for one indicator is the current rows
of that indicator identified by (dataflow, ref_area, activity, time_period)
with ``obs_value`` as its only measure; dataset operators then align such
datasets on those identifiers.

Series windows are partitioned by ``series_key``: after the latest-vintage
reduction a series holds one row per period, so no window grows with the
data volume.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import MONTHS_PER_PERIOD, period_index
from ..operators import (
    check,
    check_hierarchy,
    compare,
    fill_time_series,
    flow_to_stock,
    hierarchy,
    load_hierarchy,
    map_measures,
    member,
    pivot,
    ratio_to_report,
    rebuild_aggregates,
    rename,
    ruleset_codes,
    seasonal_adjustment,
    stock_to_flow,
    subspace,
    time_agg,
    timeshift,
)
from ..roles import ATTRIBUTE, IDENTIFIER, MEASURE, as_role, identifiers, measures, set_roles
from .returns import EXTRA_REGIO, REGIONS
from .tables import load

OBS_IDENTIFIERS = ("dataflow", "ref_area", "activity", "indicator", "time_period")
CELL = ("dataflow", "ref_area", "activity", "time_period")
INDICATORS = ("TURN", "DOM", "EXP", "OTH", "EMP")
# Turnover and its components must agree to within this absolute difference.
BALANCE_TOLERANCE = 1.0
# Turnover (in units) from which an activity cell counts as large.
LARGE_TURNOVER = 1_000_000_000
# Observation statuses under which reported turnover is used as published.
USABLE_STATUS = ("A", "E")


OBS_COLUMNS = ("dataflow", "freq", "ref_area", "activity", "indicator", "obs_value", "obs_status", "conf_status", "unit_mult")
_ROLES = {
    "series_key": ATTRIBUTE, "dataflow": IDENTIFIER, "freq": ATTRIBUTE, "ref_area": IDENTIFIER,
    "activity": IDENTIFIER, "indicator": IDENTIFIER, "time_period": IDENTIFIER, "obs_value": MEASURE,
    "obs_status": ATTRIBUTE, "conf_status": ATTRIBUTE, "unit_mult": ATTRIBUTE, "vintage": ATTRIBUTE,
}


def latest_observations(obs: DataFrame, columns=OBS_COLUMNS) -> DataFrame:
    """Latest vintage of every (series_key, time_period), other columns unchanged.

    One grouped ``max`` over a struct led by the vintage: reduced on the map
    side, so repeated releases never gather in one task. ``columns`` lists
    the components to carry, so a query reads only the columns it uses.
    """
    best = obs.groupBy("series_key", "time_period").agg(
        F.max(F.struct(F.col("vintage"), *[F.col(c) for c in columns])).alias("_b")
    )
    out = ["series_key", *[c for c in OBS_COLUMNS if c in columns and c in ("dataflow", "freq", "ref_area", "activity", "indicator")],
           "time_period", *[c for c in OBS_COLUMNS if c in columns and c not in ("dataflow", "freq", "ref_area", "activity", "indicator")],
           "vintage"]
    src = {"series_key": F.col("series_key"), "time_period": F.col("time_period")}
    return best.select(*[as_role(src.get(n, F.col(f"_b.{n}")), n, _ROLES[n]) for n in out])


def latest_from(spark: SparkSession, base: str, columns=OBS_COLUMNS, where=None) -> DataFrame:
    """Current observations of ``series_obs`` under ``base``.

    ``where`` may only use columns that are fixed per series (dataflow, freq,
    ref_area, activity, indicator): it is applied before the latest-vintage
    reduction, where it reaches the Parquet scan, and gives the same rows as
    filtering afterwards.
    """
    obs = load(spark, base, "series_obs")
    if where is not None:
        obs = obs.where(where)
    return latest_observations(obs, columns)


def indicator_dataset(latest: DataFrame, indicator: str, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Current rows of one indicator, identified by the cell, measure ``obs_value``."""
    extra = dict(extra or {})
    rows = latest.where(F.col("indicator") == indicator)
    return rows.select(
        *[as_role(F.col(c), c, IDENTIFIER) for c in CELL],
        as_role(F.col("obs_value"), "obs_value", MEASURE),
        *[as_role(F.col(c), c, r) for c, r in extra.items()],
    )


def _cells(spark: SparkSession, base: str, indicators, extra=()) -> DataFrame:
    """Current rows of the given indicators with the cell, indicator and ``obs_value``."""
    cols = ("dataflow", "ref_area", "activity", "indicator", "obs_value", *extra)
    return latest_from(spark, base, cols, F.col("indicator").isin(*indicators))


def _series(latest: DataFrame, freqs=None) -> DataFrame:
    rows = latest if freqs is None else latest.where(F.col("freq").isin(*freqs))
    return rows.select(
        as_role(F.col("series_key"), "series_key", IDENTIFIER),
        as_role(F.col("time_period"), "time_period", IDENTIFIER),
        as_role(F.col("obs_value"), "obs_value", MEASURE),
    )


def _series_from(spark: SparkSession, base: str, freqs=None) -> DataFrame:
    where = None if freqs is None else F.col("freq").isin(*freqs)
    return _series(latest_from(spark, base, ("obs_value",), where))


def cell_table(spark: SparkSession, base: str, indicators, extra=()) -> DataFrame:
    """One row per cell with each indicator's value, presence flag and ``extra`` attributes.

    A single grouping by cell (reduced map-side) replaces a chain of joins
    between per-indicator datasets when several of them are combined.
    """
    latest = _cells(spark, base, indicators, extra)
    aggs = []
    for ind in indicators:
        hit = F.col("indicator") == ind
        aggs.append(F.max(hit).alias(f"has_{ind}"))
        aggs.append(F.max(F.when(hit, F.col("obs_value"))).alias(ind))
        aggs += [F.max(F.when(hit, F.col(e))).alias(f"{ind}_{e}") for e in extra]
    return latest.groupBy(*CELL).agg(*aggs)


# --------------------------------------------------------------------------- store


def obs_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current observation store: latest vintage per series and period."""
    return latest_from(spark, base)


def obs_membership(spark: SparkSession, base: str) -> DataFrame:
    """Identifiers of current observations plus the status as the only measure."""
    latest = latest_from(spark, base, ("dataflow", "ref_area", "activity", "indicator", "obs_value", "obs_status"))
    return member(latest, "obs_status").select(*OBS_IDENTIFIERS, "obs_status")


def obs_subspace(spark: SparkSession, base: str, ref_area: str = "NAT", indicator: str = "TURN") -> DataFrame:
    """National turnover: area and indicator fixed and removed."""
    where = (F.col("ref_area") == ref_area) & (F.col("indicator") == indicator)
    ds = latest_from(spark, base, ("dataflow", "ref_area", "activity", "indicator", "obs_value"), where)
    ds = ds.select(*OBS_IDENTIFIERS, "obs_value")
    ds = set_roles(ds, identifiers=OBS_IDENTIFIERS, measures=["obs_value"])
    return subspace(ds, ref_area=ref_area, indicator=indicator)


def obs_pivot_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Indicator codes as measure columns, one row per cell."""
    ds = set_roles(_cells(spark, base, INDICATORS).select(*OBS_IDENTIFIERS, "obs_value"), identifiers=OBS_IDENTIFIERS,
                   measures=["obs_value"])
    return pivot(ds, "indicator", "obs_value", INDICATORS)


def obs_revision_analysis(spark: SparkSession, base: str) -> DataFrame:
    """First published against latest value of every observation."""
    obs = load(spark, base, "series_obs")
    g = obs.groupBy("series_key", "time_period").agg(
        F.min_by("obs_value", "vintage").alias("first_value"),
        F.max_by("obs_value", "vintage").alias("latest_value"),
        F.count_distinct("vintage").alias("n_vintages"),
    )
    rev = F.col("latest_value") - F.col("first_value")
    return g.select(
        "series_key", "time_period", "first_value", "latest_value", "n_vintages",
        rev.alias("revision"), F.try_divide(rev, F.col("first_value")).alias("rel_revision"),
    )


def obs_release_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataflow and release day: new observations, revisions and changed values.

    The window holds the releases of one observation only.
    """
    obs = load(spark, base, "series_obs").select("series_key", "time_period", "dataflow", "vintage", "obs_value")
    releases = obs.dropDuplicates(["series_key", "time_period", "vintage"])
    w = Window.partitionBy("series_key", "time_period").orderBy("vintage")
    prev_exists = F.lag(F.lit(1)).over(w).isNotNull()
    prev_value = F.lag("obs_value").over(w)
    flagged = releases.select(
        "dataflow",
        F.to_date("vintage").alias("release_date"),
        prev_exists.alias("_revised"),
        (prev_exists & ~F.col("obs_value").eqNullSafe(prev_value)).alias("_changed"),
    )
    return flagged.groupBy("dataflow", "release_date").agg(
        F.sum((~F.col("_revised")).cast("long")).alias("n_new"),
        F.sum(F.col("_revised").cast("long")).alias("n_revised"),
        F.sum(F.col("_changed").cast("long")).alias("n_changed"),
    )


# Period notations of published series: a year, a dashed quarter or a month.
PUBLISHED_PERIOD_TEXT = {"A": r"^[0-9]{4}\z", "Q": r"^[0-9]{4}-Q[1-4]\z", "M": r"^[0-9]{4}-(0[1-9]|1[0-2])\z"}


def obs_period_indicator(spark: SparkSession, base: str) -> DataFrame:
    """Frequency read from each period string, checked against the declared frequency."""
    obs = load(spark, base, "series_obs").select("series_key", "time_period", "freq").dropDuplicates(["series_key", "time_period"])
    tp = F.col("time_period")
    pf = None
    for code, pattern in PUBLISHED_PERIOD_TEXT.items():
        pf = F.when(tp.rlike(pattern), F.lit(code)) if pf is None else pf.when(tp.rlike(pattern), F.lit(code))
    return obs.select("series_key", "time_period", "freq", pf.alias("period_freq"),
                      F.coalesce(pf == F.col("freq"), F.lit(False)).alias("freq_ok"))


def obs_code_labels(spark: SparkSession, base: str) -> DataFrame:
    """Area and activity labels looked up from the code lists (a join using named components)."""
    latest = latest_from(spark, base, ("dataflow", "ref_area", "activity", "indicator", "obs_value")).select(
        *OBS_IDENTIFIERS, "obs_value")
    codes = load(spark, base, "code_items")

    def labels(codelist: str, name: str, key: str) -> DataFrame:
        return (
            codes.where(F.col("codelist") == codelist)
            .select(F.col("code").alias(key), F.col("label").alias(name))
            .dropDuplicates([key])
        )

    out = latest.join(labels("CL_AREA", "area_label", "ref_area"), "ref_area", "left").join(
        labels("CL_ACTIVITY", "activity_label", "activity"), "activity", "left"
    )
    return out.select(*OBS_IDENTIFIERS, "obs_value", "area_label", "activity_label")


# --------------------------------------------------------------------------- dataset arithmetic


def obs_export_share(spark: SparkSession, base: str) -> DataFrame:
    """EXP / TURN of every cell that has both; null for a zero turnover."""
    cells = cell_table(spark, base, ("EXP", "TURN")).where("has_EXP and has_TURN")
    return cells.select(*CELL, F.try_divide("EXP", "TURN").alias("obs_value"))


def _in_units(ds: DataFrame) -> DataFrame:
    return ds.withColumn("obs_value", (F.col("obs_value") * F.pow(F.lit(10.0), F.col("unit_mult"))).cast("double"))


def obs_scale_units(spark: SparkSession, base: str) -> DataFrame:
    """Every current observation expressed in units (times ten to its multiplier)."""
    latest = latest_from(spark, base, ("dataflow", "ref_area", "activity", "indicator", "obs_value", "unit_mult"))
    ds = latest.select(
        *[as_role(F.col(c), c, IDENTIFIER) for c in ("dataflow", "ref_area", "activity", "time_period", "indicator")],
        as_role(F.col("obs_value"), "obs_value", MEASURE),
        as_role(F.pow(F.lit(10.0), F.col("unit_mult")), "_scale", ATTRIBUTE),
    )
    return map_measures(ds, lambda m: m * F.col("_scale"), "double")


def obs_compare_threshold(spark: SparkSession, base: str, threshold: float = LARGE_TURNOVER) -> DataFrame:
    """Does turnover, in units, reach the threshold?"""
    turn = _in_units(indicator_dataset(_cells(spark, base, ["TURN"], ("unit_mult",)), "TURN", {"unit_mult": ATTRIBUTE}))
    return compare(turn.drop("unit_mult"), threshold, ">=")


def obs_boolean_combine(spark: SparkSession, base: str) -> DataFrame:
    """And, or and xor of (EXP > OTH) and (DOM > EXP), three-valued, on cells that have both."""
    t = cell_table(spark, base, ["EXP", "OTH", "DOM"])
    both = t.where(F.col("has_EXP") & F.col("has_OTH") & F.col("has_DOM"))
    a = F.col("EXP") > F.col("OTH")
    b = F.col("DOM") > F.col("EXP")
    return both.select(*CELL, (a & b).alias("and_var"), (a | b).alias("or_var"), (a != b).alias("xor_var"))


def obs_if_turnover_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Reported turnover where its status is usable, else the sum of its components.

    A null status takes the components; a cell whose chosen branch is
    missing is left out.
    """
    t = cell_table(spark, base, ["TURN", "DOM", "EXP", "OTH"], ("obs_status",))
    usable = F.coalesce(F.col("TURN_obs_status").isin(*USABLE_STATUS), F.lit(False))
    parts = F.col("has_DOM") & F.col("has_EXP") & F.col("has_OTH")
    chosen = t.where(F.col("has_TURN") & (usable | parts))
    value = F.when(usable, F.col("TURN")).otherwise(F.col("DOM") + F.col("EXP") + F.col("OTH"))
    return chosen.select(*CELL, value.alias("obs_value"))


def obs_components_check(spark: SparkSession, base: str) -> DataFrame:
    """Turnover must equal domestic plus export plus other revenue (with imbalance)."""
    t = cell_table(spark, base, ["TURN", "DOM", "EXP", "OTH"])
    full = t.where(F.col("has_TURN") & F.col("has_DOM") & F.col("has_EXP") & F.col("has_OTH"))
    both = full.select(
        *[as_role(F.col(c), c, IDENTIFIER) for c in CELL],
        as_role(F.abs(F.col("TURN") - (F.col("DOM") + F.col("EXP") + F.col("OTH"))) <= BALANCE_TOLERANCE, "bool_var", MEASURE),
        as_role(F.col("TURN") - (F.col("DOM") + F.col("EXP") + F.col("OTH")), "imbalance", MEASURE),
    )
    out = check(both, errorcode="E_COMPONENTS", errorlevel=1, imbalance="imbalance", output="all")
    return out.select(*CELL, "bool_var", "imbalance", "errorcode", "errorlevel")


def obs_join_apply_outer(spark: SparkSession, base: str) -> DataFrame:
    """DOM + OTH of every cell that has either, missing parts counted as zero."""
    cells = cell_table(spark, base, ("DOM", "OTH"))
    return cells.select(*CELL, (F.coalesce("DOM", F.lit(0.0)) + F.coalesce("OTH", F.lit(0.0))).alias("obs_value"))


def obs_flows_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Turnover and employment side by side for every cell in either."""
    cells = cell_table(spark, base, ("TURN", "EMP"))
    return cells.select(*CELL, F.col("TURN").alias("turn"), F.col("EMP").alias("emp"))


def obs_three_way_inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Turnover, domestic sales and employment side by side, for cells that have all three.

    One grouping by cell takes the place of two joins.
    """
    cells = cell_table(spark, base, ("TURN", "DOM", "EMP")).where("has_TURN and has_DOM and has_EMP")
    return cells.select(*CELL, F.col("TURN").alias("turn"), F.col("DOM").alias("dom"), F.col("EMP").alias("emp"))


# --------------------------------------------------------------------------- time


def obs_growth_rate(spark: SparkSession, base: str) -> DataFrame:
    """Quarter-on-quarter growth of turnover: each quarter against the previous calendar quarter."""
    latest = latest_from(spark, base, ("dataflow", "freq", "ref_area", "activity", "indicator", "obs_value"),
                         (F.col("freq") == "Q") & (F.col("indicator") == "TURN"))
    turn = indicator_dataset(latest, "TURN", {"freq": ATTRIBUTE})
    ratio = ratio_to_earlier(turn, "time_period", {"Q": 1})
    return ratio.select(*CELL, (F.lit(100.0) * (F.col("obs_value") - 1)).alias("growth_pct"))


def ratio_to_earlier(ds: DataFrame, time: str, lags: Mapping[str, int], freq: str = "freq") -> DataFrame:
    """User-defined operator: each measure divided by its value ``lag`` periods earlier.

    ``lags`` gives the lag in periods for each frequency code (read from the
    ``freq`` component). The earlier value is found with a range frame over
    the month index of the series (the identifiers other than ``time``), so
    a gap is never bridged and there is one shuffle, no self-join. Rows whose
    earlier period is absent are dropped; a null value on either side, or a
    zero divisor, gives null.
    """
    keys = [i for i in identifiers(ds) if i != time]
    # series of several frequencies share the month index, so each frequency has its own window
    w = Window.partitionBy(*[F.col(k) for k in dict.fromkeys([*keys, freq])]).orderBy(period_index(F.col(time)))
    by_months: dict[int, list[str]] = {}
    for code, n in lags.items():
        by_months.setdefault(n * MONTHS_PER_PERIOD[code], []).append(code)
    f = F.col(freq)
    present = None
    earlier: dict[str, Column] = {}
    for months, codes in by_months.items():
        frame = w.rangeBetween(-months, -months)
        hit = f.isin(*codes)
        has = F.count(F.lit(1)).over(frame) > 0
        present = F.when(hit, has) if present is None else present.when(hit, has)
        for m in measures(ds):
            value = F.first(F.col(m)).over(frame)
            earlier[m] = F.when(hit, value) if m not in earlier else earlier[m].when(hit, value)
    out = ds.select(
        *[as_role(F.col(i), i, IDENTIFIER) for i in identifiers(ds)],
        *[as_role(F.try_divide(F.col(m).cast("double"), earlier[m].cast("double")), m, MEASURE) for m in measures(ds)],
        F.coalesce(present, F.lit(False)).alias("_present"),
    )
    return out.where(F.col("_present")).drop("_present")


def obs_year_on_year(spark: SparkSession, base: str) -> DataFrame:
    """Year-on-year ratio of every indicator and frequency (lags 4 'Q', 12 'M', 1 'A')."""
    latest = latest_from(spark, base, ("dataflow", "freq", "ref_area", "activity", "indicator", "obs_value"))
    ds = latest.select(
        *[as_role(F.col(c), c, IDENTIFIER) for c in ("dataflow", "ref_area", "activity", "time_period", "indicator")],
        as_role(F.col("obs_value"), "obs_value", MEASURE),
        F.col("freq"),
    )
    out = ds.transform(lambda d: ratio_to_earlier(d, "time_period", {"Q": 4, "M": 12, "A": 1}))
    return out.select("dataflow", "ref_area", "activity", "time_period", "indicator", F.col("obs_value").alias("yoy"))


def obs_timeshift(spark: SparkSession, base: str) -> DataFrame:
    """Every observation moved forward one period of its own frequency."""
    return timeshift(_series_from(spark, base), "time_period", 1)


def obs_fill_single(spark: SparkSession, base: str) -> DataFrame:
    """Null rows added for periods missing inside each series' own span."""
    return fill_time_series(_series_from(spark, base), "time_period", "single")


def obs_fill_all(spark: SparkSession, base: str) -> DataFrame:
    """Every series filled over the whole span seen for its frequency."""
    return fill_time_series(_series_from(spark, base), "time_period", "all")


def obs_time_agg_annual(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly and monthly series summed to years."""
    rows = latest_from(spark, base, ("obs_value",), F.col("freq").isin("Q", "M"))
    return rows.groupBy("series_key", F.substring("time_period", 1, 4).cast("int").alias("year")).agg(
        F.sum("obs_value").alias("annual_value"), F.count("obs_value").alias("n_periods")
    )


def obs_half_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly and monthly series summed to half-years ('2021-S1'), for half-yearly releases."""
    rows = _series_from(spark, base, ["Q", "M"])
    out = time_agg(rows, "time_period", "S")
    return out.select("series_key", "time_period", "obs_value")


def _ordered(spark: SparkSession, base: str, freqs=None):
    rows = _series_from(spark, base, freqs)
    return rows, Window.partitionBy("series_key").orderBy(period_index(F.col("time_period")))


def obs_moving_average(spark: SparkSession, base: str, points: int = 4) -> DataFrame:
    """Mean of each quarterly series over the current and three preceding observations."""
    rows, w = _ordered(spark, base, ["Q"])
    return rows.select("series_key", "time_period", F.avg("obs_value").over(w.rowsBetween(-(points - 1), 0)).alias("ma4"))


def obs_range_window(spark: SparkSession, base: str, months: int = 3) -> DataFrame:
    """Rolling three-calendar-month sum of monthly series (a range frame, not rows)."""
    rows, w = _ordered(spark, base, ["M"])
    return rows.select("series_key", "time_period", F.sum("obs_value").over(w.rangeBetween(-(months - 1), 0)).alias("sum3"))


def obs_first_last(spark: SparkSession, base: str) -> DataFrame:
    """First and last value of each series on every observation."""
    rows, w = _ordered(spark, base)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        "series_key", "time_period",
        F.first("obs_value", ignorenulls=False).over(whole).alias("first_value"),
        F.last("obs_value", ignorenulls=False).over(whole).alias("last_value"),
    )


def obs_lag_lead(spark: SparkSession, base: str) -> DataFrame:
    """Previous and next observation's value within each series."""
    rows, w = _ordered(spark, base)
    return rows.select("series_key", "time_period", F.lag("obs_value").over(w).alias("prev_value"),
                       F.lead("obs_value").over(w).alias("next_value"))


def obs_flow_to_stock(spark: SparkSession, base: str) -> DataFrame:
    """Running total of every series."""
    out = flow_to_stock(_series_from(spark, base), "time_period")
    return out.select("series_key", "time_period", F.col("obs_value").alias("stock"))


def obs_seasonal_adjustment(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal factor and seasonally adjusted value of every quarterly and monthly observation."""
    return seasonal_adjustment(_series_from(spark, base, ["Q", "M"]), "time_period")


def obs_stock_to_flow(spark: SparkSession, base: str) -> DataFrame:
    """Change from the previous observation; the first keeps its value."""
    out = stock_to_flow(_series_from(spark, base), "time_period")
    return out.select("series_key", "time_period", F.col("obs_value").alias("flow"))


def obs_ratio_to_report(spark: SparkSession, base: str) -> DataFrame:
    """Each region's share of the sum over the twelve lowest-level regions."""
    cols = ("dataflow", "ref_area", "activity", "indicator", "obs_value")
    rows = latest_from(spark, base, cols, F.col("ref_area").isin(*REGIONS)).select(*OBS_IDENTIFIERS, "obs_value")
    ds = set_roles(rows, identifiers=OBS_IDENTIFIERS, measures=["obs_value"])
    out = ratio_to_report(ds, ["dataflow", "activity", "indicator", "time_period"], small=True)  # a row per region
    return out.select(*OBS_IDENTIFIERS, F.col("obs_value").alias("share"))


# --------------------------------------------------------------------------- hierarchies


_HIER_COLUMNS = ("dataflow", "ref_area", "activity", "indicator", "obs_value")


def _hier_input(latest: DataFrame) -> DataFrame:
    return set_roles(latest.select(*OBS_IDENTIFIERS, "obs_value"), identifiers=OBS_IDENTIFIERS, measures=["obs_value"])


def obs_area_hierarchy_check(spark: SparkSession, base: str) -> DataFrame:
    """Area hierarchy check, non_null mode, every evaluated rule with its outcome."""
    rules = load_hierarchy(load(spark, base, "hierarchy_rules"), "HR_AREA")
    latest = latest_from(spark, base, _HIER_COLUMNS, F.col("ref_area").isin(*ruleset_codes(rules)))
    out = check_hierarchy(_hier_input(latest), rules, "ref_area", mode="non_null", output="all",
                          tolerance=BALANCE_TOLERANCE)
    return out.select("dataflow", "activity", "indicator", "time_period", "ruleid", "bool_var", "imbalance",
                      "errorcode", "errorlevel")


def obs_area_hierarchy_always_zero(spark: SparkSession, base: str) -> DataFrame:
    """Area hierarchy check in always_zero mode: every rule for every group, missing codes counted as 0."""
    rules = load_hierarchy(load(spark, base, "hierarchy_rules"), "HR_AREA")
    latest = latest_from(spark, base, _HIER_COLUMNS)  # groups without any code of the ruleset are checked as well
    out = check_hierarchy(_hier_input(latest), rules, "ref_area", mode="always_zero", output="all",
                          tolerance=BALANCE_TOLERANCE)
    return out.select("dataflow", "activity", "indicator", "time_period", "ruleid", "bool_var", "imbalance",
                      "errorcode", "errorlevel")


def obs_activity_hierarchy_invalid(spark: SparkSession, base: str) -> DataFrame:
    """Activity hierarchy check, partial_zero mode, failing rules only."""
    rules = load_hierarchy(load(spark, base, "hierarchy_rules"), "HR_ACTIVITY")
    latest = latest_from(spark, base, _HIER_COLUMNS, F.col("activity").isin(*ruleset_codes(rules)))
    out = check_hierarchy(_hier_input(latest), rules, "activity", mode="partial_zero",
                          output="invalid", tolerance=BALANCE_TOLERANCE)
    return out.select("dataflow", "ref_area", "indicator", "time_period", "ruleid", "imbalance", "errorcode", "errorlevel")


def obs_area_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Macro-region, national and mainland totals computed level by level from regional data."""
    latest = latest_from(spark, base, _HIER_COLUMNS, F.col("ref_area").isin(*REGIONS, EXTRA_REGIO))
    rules = load_hierarchy(load(spark, base, "hierarchy_rules"), "HR_AREA")
    out = hierarchy(_hier_input(latest), rules, "ref_area", mode="non_null")
    return out.select("dataflow", "ref_area", "activity", "indicator", "time_period", "obs_value")



def obs_rebuild_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Every area and activity aggregate rebuilt from the lowest-level cells, beside the published value."""
    rules = load(spark, base, "hierarchy_rules")
    rulesets = {"ref_area": load_hierarchy(rules, "HR_AREA"), "activity": load_hierarchy(rules, "HR_ACTIVITY")}
    known = F.col("ref_area").isin(*ruleset_codes(rulesets["ref_area"])) & F.col("activity").isin(*ruleset_codes(rulesets["activity"]))
    out = rebuild_aggregates(_hier_input(latest_from(spark, base, _HIER_COLUMNS, known)), rulesets)
    return out.select(*OBS_IDENTIFIERS, "value_zero", "value_null", "published")
