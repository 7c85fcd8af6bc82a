"""Survey returns: typing raw submissions, current returns and their statistics.

Raw returns arrive as text exactly as exported. ``type_returns`` casts them
into typed components once; ``latest_returns`` keeps the current return of
each unit and quarter. Everything else is built on those two, and on their
join with the business register.

Each analysis is a function of ``(spark, base)`` that reads the tables under
the folder ``base`` and returns a lazy DataFrame; the building blocks take
DataFrames, so they can be reused inside jobs and tested on small inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    cast_boolean,
    cast_decimal,
    cast_integer,
    cast_timestamp,
    instr,
    ln,
    match_characters,
    mod,
    null_if_empty,
    period_end,
    period_index,
    period_start,
    sqrt,
    strip,
    trunc_to,
)
from ..functions.scalar import DIGITS_TEXT
from ..operators import (
    DatapointRule,
    aggr,
    check_datapoint,
    exists_in,
    group_median,
    group_quantiles,
    null_safe_join,
    rank_within,
    unpivot,
)
from ..roles import ATTRIBUTE, IDENTIFIER, MEASURE, as_role, set_roles
from .tables import load

# Returns are late when received more than this many days after the quarter's last day.
LATE_AFTER_DAYS = 30

# Lowest-level regions and the extra-regional territory of the area code list.
REGIONS = ("M1A", "M1B", "M1C", "M2A", "M2B", "M2C", "M3A", "M3B", "M3C", "M4A", "M4B", "M4C")
EXTRA_REGIO = "XTR"

QUARTER_TEXT = r"^[0-9]{4}Q[1-4]\z"

LATEST_COLUMNS = ("return_id", "unit_id", "period", "turnover", "exports", "employees", "active", "received_at")


# --------------------------------------------------------------------------- typing


def typed_components() -> list[Column]:
    """The typed components of raw text returns; unparseable values become null.

    Outer white space is removed first. Periods are normalised to 'yyyyQn'
    (upper case, without '-' or spaces) and kept only if valid; decimals need
    a point and at most two places; integers are digits only.
    """
    p = F.translate(F.upper(strip("period")), "- \t", "")
    roles_ = {
        "return_id": (F.col("return_id"), IDENTIFIER),
        "unit_id": (cast_integer("unit_id", DIGITS_TEXT), ATTRIBUTE),
        "reporter_id": (F.col("reporter_id"), ATTRIBUTE),
        "period": (F.when(p.rlike(QUARTER_TEXT), p), ATTRIBUTE),
        "region_code": (null_if_empty(F.upper(strip("region_code"))), ATTRIBUTE),
        "activity_code": (null_if_empty(F.upper(strip("activity_code"))), ATTRIBUTE),
        "turnover": (cast_decimal("turnover"), MEASURE),
        "exports": (cast_decimal("exports"), MEASURE),
        "employees": (cast_integer("employees"), MEASURE),
        "active": (cast_boolean("active_flag"), ATTRIBUTE),
        "received_at": (cast_timestamp("received_at"), ATTRIBUTE),
        "comment": (F.col("comment"), ATTRIBUTE),
    }
    return [as_role(e, n, r) for n, (e, r) in roles_.items()]


def type_returns(raw: DataFrame) -> DataFrame:
    """Cast raw text returns to ``typed_components``, one row per input row."""
    return raw.select(*typed_components())


PAYLOAD = ("turnover", "exports", "employees", "active")


def latest_returns(typed: DataFrame, payload=PAYLOAD) -> DataFrame:
    """The current return of each (unit_id, period).

    Latest ``received_at`` wins (a null counts as earliest), then the greatest
    ``return_id``. Written as one grouped ``max`` over an ordering struct, so
    Spark reduces each key on the map side and a unit's resubmissions never
    need a sort of the whole group; repeated identical rows collapse for free.
    ``payload`` lists the components carried along, so unused raw columns are
    never parsed.
    """
    payload = [c for c in PAYLOAD if c in payload]
    order = F.struct(
        F.col("received_at").isNotNull().alias("has_time"),
        F.col("received_at"),
        F.col("return_id"),
        *[F.col(c) for c in payload],
    )
    best = (
        typed.where(F.col("unit_id").isNotNull() & F.col("period").isNotNull())
        .groupBy("unit_id", "period")
        .agg(F.max(order).alias("_b"))
    )
    role = {"turnover": MEASURE, "exports": MEASURE, "employees": MEASURE, "active": ATTRIBUTE}
    out = {
        "return_id": (F.col("_b.return_id"), ATTRIBUTE),
        "unit_id": (F.col("unit_id"), IDENTIFIER),
        "period": (F.col("period"), IDENTIFIER),
        **{c: (F.col(f"_b.{c}"), role[c]) for c in payload},
        "received_at": (F.col("_b.received_at"), ATTRIBUTE),
    }
    return best.select(*[as_role(e, n, r) for n, (e, r) in out.items()])


def distinct_returns(typed: DataFrame) -> DataFrame:
    """One row per return_id (rows loaded twice are identical copies)."""
    return typed.dropDuplicates(["return_id"])


def register_inner(latest: DataFrame, register: DataFrame) -> DataFrame:
    """Current returns with register attributes, for units in the register."""
    reg = register.select(
        "unit_id", F.col("employees").alias("reg_employees"), "region_code", "activity_code", "size_class", "enterprise_id"
    )
    j = latest.select("unit_id", "period", "turnover", "employees").join(reg, "unit_id")
    cols = {
        "unit_id": IDENTIFIER, "period": IDENTIFIER, "turnover": MEASURE, "employees": MEASURE,
        "reg_employees": ATTRIBUTE, "region_code": ATTRIBUTE, "activity_code": ATTRIBUTE,
        "size_class": ATTRIBUTE, "enterprise_id": ATTRIBUTE,
    }
    return j.select(*[as_role(F.col(n), n, r) for n, r in cols.items()])


def register_left(latest: DataFrame, register: DataFrame) -> DataFrame:
    """Every current return, with register attributes where the unit is known."""
    reg = register.select("unit_id", "region_code", "activity_code", "size_class", "enterprise_id")
    j = latest.select("unit_id", "period", "turnover", "employees").join(reg, "unit_id", "left")
    cols = {
        "unit_id": IDENTIFIER, "period": IDENTIFIER, "turnover": MEASURE, "employees": MEASURE,
        "region_code": ATTRIBUTE, "activity_code": ATTRIBUTE, "size_class": ATTRIBUTE, "enterprise_id": ATTRIBUTE,
    }
    return j.select(*[as_role(F.col(n), n, r) for n, r in cols.items()])


# --------------------------------------------------------------------------- loaders


def typed_from(spark: SparkSession, base: str) -> DataFrame:
    return type_returns(load(spark, base, "unit_returns"))


def latest_from(spark: SparkSession, base: str, payload=PAYLOAD) -> DataFrame:
    return latest_returns(typed_from(spark, base), payload)


def inner_from(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_from(spark, base, ("turnover", "employees"))
    return register_inner(latest, load(spark, base, "business_register"))


# --------------------------------------------------------------------------- queries


def returns_typed(spark: SparkSession, base: str) -> DataFrame:
    """Raw returns cast to typed components, one row per input row."""
    return typed_from(spark, base)


def returns_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current return per unit and quarter; resubmissions replace earlier ones."""
    return latest_from(spark, base)


def returns_register_inner(spark: SparkSession, base: str) -> DataFrame:
    """Current returns joined with the register on the unit identifier."""
    return inner_from(spark, base)


def returns_register_left(spark: SparkSession, base: str) -> DataFrame:
    """Every current return with register attributes where known."""
    return register_left(latest_from(spark, base, ("turnover", "employees")), load(spark, base, "business_register"))


def returns_unit_exists(spark: SparkSession, base: str) -> DataFrame:
    """Flag every current return by whether its unit is in the register."""
    latest = latest_from(spark, base, ()).select("unit_id", "period")
    reg = set_roles(load(spark, base, "business_register").select("unit_id"), identifiers=["unit_id"])
    return exists_in(latest, reg, retain="all", using=["unit_id"])


def returns_unregistered_units(spark: SparkSession, base: str) -> DataFrame:
    """Current returns whose unit is not in the register snapshot (exists-in, false rows only)."""
    latest = latest_from(spark, base, ("turnover",)).select("unit_id", "period", "turnover")
    reg = set_roles(load(spark, base, "business_register").select("unit_id"), identifiers=["unit_id"])
    flagged = exists_in(latest.select("unit_id", "period"), reg, retain="false", using=["unit_id"])
    return latest.join(flagged.select("unit_id", "period"), ["unit_id", "period"], "left_semi")


def returns_totals_by_stratum(spark: SparkSession, base: str) -> DataFrame:
    """Counts, sum, mean, minimum and maximum of turnover per region, activity and quarter."""
    t = F.col("turnover")
    return aggr(
        inner_from(spark, base),
        {
            "n_rows": F.count(F.lit(1)),
            "n_turnover": F.count(t),
            "sum_turnover": F.sum(t).cast("decimal(38,2)"),
            "avg_turnover": F.avg(t).cast("double"),
            "min_turnover": F.min(t),
            "max_turnover": F.max(t),
        },
        by=["region_code", "activity_code", "period"],
    )


def returns_group_except_period(spark: SparkSession, base: str) -> DataFrame:
    """Each unit's totals over all quarters (group by every identifier but period)."""
    return aggr(
        latest_from(spark, base, ("turnover", "employees")),
        {
            "sum_turnover": F.sum("turnover").cast("decimal(38,2)"),
            "sum_employees": F.sum("employees").cast("bigint"),
            "n_periods": F.count(F.lit(1)),
        },
        exclude=["period"],
    )


def returns_quarter_to_year(spark: SparkSession, base: str) -> DataFrame:
    """Each unit's turnover per year: the quarter identifier converted to its year."""
    return aggr(
        latest_from(spark, base, ("turnover",)),
        {"sum_turnover": F.sum("turnover").cast("decimal(38,2)"), "n_quarters": F.count(F.lit(1))},
        convert={"period": F.substring("period", 1, 4).cast("int")},
    ).withColumnRenamed("period", "year")


def returns_cells_min_units(spark: SparkSession, base: str, min_units: int = 3) -> DataFrame:
    """Cells with at least ``min_units`` units reporting turnover (a having filter)."""
    reported = F.col("turnover").isNotNull()
    # (unit_id, period) is the key of current returns, so counting rows counts units
    n_units = F.count(F.when(reported, F.col("unit_id")))
    return aggr(
        inner_from(spark, base),
        {"n_units": n_units, "sum_turnover": F.sum("turnover").cast("decimal(38,2)")},
        by=["region_code", "activity_code", "period"],
        having=n_units >= min_units,
    )


def returns_median_by_stratum(spark: SparkSession, base: str) -> DataFrame:
    """Exact median turnover per region and quarter."""
    med = group_median(inner_from(spark, base), ["region_code", "period"], "turnover")
    return med.withColumnRenamed("median", "median_turnover")


def returns_dispersion_by_stratum(spark: SparkSession, base: str) -> DataFrame:
    """Population and sample standard deviation and variance of turnover per region and quarter."""
    t = F.col("turnover").cast("double")
    return aggr(
        inner_from(spark, base),
        {
            "stddev_pop": F.stddev_pop(t),
            "stddev_samp": F.stddev_samp(t),
            "var_pop": F.var_pop(t),
            "var_samp": F.var_samp(t),
        },
        by=["region_code", "period"],
    )


def returns_approx_median(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median turnover per region and quarter (rank error about n / accuracy)."""
    t = F.col("turnover").cast("double")
    return aggr(
        inner_from(spark, base),
        {"approx_median": F.percentile_approx(t, 0.5, accuracy), "n_turnover": F.count(t)},
        by=["region_code", "period"],
    )


def returns_approx_distinct_units(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct units per reporter (HyperLogLog++, merged map-side)."""
    return (
        typed_from(spark, base)
        .groupBy("reporter_id")
        .agg(F.approx_count_distinct("unit_id", rsd).alias("approx_units"), F.count(F.lit(1)).alias("n_rows"))
    )


def _days_after(period, received_at):
    return F.datediff(F.to_date(received_at), period_end(period, F.lit("Q")))


def reporter_workload(spark: SparkSession, base: str) -> DataFrame:
    """Distinct returns, distinct units and the share filed late, per reporter."""
    d = distinct_returns(typed_from(spark, base))
    both = F.col("period").isNotNull() & F.col("received_at").isNotNull()
    late = both & (_days_after(F.col("period"), F.col("received_at")) > LATE_AFTER_DAYS)
    return d.groupBy("reporter_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.count_distinct("unit_id").alias("n_units"),
        F.try_divide(F.sum(late.cast("int")).cast("double"), F.sum(both.cast("int")).cast("double")).alias("late_share"),
    )


def late_returns_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Returns per quarter, how many came after the deadline, and the latest one's delay."""
    d = distinct_returns(typed_from(spark, base).where(F.col("period").isNotNull() & F.col("received_at").isNotNull()))
    days = _days_after(F.col("period"), F.col("received_at"))
    return d.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.sum((days > LATE_AFTER_DAYS).cast("long")).alias("n_late"),
        F.max(days).cast("int").alias("max_days_after"),
    )


def returns_weekly_intake(spark: SparkSession, base: str) -> DataFrame:
    """Returns received per region and ISO week, without gaps, beside the week before and 52 weeks earlier.

    Each region's weeks are held as one map, bounded by the calendar, so gaps
    and earlier weeks are looked up without joins.
    """
    received = distinct_returns(typed_from(spark, base).where(F.col("received_at").isNotNull()))
    day = F.to_date("received_at")
    monday = F.date_sub(day, F.weekday(day)).alias("monday")
    weekly = received.groupBy("region_code", monday).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(day).cast("int").alias("days")
    )
    regions = weekly.groupBy("region_code").agg(
        F.map_from_entries(F.collect_list(F.struct("monday", F.struct("n", "days")))).alias("weeks"),
        F.min("monday").alias("low"),
        F.max("monday").alias("high"),
    )
    everywhere = Window.partitionBy()  # one row per region
    spans = regions.select("region_code", "weeks", F.min("low").over(everywhere).alias("low"), F.max("high").over(everywhere).alias("high"))
    grid = spans.select("region_code", "weeks", "low", F.explode(F.expr("sequence(low, high, interval 7 days)")).alias("monday"))

    def received_in(weeks_ago: int, field: str = "n"):
        at = F.date_sub("monday", 7 * weeks_ago)
        return F.when(at >= F.col("low"), F.coalesce(F.try_element_at("weeks", at)[field], F.lit(0)))

    iso_year = F.year(F.date_add("monday", 3)).cast("string")
    return grid.select(
        "region_code",
        F.concat(iso_year, F.lit("-W"), F.lpad(F.weekofyear("monday").cast("string"), 2, "0")).alias("week"),
        received_in(0).alias("n_returns"),
        (7 - received_in(0, "days")).alias("n_empty_days"),
        received_in(1).alias("prev_week"),
        received_in(52).alias("year_ago"),
    )


def returns_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """(unit_id, period) values that are null or carried by two or more returns."""
    typed = typed_from(spark, base)
    g = typed.groupBy("unit_id", "period").agg(
        F.count_distinct("return_id").alias("n_returns"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.where(F.col("unit_id").isNull() | F.col("period").isNull() | (F.col("n_returns") >= 2))


def returns_unpivot_measures(spark: SparkSession, base: str) -> DataFrame:
    """The three measures of current returns as rows under a ``measure`` identifier."""
    latest = latest_from(spark, base, ("turnover", "exports", "employees"))
    latest = latest.select("unit_id", "period", "turnover", "exports", "employees")
    cast = latest.select(
        "unit_id", "period", *[F.col(m).try_cast("decimal(20,2)").alias(m) for m in ("turnover", "exports", "employees")]
    )
    cast = set_roles(cast, identifiers=["unit_id", "period"], measures=["turnover", "exports", "employees"])
    return unpivot(cast, "measure", "value")


def _panel(spark: SparkSession, base: str, first: str, second: str, hit: Column) -> DataFrame:
    """Units whose returns for two quarters (``early``, ``late``; null without one) are a ``hit``; the earlier one counts.

    Both quarters come from one scan, and a unit is one row by then, so no two sets have to be joined.
    """
    latest = latest_from(spark, base, ("turnover", "employees")).where(F.col("period").isin(first, second))
    of = lambda period: F.max(F.when(F.col("period") == period, F.struct("turnover", "employees")))
    units = latest.groupBy("unit_id").agg(of(first).alias("early"), of(second).alias("late")).where(hit)
    rows = units.select("unit_id", F.coalesce("early", "late").alias("_row")).select("unit_id", "_row.turnover", "_row.employees")
    return set_roles(rows, identifiers=["unit_id"], measures=["turnover", "employees"])


def returns_panel_union(spark: SparkSession, base: str, first: str = "2023Q4", second: str = "2024Q1") -> DataFrame:
    """Units reporting in either quarter; the earlier quarter wins a conflict."""
    return _panel(spark, base, first, second, F.lit(True))


def returns_panel_intersect(spark: SparkSession, base: str, first: str = "2023Q4", second: str = "2024Q1") -> DataFrame:
    """Units reporting in both quarters, with the earlier quarter's values."""
    return _panel(spark, base, first, second, F.expr("early is not null and late is not null"))


def returns_panel_diff(spark: SparkSession, base: str, first: str = "2023Q4", second: str = "2024Q1") -> DataFrame:
    """Units reporting in the first quarter but not the second."""
    return _panel(spark, base, first, second, F.expr("late is null"))


def returns_panel_symdiff(spark: SparkSession, base: str, first: str = "2023Q4", second: str = "2024Q1") -> DataFrame:
    """Units reporting in exactly one of the two quarters."""
    return _panel(spark, base, first, second, F.expr("early is null or late is null"))


def returns_code_list_check(spark: SparkSession, base: str) -> DataFrame:
    """Returns whose area or activity code is not valid for the return's quarter.

    A code is valid when the code list has it with a validity span covering
    the whole quarter. The code list is small; adaptive execution broadcasts
    it once its size is measured.
    """
    typed = typed_from(spark, base).where(F.col("period").isNotNull())
    rows = typed.select(
        "return_id", "region_code", "activity_code",
        period_start(F.col("period")).alias("_qs"), period_end(F.col("period"), F.lit("Q")).alias("_qe"),
    )
    codes = load(spark, base, "code_items")

    def flag(df: DataFrame, codelist: str, component: str, name: str) -> DataFrame:
        cl = codes.where(F.col("codelist") == codelist).select(
            F.col("code").alias(f"_{name}_code"), F.col("valid_from").alias(f"_{name}_from"),
            F.col("valid_to").alias(f"_{name}_to"),
        ).dropDuplicates([f"_{name}_code"])
        j = df.join(cl, F.col(component) == F.col(f"_{name}_code"), "left")
        ok = (
            F.col(f"_{name}_code").isNotNull()
            & (F.col(f"_{name}_from") <= F.col("_qs"))
            & (F.col(f"_{name}_to").isNull() | (F.col(f"_{name}_to") >= F.col("_qe")))
        )
        return j.withColumn(name, F.coalesce(ok, F.lit(False))).drop(f"_{name}_code", f"_{name}_from", f"_{name}_to")

    checked = flag(flag(rows, "CL_AREA", "region_code", "region_ok"), "CL_ACTIVITY", "activity_code", "activity_ok")
    return checked.where(~F.col("region_ok") | ~F.col("activity_ok")).select("return_id", "region_ok", "activity_ok")


def returns_code_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Trim, case, substring, replace and length on the raw code fields."""
    raw = load(spark, base, "unit_returns")
    region = null_if_empty(F.upper(F.trim("region_code")))
    act = F.upper(F.trim("activity_code"))
    return raw.select(
        "return_id",
        region.alias("region_norm"),
        F.substring(region, 1, 2).alias("macro_region"),
        null_if_empty(F.substring(act, 1, 1)).alias("section"),
        F.replace(F.upper(F.trim("period")), F.lit("-"), F.lit("")).alias("period_norm"),
        F.length(F.trim("activity_code")).cast("int").alias("activity_len"),
    )


def returns_text_checks(spark: SparkSession, base: str) -> DataFrame:
    """Pattern matches and occurrence positions on the raw text fields."""
    raw = load(spark, base, "unit_returns")
    c = F.col("comment")
    return raw.select(
        "return_id",
        match_characters(F.trim("unit_id"), "[0-9]{12}").alias("unit_id_ok"),
        match_characters("period", "[0-9]{4}Q[1-4]").alias("period_ok"),
        F.length(c).cast("int").alias("comment_chars"),
        F.when(c.isNotNull(), instr(c, ";", 1, 2)).cast("int").alias("second_semicolon"),
    )


def returns_numeric_functions(spark: SparkSession, base: str) -> DataFrame:
    """Rounding, magnitude, power and logarithm functions on current returns."""
    latest = latest_from(spark, base, ("turnover", "employees"))
    t = F.col("turnover") / F.lit(1000)
    e = F.col("employees")
    return latest.select(
        "unit_id",
        "period",
        F.round(t, 1).cast("decimal(20,1)").alias("turnover_k"),
        trunc_to(t, 1).cast("decimal(20,1)").alias("trunc_k"),
        F.ceil(t).cast("bigint").alias("ceil_k"),
        F.floor(t).cast("bigint").alias("floor_k"),
        F.abs("turnover").alias("abs_turnover"),
        ln(F.col("turnover")).alias("ln_turnover"),
        sqrt(e).alias("sqrt_employees"),
        F.pow(e.cast("double"), 2).alias("emp_squared"),
        F.try_mod(e, F.lit(10)).cast("bigint").alias("emp_mod"),
    )


def returns_conditional_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Null tests, defaults, ranges, list membership and conditionals on typed returns."""
    typed = typed_from(spark, base)
    e = F.col("employees")
    band = (
        F.when(e.between(0, 9), F.lit("small"))
        .when(e.between(10, 249), F.lit("medium"))
        .when(e >= 250, F.lit("large"))
    )
    return typed.select(
        "return_id",
        F.coalesce(F.col("exports"), F.lit(0).cast("decimal(20,2)")).alias("exports_or_zero"),
        F.col("turnover").isNull().alias("turnover_missing"),
        band.alias("size_band"),
        F.col("region_code").isin(*REGIONS, EXTRA_REGIO).alias("region_known"),
        (F.col("exports") <= F.col("turnover")).alias("exports_ok"),
    )


def returns_date_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Quarter start and end from the period code, received date and days elapsed."""
    typed = typed_from(spark, base).where(F.col("period").isNotNull())
    start = period_start(F.col("period"))
    end = period_end(F.col("period"), F.lit("Q"))
    received = F.to_date("received_at")
    return typed.select(
        "return_id",
        start.alias("period_start"),
        end.alias("period_end"),
        received.alias("received_date"),
        F.datediff(received, end).cast("int").alias("days_after"),
        F.date_format(start, "yyyy-MM").alias("start_text"),
    )


# Data-point ruleset for current returns, in order.
def returns_ruleset() -> list[DatapointRule]:
    t, x, e, a = F.col("turnover"), F.col("exports"), F.col("employees"), F.col("active")
    return [
        DatapointRule("R1", t >= 0, "E_NEG_TURNOVER", 1),
        DatapointRule("R2", x <= t, "E_EXPORTS_GT_TURNOVER", 1),
        DatapointRule("R3", t >= 1_000_000, "W_SMALL_TURNOVER", 2, when=e >= 250),
        DatapointRule("R4", t == 0, "W_INACTIVE_TURNOVER", 2, when=a == F.lit(False)),
    ]


def _validation_input(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_from(spark, base, ("turnover", "exports", "employees", "active"))
    # 'active' is used by a rule, so it takes part as a measure
    return latest.select(
        as_role(F.col("unit_id"), "unit_id", IDENTIFIER),
        as_role(F.col("period"), "period", IDENTIFIER),
        as_role(F.col("turnover"), "turnover", MEASURE),
        as_role(F.col("exports"), "exports", MEASURE),
        as_role(F.col("employees"), "employees", MEASURE),
        as_role(F.col("active"), "active", MEASURE),
    )


def returns_datapoint_invalid(spark: SparkSession, base: str) -> DataFrame:
    """Failing (return, rule) pairs with the return's measures and error codes."""
    out = check_datapoint(_validation_input(spark, base), returns_ruleset(), output="invalid")
    return out.select("unit_id", "period", "ruleid", "turnover", "exports", "employees", "errorcode", "errorlevel")


def returns_datapoint_all(spark: SparkSession, base: str) -> DataFrame:
    """Every current return and rule with its outcome."""
    return check_datapoint(_validation_input(spark, base), returns_ruleset(), output="all")


def _rankable(spark: SparkSession, base: str) -> DataFrame:
    inner = inner_from(spark, base).where(F.col("turnover").isNotNull() & F.col("region_code").isNotNull())
    return inner.select("unit_id", "period", "region_code", "turnover")


def returns_rank_units(spark: SparkSession, base: str) -> DataFrame:
    """Units ranked by turnover within region and quarter, with gaps after ties."""
    return rank_within(_rankable(spark, base), ["region_code", "period"], "turnover", "rank", descending=True)


def returns_top_units(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` largest units by turnover per region and quarter, keeping boundary ties.

    With a limit on the rank, Spark cuts each group before the shuffle.
    """
    order = Window.partitionBy("region_code", "period").orderBy(F.col("turnover").desc())
    return _rankable(spark, base).withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)


def returns_dataset_mod(spark: SparkSession, base: str) -> DataFrame:
    """Employees of current returns modulo 12, and modulo 0, which gives null."""
    latest = latest_from(spark, base, ("employees",))
    return latest.select("unit_id", "period", mod("employees", F.lit(12).cast("bigint")).alias("mod_12"), mod("employees", F.lit(0).cast("bigint")).alias("mod_0"))


def returns_year_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each unit's quarterly turnover, restarting every year.

    The window holds one unit's quarters of one year, at most four rows.
    """
    latest = latest_from(spark, base, ("turnover",))
    w = (
        Window.partitionBy("unit_id", F.substring("period", 1, 4))
        .orderBy(period_index(F.col("period")))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return latest.select("unit_id", "period", F.sum("turnover").over(w).cast("decimal(38,2)").alias("ytd_turnover"))



def returns_outlier_review(spark: SparkSession, base: str, fences: float = 3.0) -> DataFrame:
    """Current returns whose turnover changed far more than is usual in their activity section and quarter.

    A change is the logarithm of turnover over that of the unit's quarter before
    with any; the usual range is that between the quartiles, widened by
    ``fences`` times its width on either side.
    """
    rows = inner_from(spark, base).where(F.col("turnover") > 0)
    earlier = F.lag("turnover").over(Window.partitionBy("unit_id").orderBy("period"))
    section = F.upper(F.substring("activity_code", 1, 1)).alias("section")
    rows = rows.select("unit_id", "period", section, "turnover", earlier.alias("previous")).where(F.col("previous").isNotNull())
    rows = rows.withColumn("change", ln(F.col("turnover").cast("double") / F.col("previous").cast("double")))
    usual = group_quantiles(rows, ["section", "period"], "change", {"q1": 0.25, "q3": 0.75})
    margin = F.lit(fences) * (F.col("q3") - F.col("q1"))
    far = (F.col("change") < F.col("q1") - margin) | (F.col("change") > F.col("q3") + margin)
    return null_safe_join(rows, usual, ["section", "period"]).where(far).select(*rows.columns)
