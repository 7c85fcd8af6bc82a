"""Time-series operators on datasets with one period identifier.

``time`` names the period component (text in its published notation); the
remaining identifiers, or an explicit ``series`` list, define the series. One
dataset may hold years, half-years, quarters, months, weeks and days: periods
of different frequency never meet, even in the same series. Windows are bounded
by the number of periods in one series, never by the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import FREQUENCIES, MONTHS_PER_PERIOD, period_freq, period_in, period_number, period_text, shift_period
from ..roles import IDENTIFIER, MEASURE, StructureError, as_role, col, identifiers, measures, roles
from .aggregates import aggregate_function


def _series(ds: DataFrame, time: str, series: Sequence[str] | None) -> list[str]:
    if series is not None:
        return list(series)
    ids = identifiers(ds)
    if time not in ids:
        raise StructureError(f"{time!r} is not an identifier")
    return [i for i in ids if i != time]


def _apply(ds: DataFrame, exprs) -> DataFrame:
    rr = roles(ds)
    return ds.select(*[as_role(exprs.get(n, col(n)), n, r) for n, r in rr.items()])


def series_window(ds: DataFrame, time: str, series: Sequence[str] | None = None):
    """The periods of one series and frequency in order; text that is not a period comes in a window of its own."""
    keys = _series(ds, time, series)
    return Window.partitionBy(*[col(k) for k in keys], period_freq(col(time))).orderBy(period_number(col(time)), col(time))


def flow_to_stock(ds: DataFrame, time: str, series: Sequence[str] | None = None) -> DataFrame:
    """Running total of each measure per series; null until a non-null value appears."""
    w = series_window(ds, time, series).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _apply(ds, {m: F.sum(col(m)).over(w) for m in measures(ds)})


def stock_to_flow(ds: DataFrame, time: str, series: Sequence[str] | None = None) -> DataFrame:
    """Change from the previous row of the series; the first row keeps its value."""
    w = series_window(ds, time, series)
    first = F.lag(F.lit(1)).over(w).isNull()
    return _apply(ds, {m: F.when(first, col(m)).otherwise(col(m) - F.lag(col(m)).over(w)) for m in measures(ds)})


def timeshift(ds: DataFrame, time: str, n: int) -> DataFrame:
    """Move the period identifier by ``n`` periods of its own frequency."""
    return _apply(ds, {time: shift_period(col(time), n)})


def fill_time_series(ds: DataFrame, time: str, limits: str = "all", series: Sequence[str] | None = None) -> DataFrame:
    """Add rows with null measures for missing periods.

    ``single``: each series from its own first to last period. ``all``: every
    series over the whole span seen for its frequency. Added periods use the
    notation of the row before them. Every input row is kept unchanged, also
    where its period can't be read.
    """
    keys = _series(ds, time, series)
    rr = roles(ds)
    rows = ds.select(F.struct(*[col(c) for c in rr]).alias("_row"), *[col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                     period_freq(col(time)).alias("_freq"), period_number(col(time)).alias("_n"))
    w = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))], "_freq").orderBy("_n")
    n, none = F.col("_n"), F.array().cast("array<bigint>")
    between = lambda low, high: F.when(low <= high, F.sequence(low, high))
    if limits == "single":
        early, late = none, between(n + 1, F.lead("_n").over(w) - 1)
    elif limits == "all":
        # one row per frequency code: bounded by the codes, not by the data
        span = ds.groupBy(period_freq(col(time)).alias("_of")).agg(F.min(period_number(col(time))).alias("_low"), F.max(period_number(col(time))).alias("_high"))
        rows = rows.join(F.broadcast(span), F.expr("_freq = _of"), "left")
        early = F.when(F.lag("_n").over(w).isNull(), between(F.col("_low"), n - 1))
        late = between(n + 1, F.coalesce(F.lead("_n").over(w) - 1, F.col("_high")))
    else:
        raise ValueError("limits must be 'single' or 'all'")
    # the row itself stands for null, and each missing period next to it for its number
    filled = rows.withColumn("_new", F.concat(F.array(F.lit(None).cast("bigint")), F.coalesce(early, none), F.coalesce(late, none)))
    filled = filled.select("_row", "_freq", F.explode("_new").alias("_new"))
    own, is_input = F.col(f"_row.`{time}`"), F.col("_new").isNull()
    text = F.when(own.contains("-"), period_text(F.col("_new"), "_freq")).otherwise(period_text(F.col("_new"), "_freq", False))

    def component(name: str) -> Column:
        value = F.col(f"_row.`{name}`")
        if name == time:
            return F.when(is_input, value).otherwise(text)
        return value if name in keys else F.when(is_input, value)

    return filled.select(*[as_role(component(c), c, r) for c, r in rr.items()])


def time_agg(
    ds: DataFrame, time: str, to_freq: str, fn: str = "sum", series: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate each measure to a coarser frequency ('A', 'S', 'Q', 'M' or 'W').

    Rows of a coarser frequency than the target can't be split up: the job fails
    at the first one. A week counts where its Thursday is. Text that is not a
    period is a period of its own.
    """
    keys = _series(ds, time, series)
    coarser = period_freq(col(time)).isin(*FREQUENCIES[: FREQUENCIES.index(to_freq)])
    refused = F.raise_error(F.concat(F.lit(f"can't aggregate to {to_freq!r}: "), col(time))).cast("string")
    new_time = F.when(coarser, refused).otherwise(F.coalesce(period_in(col(time), to_freq), col(time))).alias(time)
    f = aggregate_function(fn)
    out = ds.groupBy(*[col(k) for k in keys], new_time).agg(*[f(col(m)).alias(m) for m in measures(ds)])
    return out.select(
        *[as_role(col(k), k, IDENTIFIER) for k in keys],
        as_role(col(time), time, IDENTIFIER),
        *[as_role(col(m), m, MEASURE) for m in measures(ds)],
    )


def seasonal_adjustment(ds: DataFrame, time: str, value: str | None = None, series: Sequence[str] | None = None) -> DataFrame:
    """Classical multiplicative factors of half-yearly, quarterly and monthly series, and the values without them.

    The trend of a period is the mean over a year centred on it, in which the
    two outermost periods count half; it needs all of their values. A season's
    raw factor is the mean ratio of value to trend, and factors are scaled to a
    mean of 1. A series in which a season has no ratio has no factors. The
    result has the series, ``time``, ``factor`` and ``adjusted``.
    """
    value = value or measures(ds)[0]
    keys = _series(ds, time, series)
    names = [f"_k{i}" for i in range(len(keys))]
    rows = ds.select(*[col(k).alias(n) for k, n in zip(keys, names)], col(time).alias("_time"), col(value).cast("double").alias("_v"),
                     period_freq(col(time)).alias("_freq"), period_number(col(time)).alias("_n"))
    whole = Window.partitionBy(*names, "_freq")
    v, trend, seasons = F.col("_v"), None, None
    for freq in ("S", "Q", "M"):
        s = 12 // MONTHS_PER_PERIOD[freq]
        year, inner = (whole.orderBy("_n").rangeBetween(-h, h) for h in (s // 2, s // 2 - 1))
        centred = F.when(F.count(v).over(year) == s + 1, (F.sum(v).over(year) + F.sum(v).over(inner)) / (2 * s))
        hit = F.col("_freq") == freq
        trend = F.when(hit, centred) if trend is None else trend.when(hit, centred)
        seasons = F.when(hit, F.lit(s)) if seasons is None else seasons.when(hit, F.lit(s))
    rows = rows.select("*", F.try_divide(v, trend).alias("_ratio"), seasons.alias("_seasons")).withColumn("_season", F.col("_n") % F.col("_seasons"))
    own = Window.partitionBy(*names, "_freq", "_season")
    rows = rows.select("*", F.avg("_ratio").over(own).alias("_raw"), F.count(F.lit(1)).over(own).alias("_rows"))
    # every season counts once, however many rows it has
    complete = F.size(F.collect_set(F.when(F.col("_raw").isNotNull(), F.col("_season"))).over(whole)) == F.col("_seasons")
    mean = F.sum(F.col("_raw") / F.col("_rows")).over(whole) / F.col("_seasons")
    factor = F.when(complete, F.try_divide("_raw", mean))
    return rows.select(
        *[as_role(F.col(n), k, IDENTIFIER) for k, n in zip(keys, names)], as_role(F.col("_time"), time, IDENTIFIER),
        as_role(factor, "factor", MEASURE), as_role(F.try_divide(v, factor), "adjusted", MEASURE),
    )


def period_indicator(ds: DataFrame, period: str, name: str = "period_freq") -> DataFrame:
    """Frequency code of each period string, as a new component."""
    rr = roles(ds)
    return ds.select(*[as_role(col(n), n, r) for n, r in rr.items()], as_role(period_freq(col(period)), name, "measure"))
