"""Analytic (window) functions over datasets.

Every function acts on each measure, partitioned by some identifiers and
ordered by others. The default frame is the whole partition without an
ordering and first row to current row with one. Windows suit partitions with
a natural bound (one time series, one unit's quarters, the regions of one
area); ranking inside groups that may be arbitrarily large goes through
:mod:`.order_stats` instead, which does not put a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..roles import IDENTIFIER, MEASURE, as_role, col, identifiers, measures, roles
from .aggregates import aggregate_function
from .order_stats import null_safe_join, rank_within


def _tie_breakers(ds: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]) -> list[Column]:
    """Identifiers not already partitioning or ordering, so row frames are deterministic under ties."""
    used = set(partition_by) | {o for o in order_by if isinstance(o, str)}
    return [col(i) for i in identifiers(ds) if i not in used]


def window(partition_by: Sequence[str], order_by: Sequence[Column | str] = (), rows=None, range_=None, ties=()):
    w = Window.partitionBy(*[col(p) for p in partition_by])
    if order_by:
        w = w.orderBy(*[col(o) if isinstance(o, str) else o for o in order_by], *(ties if range_ is None else ()))
    if rows is not None:
        lo, hi = rows
        w = w.rowsBetween(Window.unboundedPreceding if lo is None else lo, Window.unboundedFollowing if hi is None else hi)
    elif range_ is not None:
        lo, hi = range_
        w = w.rangeBetween(Window.unboundedPreceding if lo is None else lo, Window.unboundedFollowing if hi is None else hi)
    elif order_by:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return w


def _apply(ds: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    cur = roles(ds)
    out = []
    for n, r in cur.items():
        if n in exprs:
            out.append(as_role(exprs[n], n, r))
        else:
            out.append(as_role(col(n), n, r))
    return ds.select(*out)


def analytic(
    ds: DataFrame,
    fn: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[Column | str] = (),
    rows: tuple | None = None,
    range_: tuple | None = None,
) -> DataFrame:
    """Apply an aggregate (or ``first_value``/``last_value``) over a frame to every measure.

    With a row frame, the remaining identifiers break ties in the ordering.
    """
    w = window(partition_by, order_by, rows, range_, _tie_breakers(ds, partition_by, order_by))
    exprs = {}
    for m in measures(ds):
        c = col(m)
        if fn == "first_value":
            e = F.first(c, ignorenulls=False)
        elif fn == "last_value":
            e = F.last(c, ignorenulls=False)
        elif fn == "median":
            e = F.percentile(c, 0.5)
        else:
            e = aggregate_function(fn)(c)
        exprs[m] = e.over(w)
    return _apply(ds, exprs)


def _ordered_window(ds: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]):
    order = [col(o) if isinstance(o, str) else o for o in order_by]
    return Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*order, *_tie_breakers(ds, partition_by, order_by))


def lag(ds: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], n: int = 1, default=None) -> DataFrame:
    w = _ordered_window(ds, partition_by, order_by)
    return _apply(ds, {m: F.lag(col(m), n, default).over(w) for m in measures(ds)})


def lead(ds: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], n: int = 1, default=None) -> DataFrame:
    w = _ordered_window(ds, partition_by, order_by)
    return _apply(ds, {m: F.lead(col(m), n, default).over(w) for m in measures(ds)})


def rank(ds: DataFrame, partition_by: Sequence[str], value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Rank with gaps after ties as a new measure, safe for very large partitions."""
    out = rank_within(ds, partition_by, value, name, descending)
    rr = roles(ds)
    return out.select(*[as_role(col(c), c, rr[c]) for c in ds.columns], as_role(col(name), name, MEASURE))


def ratio_to_report(ds: DataFrame, partition_by: Sequence[str], small: bool = False) -> DataFrame:
    """Each measure's share of its partition's total; null for a zero or null total.

    Totals come from a grouping (reduced map-side) joined back on the
    partition keys, null keys matching null keys, so a very large partition
    is never gathered into one task; adaptive execution broadcasts the totals
    when they are small and splits skewed join partitions when they are not.
    With ``small``, for partitions of a few rows each, a window adds them up,
    and ``ds`` is computed once.
    """
    ms = measures(ds)
    totals = [F.sum(col(m).cast("double")).alias(f"_total{i}") for i, m in enumerate(ms)]
    if small:
        w = Window.partitionBy(*[col(p) for p in partition_by])
        joined = ds.select("*", *[F.sum(col(m).cast("double")).over(w).alias(f"_total{i}") for i, m in enumerate(ms)])
    elif partition_by:
        sums = ds.groupBy(*[col(p) for p in partition_by]).agg(*totals)
        joined = null_safe_join(ds, sums, list(partition_by))
    else:
        # a single grand total: one row, joined on a constant key
        sums = ds.agg(*totals).withColumn("_all", F.lit(0))
        joined = ds.withColumn("_all", F.lit(0)).join(F.broadcast(sums), "_all")
    return joined.select(
        *[as_role(col(i), i, IDENTIFIER) for i in identifiers(ds)],
        *[as_role(F.try_divide(col(m).cast("double"), F.col(f"_total{i}")), m, MEASURE) for i, m in enumerate(ms)],
    )
