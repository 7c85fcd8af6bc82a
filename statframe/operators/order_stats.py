"""Exact order statistics (rank, median, any quantile) that survive hot groups.

A window over a whole group would sort the group in one task. Here equal
values are counted first, which Spark does before the shuffle, so a frequent
value is one row. The counts of a group are then added up in bands of
neighbouring values: a small table tells how many values lie below each band,
and only the values of one band are put in order together. Nothing is written
or sampled on the way.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from ..roles import col

# Bands per doubling of a number, and the size from which on bands grow with it.
BANDS_PER_DOUBLING = 64
SMALLEST = 2.0**-20


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where a null key matches a null key (a null is its own group)."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    a, b = left.alias("_a"), right.alias("_b")
    cond = reduce(operator.and_, [F.col(f"_a.`{k}`").eqNullSafe(F.col(f"_b.`{k}`")) for k in keys])
    joined = a.join(b, cond, how)
    keep_left = [F.col(f"_a.`{c}`") for c in left.columns]
    if how in ("full", "full_outer", "outer"):
        keep_left = [
            (F.coalesce(F.col(f"_a.`{c}`"), F.col(f"_b.`{c}`")).alias(c) if c in keys else F.col(f"_a.`{c}`"))
            for c in left.columns
        ]
    keep_right = [F.col(f"_b.`{c}`") for c in right.columns if c not in set(keys)]
    return joined.select(*keep_left, *keep_right)


def value_band(value: Column, kind: DataType) -> Column:
    """A whole number that never falls as the value rises; null for null."""
    if isinstance(kind, NumericType):
        size = F.least(F.abs(value.cast("double")), F.lit(1e300))
        band = F.floor(F.log2(1 + size / F.lit(SMALLEST)) * BANDS_PER_DOUBLING)
        return F.when(value < 0, -band).when(value.isNotNull(), band)
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.unix_date(value.cast("date")).cast("long")
    if isinstance(kind, StringType):
        return F.conv(F.rpad(F.hex(F.substring(value.cast("binary"), 1, 4)), 8, "0"), 16, 10).cast("long")
    return F.when(value.isNotNull(), F.lit(0).cast("long"))


def value_counts(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """One row per group and different value, with ``_n`` rows, ``_below`` non-null values under it and ``_nn`` in all.

    Counts of parts of the data add up to those of the whole. A null value
    keeps its row, so that groups without any value are not lost.
    """
    keys = [col(g) for g in group]
    counts = df.groupBy(*keys, col(value)).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_band", value_band(col(value), df.schema[value].dataType))
    filled = F.when(F.col("_band").isNotNull(), F.col("_n")).otherwise(0)
    bands = counts.groupBy(*keys, "_band").agg(F.sum(filled).alias("_m"))
    # a group has a bounded number of bands, whatever its size
    own = Window.partitionBy(*keys)
    under = F.sum("_m").over(own.orderBy(F.col("_band").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1))
    bands = bands.select(*keys, "_band", F.coalesce(under, F.lit(0)).alias("_under"), F.sum("_m").over(own).alias("_nn"))
    placed = null_safe_join(counts, bands, [*group, "_band"])
    inside = Window.partitionBy(*keys, "_band").orderBy(col(value)).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_under") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    return placed.select(*keys, col(value), "_n", below.alias("_below"), "_nn")


def rank_within(df: DataFrame, group: Sequence[str], value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Rank with gaps: 1 plus the number of rows of the group strictly ahead; nulls come last."""
    ahead = F.col("_nn") - F.col("_below") - F.col("_n") if descending else F.col("_below")
    place = F.when(col(value).isNull(), F.col("_nn")).otherwise(ahead) + 1
    ranked = null_safe_join(df, value_counts(df, group, value), [*group, value])
    return ranked.select(*[col(c) for c in df.columns], place.cast("int").alias(name))


def group_quantiles(ds: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Exact quantiles of the non-null values of each group, as doubles named by ``quantiles``.

    Of ``n`` values in order, numbered from 0, the quantile ``q`` lies at place
    ``q * (n - 1)``, between neighbours in proportion. Groups without a value
    have null quantiles.
    """
    counts = value_counts(ds, group, value)
    first, behind = F.col("_below"), F.col("_below") + F.col("_n")
    held = lambda place: (place >= first) & (place < behind) & col(value).isNotNull()
    picks, out = [], []
    for i, (name, q) in enumerate(quantiles.items()):
        place = F.lit(float(q)) * (F.col("_nn") - 1)
        picks += [F.max(F.when(held(F.floor(place)), col(value))).alias(f"_low{i}"), F.max(F.when(held(F.ceil(place)), col(value))).alias(f"_high{i}")]
        picks.append(F.max(place - F.floor(place)).alias(f"_share{i}"))
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        out.append((low.cast("double") + (high - low).cast("double") * F.col(f"_share{i}")).alias(name))
    return counts.groupBy(*[col(g) for g in group]).agg(*picks).select(*[col(g) for g in group], *out)


def group_median(
    ds: DataFrame,
    group: Sequence[str],
    value: str,
    keys: Sequence[Column] | None = None,
    result_type: str = "double",
) -> DataFrame:
    """Exact median of non-null ``value`` per group; null for a group with none.

    ``keys`` are expressions to group by in place of the columns ``group``.
    """
    key_cols = list(keys) if keys is not None else [col(g) for g in group]
    base = ds.select(*[k.alias(g) for k, g in zip(key_cols, group)], col(value).alias("_v"))
    medians = group_quantiles(base, list(group), "_v", {"median": 0.5})
    return medians.withColumn("median", F.col("median").cast(result_type))
