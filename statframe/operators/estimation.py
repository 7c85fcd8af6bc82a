"""Statistics from samples, and cells that may be published."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..roles import col
from .order_stats import null_safe_join


def estimate_totals(frame: DataFrame, value: str, by: Sequence[str], strata: Sequence[str]) -> DataFrame:
    """Totals for the whole frame from the units of each stratum that responded.

    ``frame`` has one row per unit; ``value`` is null where it didn't respond.
    ``strata`` divide the groups ``by`` further. Every responding unit stands for
    all of its stratum. ``n_uncovered`` counts the units of strata without any
    response, which the estimate leaves out. The standard error is null where a
    stratum has fewer than two responses, since its variance is not known.

    A stratum is reduced to its count, mean and variance before the shuffle.
    """
    v, keys = col(value).cast("double"), [col(b) for b in by]
    stratum = frame.groupBy(*keys, *[col(s) for s in strata]).agg(
        F.count(F.lit(1)).alias("_all"), F.count(v).alias("_n"), F.avg(v).alias("_mean"), F.var_samp(v).alias("_var")
    )
    n_all, n = F.col("_all"), F.col("_n")
    variance = F.when(n > 1, n_all * (n_all - n) * F.col("_var") / n)
    return stratum.groupBy(*keys).agg(
        F.sum(n_all).alias("n_frame"),
        F.sum(n).alias("n_responding"),
        F.sum(F.when(n == 0, n_all).otherwise(0)).alias("n_uncovered"),
        F.sum(F.when(n > 0, n_all * F.col("_mean"))).alias("estimate"),
        F.when(F.min(n) > 1, F.sqrt(F.sum(variance))).alias("std_error"),
    )


def protect_cells(
    rows: DataFrame, value: str, contributor: str, cell: Sequence[str], block: Sequence[Column], order: str,
    min_contributors: int = 3, dominance: tuple[int, int] = (4, 5),
) -> DataFrame:
    """Totals of ``value`` per cell, with those hidden that would tell about one contributor.

    A cell is ``primary`` if it has fewer than ``min_contributors``, or if one of
    them has more than the share ``dominance`` (numerator, denominator) of the
    total. The cells of a ``block`` are published with their sum, so a single
    hidden one could be found by subtraction: then the smallest of the others
    (ties: the first by ``order``) is ``secondary``. The rest are ``open``, and
    only they keep their total. Null components are groups of their own.
    """
    keys, kind = [col(c) for c in cell], "decimal(38,2)"
    shares = rows.groupBy(*keys, col(contributor).alias("_who")).agg(F.sum(col(value)).cast(kind).alias("_share"))
    cells = shares.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_contributors"), F.max("_share").alias("_most"), F.sum("_share").cast(kind).alias("_total"))
    share, whole = dominance
    primary = (F.col("n_contributors") < min_contributors) | (F.col("_most") * whole > F.col("_total") * share)
    cells = cells.select("*", primary.alias("_primary"), *[b.alias(f"_block{i}") for i, b in enumerate(block)])
    around = Window.partitionBy(*[f"_block{i}" for i in range(len(block))])
    place = F.struct("_total", col(order))
    smallest = F.min(F.when(~F.col("_primary"), place)).over(around)
    alone = F.count_if("_primary").over(around) == 1
    status = F.when(F.col("_primary"), "primary").when(alone & place.eqNullSafe(smallest), "secondary").otherwise("open")
    return cells.select(*keys, "n_contributors", status.alias("status"), F.when(status == "open", F.col("_total")).alias("total"))


def draw_sample(frame: DataFrame, unit: str, size: str, strata: Sequence[str], share: int) -> DataFrame:
    """A sample of one in ``share`` units, rounded up, with more of them where units differ more in ``size``.

    A stratum's part is in proportion to its units times the standard deviation
    of their known sizes. Strata whose part reaches all of their units are taken
    whole, and the others share what remains. Every stratum gives at least two
    units, or all it has. Null components are groups of their own.

    Units are drawn by the SHA-256 digest of their number, which never changes,
    so repeated samples overlap as much as their allocations allow. The result
    has the unit, its stratum, ``n_frame``, ``n_sample`` and ``weight``.
    """
    keys = list(strata)
    count, spread = F.col("n_frame"), F.col("_spread")
    groups = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_frame"), F.coalesce(F.stddev_pop(size), F.lit(0.0)).alias("_spread"))
    # Parts fall with the spread, so the strata taken whole come first in this order. These windows hold one row a stratum.
    order = Window.orderBy(spread.desc(), *keys)
    here, everything = Window.currentRow, Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.ceil(F.sum(count).over(everything) / share)
    left = wanted - F.coalesce(F.sum(count).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(count * spread).over(order.rowsBetween(here, Window.unboundedFollowing))
    groups = groups.select("*", F.coalesce(F.try_divide(left, rest), F.lit(0.0)).alias("_factor"))
    whole = F.min(F.col("_factor") * spread >= 1).over(order.rowsBetween(Window.unboundedPreceding, here))
    groups = groups.select("*", whole.alias("_whole"))
    first = F.first(F.when(~F.col("_whole"), F.col("_factor")), ignorenulls=True)
    factor = F.coalesce(first.over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0))
    part = F.when(F.col("_whole"), count).otherwise(F.round(count * spread * factor))
    groups = groups.select(*keys, "n_frame", F.least(count, F.greatest(F.lit(2), part)).cast("bigint").alias("n_sample"))

    # digests are put in order within bands of equal first digits, since a stratum may hold most units
    units = frame.select(unit, *keys, F.sha2(F.col(unit).cast("string").cast("binary"), 256).alias("_digest")).withColumn("_band", F.substring("_digest", 1, 3))
    bands = units.groupBy(*keys, "_band").agg(F.count(F.lit(1)).alias("_n"))
    below = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_band")) - F.col("_n")
    bands = null_safe_join(bands.select(*keys, "_band", below.alias("_below")), groups, keys).where("_below < n_sample")
    placed = null_safe_join(units, bands, [*keys, "_band"])
    place = F.col("_below") + F.row_number().over(Window.partitionBy(*keys, "_band").orderBy("_digest"))
    drawn = placed.select("*", place.alias("_place")).where("_place <= n_sample")
    return drawn.select(unit, *keys, "n_frame", "n_sample", (count / F.col("n_sample")).alias("weight"))


def calibrate(frame: DataFrame, responded: str, by: Sequence[str], margins: Sequence[str], rounds: int = 100) -> DataFrame:
    """The responding rows of ``frame`` with a ``weight``, so that weighted counts match the frame on every margin.

    Weights start at 1. A round goes through the ``margins``, and multiplies the
    weights of each of a margin's groups so that they add up to the group's frame
    rows. Groups without a response are passed over. Each group of ``by`` is
    calibrated by itself; null components are groups of their own.

    Rows that agree in all margins always have the same weight, so only their
    counts are weighted: one row per combination of codes, however large the
    frame is.
    """
    keys, codes = [*by, *margins], list(margins)
    cells = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_all"), F.count_if(col(responded)).alias("_n"))

    def weigh(group: pd.DataFrame) -> pd.DataFrame:
        total, n, weight = group["_all"].to_numpy(float), group["_n"].to_numpy(float), np.ones(len(group))
        places = [pd.factorize(group[c], use_na_sentinel=False)[0] for c in codes]
        targets = [np.bincount(p, total) for p in places]
        for _ in range(rounds):
            for place, target in zip(places, targets):
                now = np.bincount(place, n * weight)
                weight *= np.divide(target, now, out=np.ones(len(now)), where=now > 0)[place]
        return group[keys].assign(weight=weight)

    kinds = cells.select(*keys).schema.add("weight", "double")
    weights = cells.groupBy(*by).applyInPandas(weigh, kinds)
    return null_safe_join(frame.where(col(responded)), weights, keys)


def unit_rates(rows: DataFrame, unit: str, hit: str, kept: str) -> DataFrame:
    """(unit, rate) for every unit of ``rows``: how likely its next row is a ``hit``.

    Learned from the rows with a true ``kept``. A unit's own share of hits is
    drawn towards the common share, the more so the fewer rows it has and the
    less units differ beyond chance (a beta prior fitted by moments). A unit
    without such rows has the common share; without any rows at all it is a half.
    """
    n, hits = F.col("_n"), F.col("_hits")
    units = rows.groupBy(col(unit).alias(unit)).agg(F.count_if(col(kept)).alias("_n"), F.count_if(col(kept) & col(hit)).alias("_hits"))
    # equal histories are one row, and these make a single row of sums
    histories = units.groupBy("_n", "_hits").agg(F.count(F.lit(1)).alias("_units")).where(n > 0)
    total = lambda x: F.sum((F.col("_units") * x).cast("double"))
    sums = histories.agg(total(F.lit(1)).alias("m"), total(n).alias("n"), total(n * n).alias("nn"), total(hits).alias("h"), total(hits * hits / n).alias("hh"))
    mean = F.col("h") / F.col("n")
    chance = mean * (1 - mean)
    spread = F.try_divide(F.col("hh") - F.col("n") * mean * mean - (F.col("m") - 1) * chance, F.col("n") - F.col("nn") / F.col("n"))
    # the prior counts as much as this many rows: at least one, and where units don't differ far more than any unit has
    weight = F.least(F.lit(1e9), F.greatest(F.lit(1.0), F.when(spread > 0, chance / spread - 1).otherwise(F.lit(1e9))))
    prior = sums.select(F.coalesce(mean, F.lit(0.5)).alias("_mean"), F.coalesce(weight, F.lit(1e9)).alias("_weight"))
    rate = (hits + F.col("_mean") * F.col("_weight")) / (n + F.col("_weight"))
    return units.crossJoin(F.broadcast(prior)).select(unit, rate.alias("rate"))
