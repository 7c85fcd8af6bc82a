"""Aggregation over datasets.

Grouping components become the result's identifiers and aggregates ignore
nulls. All functions here are algebraic (count, sum, avg, min, max, the
dispersion family), so Spark aggregates partially on the map side before the
shuffle and a hot group never travels whole to one task. The exact median is
not algebraic and is computed through order statistics instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..roles import IDENTIFIER, MEASURE, StructureError, as_role, col, identifiers, measures
from .order_stats import group_median, null_safe_join

_FUNCTIONS = {
    "count": lambda c: F.count(c),
    "sum": F.sum,
    "avg": lambda c: F.avg(c.cast("double")),
    "min": F.min,
    "max": F.max,
    "stddev_pop": lambda c: F.stddev_pop(c.cast("double")),
    "stddev_samp": lambda c: F.stddev_samp(c.cast("double")),
    "var_pop": lambda c: F.var_pop(c.cast("double")),
    "var_samp": lambda c: F.var_samp(c.cast("double")),
}


def aggregate_function(name: str):
    try:
        return _FUNCTIONS[name]
    except KeyError:
        raise ValueError(f"unknown aggregate {name!r}") from None


def _group_keys(ds: DataFrame, by, exclude, convert) -> tuple[list[Column], list[str]]:
    ids = identifiers(ds)
    if by is not None and exclude is not None:
        raise StructureError("give either 'by' or 'exclude'")
    if exclude is not None:
        names = [i for i in ids if i not in set(exclude)]
    elif by is not None:
        names = list(by)
    else:
        names = list(ids) if convert else []
    convert = dict(convert or {})
    keys = []
    for n in names:
        keys.append((convert[n] if n in convert else col(n)).alias(n))
    return keys, names


def aggregate(
    ds: DataFrame,
    fn: str,
    by: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    convert: Mapping[str, Column] | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Apply one aggregate to every measure.

    ``by`` groups by the named components, ``exclude`` by all identifiers but
    those listed, and ``convert`` by all identifiers after replacing some with
    an expression (for example a quarter converted to its year). No grouping
    gives one row. ``count`` gives one measure ``int_var``.
    """
    keys, names = _group_keys(ds, by, exclude, convert)
    ms = measures(ds)
    if fn == "median":
        parts = [group_median(ds, names, m, keys=keys).withColumnRenamed("median", m) for m in ms]
        if having is not None:
            passing = ds.groupBy(*keys).agg(having.alias("_having")).where("_having").drop("_having")
            parts = [passing, *parts]
        # every part has one row per group, so an inner join loses none but those that having drops
        out = reduce(lambda a, b: null_safe_join(a, b, names), parts)
        return out.select(*[as_role(col(n), n, IDENTIFIER) for n in names], *[as_role(col(m), m, MEASURE) for m in ms])
    if fn == "count":
        aggs = [F.count(F.lit(1)).alias("int_var")]
        out_measures = ["int_var"]
    else:
        f = aggregate_function(fn)
        aggs = [f(col(m)).alias(m) for m in ms]
        out_measures = ms
    if having is not None:
        aggs.append(having.alias("_having"))
    grouped = ds.groupBy(*keys).agg(*aggs)
    if having is not None:
        grouped = grouped.where(F.col("_having"))
    return grouped.select(
        *[as_role(col(n), n, IDENTIFIER) for n in names], *[as_role(col(m), m, MEASURE) for m in out_measures]
    )


def aggr(
    ds: DataFrame,
    exprs: Mapping[str, Column],
    by: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    convert: Mapping[str, Column] | None = None,
    having: Column | None = None,
    roles_: Mapping[str, str] | None = None,
) -> DataFrame:
    """Several named aggregates, each a measure unless ``roles_`` says otherwise."""
    keys, names = _group_keys(ds, by, exclude, convert)
    roles_ = dict(roles_ or {})
    aggs = [e.alias(n) for n, e in exprs.items()]
    if having is not None:
        aggs.append(having.alias("_having"))
    grouped = ds.groupBy(*keys).agg(*aggs)
    if having is not None:
        grouped = grouped.where(F.col("_having"))
    return grouped.select(
        *[as_role(col(n), n, IDENTIFIER) for n in names],
        *[as_role(col(n), n, roles_.get(n, MEASURE)) for n in exprs],
    )
