"""Projection, filtering and reshaping clauses.

Each clause is one DataFrame -> DataFrame function ending in a single
``select`` that states every role, so Catalyst collapses chains of clauses
into one scan, filter and projection, and roles are never lost along the way.
Chain clauses with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..roles import (
    IDENTIFIER,
    MEASURE,
    StructureError,
    as_role,
    check_names,
    col,
    identifiers,
    measures,
    roles,
)


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def calc(ds: DataFrame, exprs: Mapping[str, Column | str], roles_: Mapping[str, str] | None = None) -> DataFrame:
    """Add or replace components. Every expression sees the input row.

    A replaced component keeps its role unless ``roles_`` names one; a new
    component is a measure by default.
    """
    roles_ = dict(roles_ or {})
    cur = roles(ds)
    lower = {n.lower(): n for n in cur}
    out: dict[str, tuple[Column, str]] = {}
    for n, r in cur.items():
        out[n] = (col(n), r)
    for name, e in exprs.items():
        existing = lower.get(name.lower())
        if existing is not None and existing != name:
            raise StructureError(f"{name!r} differs only by case from existing {existing!r}")
        role = roles_.get(name, cur.get(name, MEASURE))
        out[name] = (_expr(e), role)
    check_names(out)
    return ds.select(*[as_role(e, n, r) for n, (e, r) in out.items()])


def filter_rows(ds: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where the condition is true; false and null are dropped."""
    return ds.filter(_expr(condition))


def keep(ds: DataFrame, *components: str) -> DataFrame:
    """Keep the identifiers plus the listed components, in input order."""
    cur = roles(ds)
    unknown = [c for c in components if c not in cur]
    if unknown:
        raise StructureError(f"unknown components {unknown}")
    wanted = set(components)
    return ds.select(*[as_role(col(n), n, r) for n, r in cur.items() if r == IDENTIFIER or n in wanted])


def drop(ds: DataFrame, *components: str) -> DataFrame:
    """Remove non-identifier components."""
    cur = roles(ds)
    unknown = [c for c in components if c not in cur]
    if unknown:
        raise StructureError(f"unknown components {unknown}")
    ids = [c for c in components if cur[c] == IDENTIFIER]
    if ids:
        raise StructureError(f"cannot drop identifiers {ids}")
    gone = set(components)
    return ds.select(*[as_role(col(n), n, r) for n, r in cur.items() if n not in gone])


def rename(ds: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename simultaneously (so swaps work), keeping roles."""
    cur = roles(ds)
    unknown = [c for c in mapping if c not in cur]
    if unknown:
        raise StructureError(f"unknown components {unknown}")
    names = [mapping.get(n, n) for n in cur]
    check_names(names)
    return ds.select(*[as_role(col(n), mapping.get(n, n), r) for n, r in cur.items()])


def keep_drop_rename(
    ds: DataFrame,
    keep_: Sequence[str] | None = None,
    drop_: Sequence[str] | None = None,
    rename_: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep or drop, then rename, as one projection."""
    out = ds
    if keep_ is not None:
        out = keep(out, *keep_)
    if drop_:
        out = drop(out, *drop_)
    if rename_:
        out = rename(out, rename_)
    return out


def member(ds: DataFrame, component: str) -> DataFrame:
    """``ds#c``: the identifiers plus one component, now the only measure."""
    ids = identifiers(ds)
    if component not in roles(ds):
        raise StructureError(f"unknown component {component!r}")
    return ds.select(*[as_role(col(i), i, IDENTIFIER) for i in ids], as_role(col(component), component, MEASURE))


def subspace(ds: DataFrame, **values) -> DataFrame:
    """Fix identifiers to values and remove them."""
    cur = roles(ds)
    for k in values:
        if cur.get(k) != IDENTIFIER:
            raise StructureError(f"{k!r} is not an identifier")
    cond = F.lit(True)
    for k, v in values.items():
        cond = cond & (col(k) == F.lit(v))
    return ds.filter(cond).select(*[as_role(col(n), n, r) for n, r in cur.items() if n not in values])


def pivot(ds: DataFrame, identifier: str, measure: str, values: Iterable[str]) -> DataFrame:
    """Turn an identifier's values into measures, one column per listed value.

    Written as conditional aggregation over the remaining identifiers, which is
    what ``GroupedData.pivot`` plans, with the value list given up front so no
    extra job collects it.
    """
    ids = [i for i in identifiers(ds) if i != identifier]
    values = list(values)
    check_names(ids + values)
    agg = [F.first(F.when(col(identifier) == F.lit(v), col(measure)), ignorenulls=True).alias(v) for v in values]
    grouped = ds.groupBy(*[col(i) for i in ids]).agg(*agg)
    return grouped.select(
        *[as_role(col(i), i, IDENTIFIER) for i in ids], *[as_role(col(v), v, MEASURE) for v in values]
    )


def unpivot(ds: DataFrame, identifier: str, measure: str, value_type: str | None = None) -> DataFrame:
    """Turn measures into rows under a new identifier, omitting null values."""
    ids = identifiers(ds)
    ms = measures(ds)
    if not ms:
        raise StructureError("dataset has no measures")
    src = ds
    if value_type is not None:
        src = ds.select(*[col(i) for i in ids], *[col(m).cast(value_type).alias(m) for m in ms])
    long = src.unpivot([col(i) for i in ids], [col(m) for m in ms], identifier, measure)
    return long.where(col(measure).isNotNull()).select(
        *[as_role(col(i), i, IDENTIFIER) for i in ids],
        as_role(col(identifier), identifier, IDENTIFIER),
        as_role(col(measure), measure, MEASURE),
    )
