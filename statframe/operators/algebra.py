"""Dataset-level operators: arithmetic, comparison and logic between datasets.

Operands are aligned on their identifiers: one operand's identifiers must
contain the other's, rows are inner-joined on the smaller set, and the result
keeps the larger set plus the computed measures. Plain attributes are dropped;
a viral attribute keeps the leftmost non-null value. Both sides of every join
are aliased, so an operand may be combined with itself.

The join is an ordinary equi-join: Spark picks broadcast, shuffled-hash or
sort-merge from runtime sizes (adaptive execution), and splits skewed join
partitions when one key is hot.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..roles import (
    IDENTIFIER,
    MEASURE,
    VIRAL_ATTRIBUTE,
    StructureError,
    as_role,
    identifiers,
    measures,
    restore_roles,
    roles,
    viral_attributes,
)


def _qual(alias: str, name: str) -> Column:
    return F.col(f"{alias}.`{name}`")


def _check_alignable(left: DataFrame, right: DataFrame, same_measures: bool = True) -> tuple[list[str], list[str]]:
    li, ri = identifiers(left), identifiers(right)
    if not li or not ri:
        raise StructureError("both operands need identifiers; mark one-row totals explicitly")
    if set(ri) <= set(li):
        key, full = ri, li
    elif set(li) <= set(ri):
        key, full = li, ri
    else:
        raise StructureError(f"identifiers {li} and {ri}: neither contains the other")
    if same_measures and sorted(measures(left)) != sorted(measures(right)):
        raise StructureError(f"measures differ: {measures(left)} vs {measures(right)}")
    return key, full


def combine(
    left: DataFrame,
    right: DataFrame,
    fn: Callable[[Column, Column], Column],
    how: str = "inner",
    measure_type: str | None = None,
) -> DataFrame:
    """Apply ``fn(l, r)`` to every same-named measure of two aligned datasets.

    ``how`` may be ``inner`` (the dataset operators) or ``full``/``left`` for a
    join that combines measures; in an outer join the missing side's measures
    are null and identifiers are taken from whichever side has the row.
    """
    key, full = _check_alignable(left, right)
    if how != "inner" and set(identifiers(left)) != set(identifiers(right)):
        raise StructureError("outer combination needs the same identifiers on both sides")
    a, b = left.alias("l"), right.alias("r")
    cond = reduce(operator.and_, [_qual("l", k) == _qual("r", k) for k in key])
    joined = a.join(b, cond, how)
    li = set(identifiers(left))
    out = []
    for i in full:
        if how == "inner":
            src = _qual("l", i) if i in li else _qual("r", i)
        else:
            src = F.coalesce(_qual("l", i), _qual("r", i))
        out.append(as_role(src, i, IDENTIFIER))
    for m in measures(left):
        e = fn(_qual("l", m), _qual("r", m))
        if measure_type:
            e = e.cast(measure_type)
        out.append(as_role(e, m, MEASURE))
    for v in viral_attributes(left):
        src = F.coalesce(_qual("l", v), _qual("r", v)) if v in viral_attributes(right) else _qual("l", v)
        out.append(as_role(src, v, VIRAL_ATTRIBUTE))
    return joined.select(*out)


def add(*datasets: DataFrame) -> DataFrame:
    """``ds1 + ds2 + ...`` measure by measure; null if any operand is null."""
    if len(datasets) < 2:
        raise StructureError("add needs at least two datasets")
    return reduce(lambda l, r: combine(l, r, operator.add), datasets)


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    return combine(left, right, operator.sub)


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    return combine(left, right, operator.mul)


def divide(left: DataFrame, right: DataFrame) -> DataFrame:
    """Division as double; null for a null or zero divisor."""
    return combine(left, right, lambda l, r: F.try_divide(l.cast("double"), r.cast("double")))


def mod(left: DataFrame, right: DataFrame) -> DataFrame:
    """Remainder with the sign of the dividend; null for a zero divisor."""
    return combine(left, right, lambda l, r: F.try_mod(l, r))


def concat(left: DataFrame, right: DataFrame) -> DataFrame:
    return combine(left, right, lambda l, r: F.concat(l, r))


def map_measures(ds: DataFrame, fn: Callable[[Column], Column], measure_type: str | None = None) -> DataFrame:
    """Apply a scalar function to every measure: ``ds * 2``, ``abs(ds)``, ``nvl(ds, 0)``."""
    out = [as_role(F.col(f"`{i}`"), i, IDENTIFIER) for i in identifiers(ds)]
    for m in measures(ds):
        e = fn(F.col(f"`{m}`"))
        out.append(as_role(e.cast(measure_type) if measure_type else e, m, MEASURE))
    for v in viral_attributes(ds):
        out.append(as_role(F.col(f"`{v}`"), v, VIRAL_ATTRIBUTE))
    return ds.select(*out)


_COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "=": operator.eq,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def _one_measure(ds: DataFrame, name: str) -> DataFrame:
    ms = measures(ds)
    if len(ms) != 1:
        raise StructureError("comparison needs a one-measure dataset")
    ids = [as_role(F.col(f"`{i}`"), i, IDENTIFIER) for i in identifiers(ds)]
    return ds.select(*ids, as_role(F.col(f"`{ms[0]}`"), name, MEASURE))


def compare(left: DataFrame, right, op: str, name: str = "bool_var") -> DataFrame:
    """Compare a one-measure dataset with a dataset or scalar, giving ``bool_var``."""
    fn = _COMPARISONS[op]
    lhs = _one_measure(left, name)
    if isinstance(right, DataFrame):
        return combine(lhs, _one_measure(right, name), fn)
    scalar = right if isinstance(right, Column) else F.lit(right)
    return map_measures(lhs, lambda m: fn(m, scalar))


def boolean(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """``and``, ``or`` or ``xor`` between boolean datasets, three-valued."""
    fns = {"and": operator.and_, "or": operator.or_, "xor": operator.ne}
    return combine(left, right, fns[op])


def if_then_else(condition: DataFrame, then: DataFrame, otherwise: DataFrame) -> DataFrame:
    """Each key's row from ``then`` where the condition is true, else from ``otherwise``.

    A null condition takes ``otherwise``. Keys missing from the chosen branch
    are absent. Written as two semi-joins and a union, so no row is compared
    against more than its own key.
    """
    cm = measures(condition)
    if len(cm) != 1:
        raise StructureError("condition needs one boolean measure")
    ids = identifiers(condition)
    if sorted(identifiers(then)) != sorted(ids) or sorted(identifiers(otherwise)) != sorted(ids):
        raise StructureError("condition and branches need the same identifiers")
    flag = F.col(f"`{cm[0]}`")
    keys = [F.col(f"`{i}`") for i in ids]
    yes = condition.where(flag).select(*keys)
    no = condition.where(~F.coalesce(flag, F.lit(False))).select(*keys)
    t = then.join(yes, ids, "left_semi")
    o = otherwise.join(no, ids, "left_semi")
    cols = [F.col(f"`{c}`") for c in then.columns]
    out = t.select(*cols).unionByName(o.select(*cols))
    return restore_roles(out, roles(then))
