"""Joins between datasets, keyed on shared identifiers by default.

Non-key components with the same name on both sides must be renamed or
dropped first; the join raises instead of silently picking one. Spark chooses
the physical join from runtime sizes, so a side is broadcast only when its
measured size is under the session's threshold, and skewed partitions are
split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..roles import IDENTIFIER, MEASURE, StructureError, as_role, col, identifiers, roles


def _keys(left: DataFrame, right: DataFrame, using: Sequence[str] | None) -> list[str]:
    if using is not None:
        missing = [u for u in using if u not in left.columns or u not in right.columns]
        if missing:
            raise StructureError(f"join keys {missing} not on both sides")
        return list(using)
    shared = [i for i in identifiers(left) if i in set(identifiers(right))]
    if not shared:
        raise StructureError("operands share no identifier; use cross_join")
    return shared


def _join2(left: DataFrame, right: DataFrame, how: str, using: Sequence[str] | None) -> DataFrame:
    keys = _keys(left, right, using)
    lr, rr = roles(left), roles(right)
    clash = [c for c in rr if c in lr and c not in keys]
    if clash:
        raise StructureError(f"components {clash} on both sides; rename or drop them first")
    joined = left.join(right, keys, how)
    out = {}
    for n, r in lr.items():
        out[n] = r
    for n, r in rr.items():
        if n not in out:
            # a lookup side's identifiers that are not join keys become plain components
            out[n] = r if (r != IDENTIFIER or using is None) else MEASURE
    return joined.select(*[as_role(col(n), n, r) for n, r in out.items()])


def inner_join(*datasets: DataFrame, using: Sequence[str] | None = None) -> DataFrame:
    """N-way inner join on shared identifiers (or the ``using`` components)."""
    return reduce(lambda l, r: _join2(l, r, "inner", using), datasets)


def left_join(*datasets: DataFrame, using: Sequence[str] | None = None) -> DataFrame:
    """Keep every row of the first operand."""
    return reduce(lambda l, r: _join2(l, r, "left", using), datasets)


def full_join(*datasets: DataFrame) -> DataFrame:
    """Keep every key of every operand; identifiers must be the same on all sides."""
    ids = sorted(identifiers(datasets[0]))
    for d in datasets[1:]:
        if sorted(identifiers(d)) != ids:
            raise StructureError("full join needs the same identifiers on every side")
    return reduce(lambda l, r: _join2(l, r, "full", None), datasets)


def cross_join(left: DataFrame, right: DataFrame, condition=None) -> DataFrame:
    """Cartesian product with pooled identifiers, optionally filtered (theta join).

    Only for a side with a known small bound: the product grows with both.
    """
    lr, rr = roles(left), roles(right)
    clash = [c for c in rr if c in lr]
    if clash:
        raise StructureError(f"components {clash} on both sides; rename them first")
    out = left.crossJoin(right)
    if condition is not None:
        out = out.where(condition)
    return out.select(*[as_role(col(n), n, r) for n, r in {**lr, **rr}.items()])


def exists_in(left: DataFrame, right: DataFrame, retain: str = "all", using: Sequence[str] | None = None) -> DataFrame:
    """Flag whether each left key occurs on the right.

    ``retain="all"`` keeps every left row with ``bool_var``; ``"true"`` and
    ``"false"`` keep only matching or non-matching rows (semi and anti joins).
    """
    keys = _keys(left, right, using)
    ids = identifiers(left)
    if retain == "true":
        return left.join(right.select(*[col(k) for k in keys]), keys, "left_semi").select(
            *[as_role(col(i), i, IDENTIFIER) for i in ids], as_role(F.lit(True), "bool_var", MEASURE)
        )
    if retain == "false":
        return left.join(right.select(*[col(k) for k in keys]), keys, "left_anti").select(
            *[as_role(col(i), i, IDENTIFIER) for i in ids], as_role(F.lit(False), "bool_var", MEASURE)
        )
    if retain != "all":
        raise ValueError("retain must be 'all', 'true' or 'false'")
    # distinct keys on the right, so a repeated right key cannot multiply left rows
    right_keys = right.select(*[col(k) for k in keys]).distinct().withColumn("_found", F.lit(True))
    joined = left.join(right_keys, keys, "left")
    return joined.select(
        *[as_role(col(i), i, IDENTIFIER) for i in ids],
        as_role(F.coalesce(F.col("_found"), F.lit(False)), "bool_var", MEASURE),
    )
