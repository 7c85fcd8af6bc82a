"""Set operations that match rows on identifiers only.

Spark's ``intersect``/``subtract`` compare whole rows, which is wrong for
datasets: two rows with the same key but different measures are the same data
point. Union and symmetric difference are one shuffle each (a grouping of the
tagged operands, aggregated partially before the shuffle); intersection and
difference are semi and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..roles import StructureError, as_role, col, identifiers, roles


def _same_structure(datasets) -> list[str]:
    ids = identifiers(datasets[0])
    if not ids:
        raise StructureError("set operations need identifiers")
    names = sorted(datasets[0].columns)
    for d in datasets[1:]:
        if sorted(d.columns) != names or sorted(identifiers(d)) != sorted(ids):
            raise StructureError("set operations need operands of one structure")
    return ids


def union(*datasets: DataFrame) -> DataFrame:
    """Every key of any operand; the leftmost operand having the key wins."""
    ids = _same_structure(datasets)
    rr = roles(datasets[0])
    rest = [c for c in datasets[0].columns if c not in set(ids)]
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [d.select(*[col(c) for c in datasets[0].columns], F.lit(i).alias("_operand")) for i, d in enumerate(datasets)],
    )
    if not rest:
        out = tagged.groupBy(*[col(i) for i in ids]).agg(F.min("_operand").alias("_operand"))
        return out.select(*[as_role(col(c), c, rr[c]) for c in ids])
    win = F.min_by(F.struct(*[col(c) for c in rest]), F.col("_operand")).alias("_row")
    out = tagged.groupBy(*[col(i) for i in ids]).agg(win)
    return out.select(*[as_role(col(c) if c in ids else F.col("_row").getField(c), c, rr[c]) for c in datasets[0].columns])


def intersect(*datasets: DataFrame) -> DataFrame:
    """Keys present in every operand, with the leftmost operand's values."""
    ids = _same_structure(datasets)
    out = datasets[0]
    for d in datasets[1:]:
        out = out.join(d.select(*[col(i) for i in ids]), ids, "left_semi")
    return out


def setdiff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keys of ``left`` that are not in ``right``, with ``left``'s values."""
    ids = _same_structure([left, right])
    return left.join(right.select(*[col(i) for i in ids]), ids, "left_anti")


def symdiff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keys in exactly one operand, with that operand's values."""
    ids = _same_structure([left, right])
    rr = roles(left)
    rest = [c for c in left.columns if c not in set(ids)]
    tagged = left.select(*[col(c) for c in left.columns], F.lit(0).alias("_operand")).unionByName(
        right.select(*[col(c) for c in left.columns], F.lit(1).alias("_operand"))
    )
    grouped = tagged.groupBy(*[col(i) for i in ids]).agg(
        F.min("_operand").alias("_lo"),
        F.max("_operand").alias("_hi"),
        *([F.min_by(F.struct(*[col(c) for c in rest]), F.col("_operand")).alias("_row")] if rest else []),
    )
    single = grouped.where(F.col("_lo") == F.col("_hi"))
    return single.select(*[as_role(col(c) if c in ids else F.col("_row").getField(c), c, rr[c]) for c in left.columns])
