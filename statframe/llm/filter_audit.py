"""How much each filter of a cleaning chain removes, whatever the order.

Documents are counted by the set of filters that they fail. From these counts
follows what every coalition of filters removes together, and from the
coalitions what each step of each order removes: the difference between the
coalition with the filter and the one without. A filter's fair share is its
Shapley value. It is the solution of a least squares problem over the
coalitions, weighted by the Shapley kernel and constrained to add up to what
all filters remove, and it is solved exactly, in rational numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_repeats(rows: DataFrame, key: str, order: str) -> DataFrame:
    """``rows`` with columns ``repeats`` and ``times``, for sums over rows that repeat an earlier one.

    Earlier is the row with the smallest ``order`` of those with the same
    ``key``. All rows are marked as repeats, once each. For the first row of a
    key, one row more takes that back (``times`` -1), and another counts it as
    no repeat. So sums weighted by ``times`` are right, and no group of equal
    rows has to be joined or sorted. ``rows`` are read twice.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    first = rows.groupBy(key).agg(F.min(F.struct(order, *others)).alias("first")).select(key, "first.*").select(*rows.columns)
    both = F.explode(F.array(F.struct(F.lit(True).alias("repeats"), F.lit(-1).alias("times")), F.struct(F.lit(False).alias("repeats"), F.lit(1).alias("times"))))
    return rows.withColumns({"repeats": F.lit(True), "times": F.lit(1)}).unionByName(first.select("*", both.alias("x")).select(*rows.columns, "x.*"))


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of regular linear equations, by elimination."""
    rows = [[*row, r] for row, r in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k, row in enumerate(rows):
            if k != i and row[i]:
                rows[k] = [x - row[i] * y for x, y in zip(row, rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's share of what all remove, from what each coalition (by its bits) removes."""
    m = len(removed).bit_length() - 1
    if m < 2:
        return [Fraction(removed[-1])] * m
    normal = [[Fraction(0)] * m + [Fraction(1)] for _ in range(m)] + [[Fraction(1)] * m + [Fraction(0)]]
    right = [Fraction(0)] * m + [Fraction(removed[-1])]
    for coalition in range(1, len(removed) - 1):
        members = [i for i in range(m) if coalition >> i & 1]
        weight = Fraction(m - 1, comb(m, len(members)) * len(members) * (m - len(members)))
        for i in members:
            right[i] += weight * removed[coalition]
            for j in members:
                normal[i][j] += weight
    return solve(normal, right)[:m]


def coalition_sums(failing: Mapping[int, int], m: int) -> list[int]:
    """For each coalition of ``m`` filters, the sum over the failure patterns that it has a part in."""
    return [sum(n for pattern, n in failing.items() if pattern & coalition) for coalition in range(1 << m)]


def steps(names: Sequence[str], counts: Mapping[int, Sequence[int]]) -> Iterator[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, shapley, further losses) for every step of every order.

    ``counts`` gives for every failure pattern how many rows show it, and the
    sums of the further columns over them.
    """
    m, total = len(names), sum(c[0] for c in counts.values())
    removed, *losses = (coalition_sums({p: c[k] for p, c in counts.items()}, m) for k in range(len(next(iter(counts.values())))))
    everything = (1 << m) - 1
    shares = [int(factorial(m) * share) for share in shapley_values(removed)]
    for order in permutations(range(m)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            alone = removed[everything] - removed[everything ^ 1 << i]
            lost = [loss[after] - loss[before] for loss in losses]
            yield "".join(names[k] for k in order), step, total - removed[after], here, removed[1 << i] - here, alone, shares[i], *lost
            before = after


def audit_filters(rows: DataFrame, part: Column, filters: Mapping[str, Column], losses: Mapping[str, Column], times: Column | None = None) -> DataFrame:
    """One row per part, order of the filters and step in it.

    ``filters`` names the conditions under which a filter removes a row, a few
    at most: there is a row for each of their orders. A null condition removes
    nothing. The filter of a step is the one named at its place in
    ``filter_order``. Counted are the rows ``kept`` after the step, those
    ``removed`` by it, those that fail its filter but were removed before
    (``redundant``), and those that fail no other filter (``unique_fails``).
    ``shapley`` is the sum of what its filter removes over all orders. Each of
    ``losses`` is the sum of its column (null: 0) over the removed rows.

    ``times`` tells how often a row counts, once by default. A null part is a
    part of its own. Repeated rows count as often as they occur; an empty table
    gives no rows.
    """
    names, times = list(filters), F.lit(1) if times is None else times
    pattern = sum((F.coalesce(c.cast("int"), F.lit(0)) * (1 << i) for i, c in enumerate(filters.values())), F.lit(0))
    sums = [times, *(times * F.coalesce(c.cast("long"), F.lit(0)) for c in losses.values())]
    counted = rows.groupBy(part.alias("part"), pattern.alias("pattern")).agg(F.array(*[F.sum(c.cast("long")) for c in sums]).alias("sums"))
    # a part has at most one row per failure pattern
    parts = counted.groupBy("part").agg(F.collect_list("pattern").alias("patterns"), F.collect_list("sums").alias("sums"))
    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *losses]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, patterns, found in zip(*(c.to_pylist() for c in batch.columns)):
                columns = list(zip(*steps(names, dict(zip(patterns, found)))))
                arrays = [pa.array([value] * len(columns[0]), batch.schema.field(0).type), pa.array(columns[0]), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])]
                yield pa.record_batch(arrays, names=["part", "filter_order", "step", *numbers])

    kind = parts.schema["part"].dataType.simpleString()
    return parts.mapInArrow(audit, f"part {kind}, filter_order string, step int, " + ", ".join(f"`{n}` long" for n in numbers))
