import random
from fractions import Fraction
from itertools import permutations

from pyspark.sql import functions as F

from statframe.llm.filter_audit import audit_filters, coalition_sums, mark_repeats, shapley_values


def test_shapley_values_are_the_mean_over_all_orders():
    rng = random.Random(1)
    for m in range(1, 6):
        removed = coalition_sums({p: rng.randint(0, 50) for p in range(1 << m)}, m)
        wanted = [Fraction(0)] * m
        orders = list(permutations(range(m)))
        for order in orders:
            before = 0
            for i in order:
                wanted[i] += Fraction(removed[before | 1 << i] - removed[before], len(orders))
                before |= 1 << i
        assert shapley_values(removed) == wanted


def applied(rows, names):
    """The same audit by applying the filters to the rows, order by order."""
    for part in {r["part"] for r in rows}:
        own, sums = [r for r in rows if r["part"] == part], dict.fromkeys(names, 0)
        found = []
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                kept = [r for r in left if not r[name]]
                gone = [r for r in left if r[name]]
                sums[name] += len(gone)
                redundant = sum(bool(r[name]) for r in own) - len(gone)
                alone = sum(bool(r[name]) and not any(r[o] for o in names if o != name) for r in own)
                found.append((part, "".join(order), step, len(kept), len(gone), redundant, alone, name, sum(r["good"] or 0 for r in gone)))
                left = kept
        yield from ((*f[:7], sums[f[7]], f[8]) for f in found)


def test_audit_matches_filters_applied_in_every_order(spark):
    """Invented rows, with null parts, conditions and labels, and equal texts in several parts."""
    rng = random.Random(2)
    rows = [(i, rng.choice(["x", "", None, "ü"]), rng.choice("abcdefgh"), rng.choice([None, 0, 1, 1])) for i in range(150)]
    rows = [{"id": i, "part": p, "text": t, "good": g, "A": t < "c", "B": None if t == "d" else t in "aeh"} for i, p, t, g in rows]
    earliest = {}
    for r in rows:
        r["E"] = r["text"] in earliest
        earliest.setdefault(r["text"], r["id"])
    table = spark.createDataFrame([tuple(r.values())[:6] for r in rows], "id long, part string, text string, good int, A boolean, B boolean").repartition(7)
    marked = mark_repeats(table, "text", "id")
    found = audit_filters(marked, F.col("part"), {"A": F.col("A"), "B": F.col("B"), "E": F.col("repeats")}, {"good_lost": F.col("good")}, F.col("times"))
    key = lambda r: (r[0] is None, *map(str, r))
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(applied(rows, "ABE"), key=key)
    assert audit_filters(table.limit(0), F.col("part"), {"A": F.col("A")}, {}).count() == 0


def test_rows_count_once_by_default(spark):
    table = spark.createDataFrame([("x", True), ("x", True), ("x", None)], "part string, bad boolean")
    assert [tuple(r) for r in audit_filters(table, F.col("part"), {"A": F.col("bad")}, {}).collect()] == [("x", "A", 1, 1, 2, 0, 2, 2)]
