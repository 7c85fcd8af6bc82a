"""Groups of nearly equal names against a comparison of all pairs."""

from __future__ import annotations

import unicodedata

import pytest

from statframe.plans.register import duplicate_units
from statframe.plans.tables import load


def plain(name):
    marks_gone = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if not unicodedata.combining(c))
    return " ".join(marks_gone.split())


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(rows):
    """Rows of (unit_id, region, name) to {unit_id: (group, size)}."""
    nodes = {}
    for unit, region, name in rows:
        key = ((region or "").strip().upper(), plain(name))
        if all(key):
            nodes.setdefault(key, []).append(unit)
    keys, group = list(nodes), {k: k for k in nodes}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[:i]:
            if a[0] == b[0] and near(a[1], b[1]):
                group[root(a)] = root(b)
    members = {}
    for k, units in nodes.items():
        members.setdefault(root(k), []).extend(units)
    return {u: (min(units), len(units)) for units in members.values() if len(units) > 1 for u in units}


def found(register):
    rows = duplicate_units(register).collect()
    assert len({r.unit_id for r in rows}) == len(rows)
    return {r.unit_id: (r.group_id, r.n_units) for r in rows}


def test_names_that_differ_by_one_character(spark):
    # made-up names: a chain, accents, replaced, inserted and swapped characters, and rows that match nothing
    names = ["Abel SA", " abél  sa", "Abel SAS", "Abels SAS", "Cabels SAS", "Bøl", "Bol", "Bll", "ab", "ba", "x", "y", "", None, "  ", "Zoë Ltd", "Zoe Lt",
             "aab", "aaab", "aaaab", "mn", "m", "ẛ̣x", "sx"]
    rows = [(100 - i, " m1a" if i % 3 else "M1A ", n) for i, n in enumerate(names)] + [(1, "M1B", "Abel SA"), (2, None, "Abel SA"), (3, "", "Abel SA")]
    assert found(spark.createDataFrame(rows, "unit_id long, region_code string, unit_name string")) == expected(rows)


def test_empty_register(spark):
    assert found(spark.createDataFrame([], "unit_id long, region_code string, unit_name string")) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register(spark, tables, folder):
    register = load(spark, f"{tables}/{folder}", "business_register").select("unit_id", "region_code", "unit_name")
    wanted = expected([tuple(r) for r in register.collect()])
    assert wanted and found(register) == wanted
