"""Rulesets between codes: closures, rebuilt aggregates, rules with relations, and every roll-up mode."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from statframe.operators import HierarchyRule, check_hierarchy, hierarchy, load_hierarchy, rebuild_aggregates, ruleset_closure
from statframe.roles import StructureError, identifiers, measures, set_roles

AREAS = [HierarchyRule("m", "MAIN", (("N", 1), ("S", 1))), HierarchyRule("a", "ALL", (("MAIN", 1), ("X", 1))), HierarchyRule("l", "LAND", (("ALL", 1), ("X", -1)))]
SECTORS = [HierarchyRule("t", "T", (("P", 1), ("Q", 1)))]


def dataset(spark, rows, schema, ids):
    return set_roles(spark.createDataFrame(rows, schema), identifiers=ids)


def test_closure_keeps_codes_that_cancel_out():
    closure = ruleset_closure(AREAS)
    assert closure["LAND"] == {"N": 1, "S": 1, "X": 0}
    assert closure["ALL"] == {"N": 1, "S": 1, "X": 1} and closure["N"] == {"N": 1}


def test_rebuilt_aggregates_match_a_computation_rule_by_rule(spark):
    """Invented cells with gaps and nulls, a null group, and a group with published values only."""
    rng = random.Random(4)
    groups, cells = ["2020", "2021", None], {}
    for g, a, s in itertools.product(groups, ["N", "S", "X", "ALL", "other"], ["P", "Q", "T"]):
        if rng.random() < 0.8:
            cells[g, a, s] = rng.choice([None, *range(1, 9)])
    cells["2022", "ALL", "T"] = 5
    table = dataset(spark, [(*k, None if v is None else float(v)) for k, v in cells.items()], "year string, area string, sector string, v double", ["year", "area", "sector"])
    found = rebuild_aggregates(table, {"area": AREAS, "sector": SECTORS})
    assert identifiers(found) == ["year", "area", "sector"] and measures(found) == ["value_zero", "value_null", "published"]

    def total(g, a, s, missing):
        for rules, code, at in ((AREAS, a, 0), (SECTORS, s, 1)):
            if rule := next((r for r in rules if r.parent == code), None):
                parts = [(sign, total(g, *((child, s) if at == 0 else (a, child)), missing)) for child, sign in rule.children]
                return None if any(v is None for _, v in parts) else sum(sign * v for sign, v in parts)
        v = cells.get((g, a, s))
        return missing if v is None else v

    wanted = {
        (g, a, s): (total(g, a, s, 0), total(g, a, s, None), cells.get((g, a, s)))
        for g in groups for a in ["N", "S", "X", "MAIN", "ALL", "LAND"] for s in ["P", "Q", "T"] if a in ("MAIN", "ALL", "LAND") or s == "T"
    }
    rows = found.collect()
    assert len(rows) == len(wanted)
    assert {(r.year, r.area, r.sector): (r.value_zero, r.value_null, r.published) for r in rows} == wanted


def test_groups_meet_before_their_cells_multiply(spark):
    table = dataset(spark, [("2020", "N", "P", 1.0)], "year string, area string, sector string, v double", ["year", "area", "sector"])
    plan = rebuild_aggregates(table, {"area": AREAS, "sector": SECTORS})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(year") == 1
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning(year")  # plans are read from the bottom


def test_rules_with_relation_condition_code_and_level(spark):
    table = dataset(spark, [("N", "A", 5.0), ("N", "B", 7.04), ("X", "A", 5.0), ("X", "B", 7.0), ("S", "A", 1.0)], "area string, k string, v double", ["area", "k"])
    rules = [HierarchyRule("r1", "A", (("B", 1),), ">=", "E_LESS", 1), HierarchyRule("r2", "A", (("B", 1),), ">", "W_LESS", 2, F.col("area") != "X"), HierarchyRule("r3", "A", (("B", 1),))]
    found = {(r.area, r.ruleid): (r.bool_var, r.imbalance, r.errorcode, r.errorlevel) for r in check_hierarchy(table, rules, "k", output="all", tolerance=2.0, digits=1).collect()}
    assert found == {
        ("N", "r1"): (False, -2.0, "E_LESS", 1), ("N", "r2"): (False, -2.0, "W_LESS", 2), ("N", "r3"): (True, -2.0, None, None),
        ("X", "r1"): (False, -2.0, "E_LESS", 1), ("X", "r2"): (True, -2.0, None, None), ("X", "r3"): (True, -2.0, None, None),
    }
    with pytest.raises(StructureError):
        HierarchyRule("r", "A", (("B", 1),), "<>")
    with pytest.raises(StructureError):
        hierarchy(table, rules[:1], "k")


def test_rules_are_read_with_their_relations(spark):
    rows = [("s", "r1", "A", "B", 1, ">=", "E", 2), ("s", "r1", "A", "C", -1, ">=", "E", 2), ("s", "r2", "D", "B", 1, None, None, None), ("t", "r1", "Z", "B", 1, "=", None, 1)]
    table = spark.createDataFrame(rows, "ruleset string, rule_id string, parent_code string, child_code string, sign int, relation string, errorcode string, errorlevel int")
    assert load_hierarchy(table, "s") == [HierarchyRule("r1", "A", (("B", 1), ("C", -1)), ">=", "E", 2), HierarchyRule("r2", "D", (("B", 1),))]
    with pytest.raises(StructureError):
        load_hierarchy(table)


@pytest.mark.parametrize("mode, wanted", [
    ("non_null", {(None, "MAIN"): 3.0}),
    ("non_zero", {(None, "MAIN"): 3.0, (None, "ALL"): 3.0, (None, "LAND"): 3.0, (1, "MAIN"): 4.0, (1, "ALL"): 4.0, (1, "LAND"): 4.0}),
    ("partial_zero", {(None, "MAIN"): 3.0, (None, "ALL"): 3.0, (None, "LAND"): 3.0, (1, "MAIN"): 4.0, (1, "ALL"): 4.0, (1, "LAND"): 4.0, (3, "MAIN"): None, (3, "ALL"): None, (3, "LAND"): None}),
    ("partial_null", {(None, "MAIN"): 3.0, (None, "ALL"): None, (None, "LAND"): None, (1, "MAIN"): None, (1, "ALL"): None, (1, "LAND"): None, (3, "MAIN"): None, (3, "ALL"): None, (3, "LAND"): None}),
    ("always_zero", {(None, "MAIN"): 3.0, (None, "ALL"): 3.0, (None, "LAND"): 3.0, (1, "MAIN"): 4.0, (1, "ALL"): 4.0, (1, "LAND"): 4.0, (2, "MAIN"): 0.0, (2, "ALL"): 0.0, (2, "LAND"): 0.0, (3, "MAIN"): None, (3, "ALL"): None, (3, "LAND"): None}),
    ("always_null", {(None, "MAIN"): 3.0, (None, "ALL"): None, (None, "LAND"): None} | {(g, c): None for g in (1, 2, 3) for c in ("MAIN", "ALL", "LAND")}),
])
def test_roll_up_modes_with_gaps_and_a_null_group(spark, mode, wanted):
    rows = [(None, "N", 1.0), (None, "S", 2.0), (1, "S", 4.0), (2, "other", 9.0), (3, "N", None), (3, "S", 1.0)]
    table = dataset(spark, rows, "g int, code string, v double", ["g", "code"])
    found = hierarchy(table, AREAS, "code", mode=mode).collect()
    assert len(found) == len(wanted) and {(r.g, r.code): r.v for r in found} == wanted
    everything = hierarchy(table, AREAS, "code", mode=mode, output="all")
    assert everything.count() == len(rows) + len(wanted)


def test_always_zero_check_sees_a_null_group(spark):
    table = dataset(spark, [(None, "MAIN", 5.0), (None, "N", 2.0), (1, "other", 1.0)], "g int, code string, v double", ["g", "code"])
    found = check_hierarchy(table, AREAS[:1], "code", mode="always_zero", output="all").collect()
    assert {(r.g, r.bool_var, r.imbalance) for r in found} == {(None, False, 3.0), (1, True, 0.0)}
