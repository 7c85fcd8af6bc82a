"""Rules between the codes of one component, such as ``ALL = MAIN + ISL``.

A ruleset is a small definition, like a code list, and so are the cells that
share all other identifiers: at most one per code. Checks and roll-ups gather
these cells in one grouping and apply every rule to them there, without a join
or a pass per level.

``rebuild_aggregates`` goes further down: the closure of a ruleset says which
lowest-level codes each code is made of, and with which net weight. So every
aggregate over several code components is one weighted sum of lowest-level
cells, and Spark reduces these sums before the shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import when_then
from ..roles import ATTRIBUTE, IDENTIFIER, MEASURE, StructureError, as_role, col, identifiers, measures

RELATIONS = ("=", ">=", ">", "<=", "<")
MODES = ("non_null", "non_zero", "partial_null", "partial_zero", "always_null", "always_zero")


@dataclass(frozen=True)
class HierarchyRule:
    """``parent relation sum(sign * child)``.

    ``when`` is a condition on the other identifiers; where it is false the
    rule holds. A failure has ``errorcode`` (by default the rule's own id) and
    ``errorlevel``.
    """

    ruleid: str
    parent: str
    children: tuple[tuple[str, int], ...]
    relation: str = "="
    errorcode: str | None = None
    errorlevel: int = 1
    when: Column | None = None

    def __post_init__(self):
        if self.relation not in RELATIONS:
            raise StructureError(f"rule {self.ruleid}: relation {self.relation!r} is none of {RELATIONS}")


def load_hierarchy(rules: DataFrame, ruleset: str | None = None) -> list[HierarchyRule]:
    """Read a ruleset: one row per child with ``rule_id, parent_code, child_code, sign``.

    It may have ``relation``, ``errorcode`` and ``errorlevel`` as well, equal
    for all rows of a rule. It is a definition, as large as its code list
    whatever the data's size.
    """
    src = rules if ruleset is None else rules.where(F.col("ruleset") == ruleset)
    extra = [c for c in ("relation", "errorcode", "errorlevel") if c in rules.columns]
    by_rule: dict[str, list] = {}
    for r in src.select("rule_id", "parent_code", "child_code", "sign", *extra).distinct().collect():
        by_rule.setdefault(r["rule_id"], []).append(r)
    out = []
    for rule_id, rows in sorted(by_rule.items()):
        heads = {(r["parent_code"], *(r[c] for c in extra)) for r in rows}
        if len(heads) > 1:
            raise StructureError(f"rule {rule_id} has two parents, relations or errors")
        parent, *others = heads.pop()
        given = {c: v for c, v in zip(extra, others) if v is not None}
        out.append(HierarchyRule(rule_id, parent, tuple(sorted((r["child_code"], int(r["sign"])) for r in rows)), **given))
    return out


def ruleset_codes(rules: Sequence[HierarchyRule]) -> list[str]:
    """Every code a ruleset mentions, as parent or child."""
    return sorted({r.parent for r in rules} | {c for r in rules for c, _ in r.children})


def rule_levels(rules: Sequence[HierarchyRule]) -> list[list[HierarchyRule]]:
    """Order rules so each level only needs codes given or computed before it."""
    parents = {r.parent: r for r in rules}
    if len(parents) < len(rules):
        raise StructureError("two rules compute the same code")
    level: dict[str, int] = {}

    def depth(r: HierarchyRule, seen: frozenset) -> int:
        if r.ruleid in level:
            return level[r.ruleid]
        if r.parent in seen:
            raise StructureError(f"hierarchy has a cycle through {r.parent!r}")
        d = 0
        for child, _ in r.children:
            if child in parents:
                d = max(d, depth(parents[child], seen | {r.parent}) + 1)
        level[r.ruleid] = d
        return d

    for r in rules:
        depth(r, frozenset())
    out: list[list[HierarchyRule]] = [[] for _ in range(max(level.values(), default=-1) + 1)]
    for r in rules:
        out[level[r.ruleid]].append(r)
    return out


def ruleset_closure(rules: Sequence[HierarchyRule]) -> dict[str, dict[str, int]]:
    """For each code, the lowest-level codes it is computed from and their net weights.

    Lowest-level codes are children that no rule computes; each is made of
    itself. A code that cancels out has weight 0: its value doesn't matter, but
    it must be there.
    """
    out = {c: {c: 1} for c in set(ruleset_codes(rules)) - {r.parent for r in rules}}
    for rule in (r for level in rule_levels(rules) for r in level):
        total: dict[str, int] = {}
        for child, sign in rule.children:
            for code, weight in out[child].items():
                total[code] = total.get(code, 0) + sign * weight
        out[rule.parent] = total
    return out


def _literal_rules(rules: Sequence[HierarchyRule]) -> Column:
    """The ruleset as one array; plans don't grow with it."""
    return F.array(*[
        F.struct(
            F.lit(n).alias("nth"), F.lit(r.ruleid).alias("ruleid"), F.lit(r.parent).alias("parent"), F.lit(r.relation).alias("relation"),
            F.lit(r.errorcode or r.ruleid).alias("errorcode"), F.lit(r.errorlevel).alias("errorlevel"),
            F.create_map(*[F.lit(x) for child in r.children for x in child]).alias("signs"),
        )
        for n, r in enumerate(rules)
    ])


def _sum(values: Column, kind: str) -> Column:
    """The sum of an array; null if a value is.

    For doubles, what each addition rounds off is added up as well and put back
    at the end, so that the order of the cells doesn't show in small imbalances.
    """
    if kind != "double":
        return F.aggregate(values, F.lit(0).cast(kind), lambda total, v: (total + v).cast(kind))

    def add(x: Column, v: Column) -> Column:
        total = x["total"] + v
        lost = F.when(F.abs(x["total"]) >= F.abs(v), x["total"] - total + v).otherwise(v - total + x["total"])
        return F.struct(total.alias("total"), (x["lost"] + lost).alias("lost"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("lost"))
    return F.aggregate(values, start, add, lambda x: x["total"] + x["lost"])


def _signed(cells: Column, signs: Column, factor: int = 1) -> Column:
    return F.transform(cells, lambda c: c["v"] * F.element_at(signs, c["code"]) * factor)


def _of_rule(cells: Column, rule: Column) -> Column:
    return F.filter(cells, lambda c: F.map_contains_key(rule["signs"], c["code"]))


def check_hierarchy(
    ds: DataFrame,
    rules: Sequence[HierarchyRule],
    component: str,
    mode: str = "non_null",
    output: str = "invalid",
    tolerance: float = 0.0,
    value: str | None = None,
    digits: int | None = None,
) -> DataFrame:
    """Test every rule for every group of the other identifiers.

    ``imbalance`` is the parent minus the signed sum of its children, rounded
    to ``digits`` if given. An equation holds up to ``tolerance``, the other
    relations hold as they are. Modes: ``non_null`` evaluates a rule only when
    the parent and every child have a non-null value; ``partial_null`` and
    ``partial_zero`` when some code has a non-null value (a missing code counts
    as null or 0); ``non_zero`` when some value is non-zero (missing as 0);
    ``always_null``/``always_zero`` for every group present in ``ds``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    value = value or measures(ds)[0]
    groups = [i for i in identifiers(ds) if i != component]
    used = col(component).isin(*ruleset_codes(rules))
    cell = F.struct(col(component).alias("code"), col(value).alias("v"))
    whens = F.array(*[F.lit(True) if r.when is None else r.when.cast("boolean") for r in rules])
    cells = (ds if mode.startswith("always") else ds.where(used)).groupBy(*[col(g) for g in groups]).agg(F.collect_list(F.when(used, cell)).alias("_cells"))
    kind = ds.schema[value].dataType.simpleString()

    def tested(rule: Column) -> Column:
        parents, kids = F.filter("_cells", lambda c: c["code"] == rule["parent"]), _of_rule(F.col("_cells"), rule)
        involved = F.concat(parents, kids)
        complete = (F.size(parents) > 0) & (F.size(kids) == F.size(rule["signs"]))
        no_nulls = ~F.exists(involved, lambda c: c["v"].isNull())
        parent = F.get(parents, F.lit(0))["v"]
        gap = F.when(no_nulls, _sum(F.concat(F.transform(parents, lambda c: c["v"] * 1), _signed(kids, rule["signs"], -1)), kind))
        if mode.endswith("null"):
            gap = F.when(complete, gap)
        evaluated = {
            "non_null": complete & no_nulls,
            "non_zero": F.exists(involved, lambda c: F.coalesce(c["v"] != 0, F.lit(False))),
            "partial": F.exists(involved, lambda c: c["v"].isNotNull()),
            "always": F.lit(True),
        }[mode if mode.startswith("non") else mode.split("_")[0]]
        return F.struct(
            *[rule[f].alias(f) for f in ("nth", "ruleid", "relation", "errorcode", "errorlevel")],
            evaluated.alias("evaluated"), parent.alias("parent"), gap.cast("double").alias("imbalance"),
        )

    found = cells.select(*[col(g) for g in groups], whens.alias("_whens"), F.inline(F.transform(_literal_rules(rules), tested))).where("evaluated")
    gap = F.col("imbalance") if digits is None else F.round("imbalance", digits)
    relation = F.col("relation")
    holds = F.when(relation == "=", F.abs(gap) <= tolerance).when(relation == ">=", gap >= 0).when(relation == ">", gap > 0).when(relation == "<=", gap <= 0).otherwise(gap < 0)
    res = found.select("*", when_then(F.get("_whens", F.col("nth")), holds).alias("bool_var"), gap.alias("_gap"))
    err = ~F.col("bool_var")
    head = [as_role(col(g), g, IDENTIFIER) for g in groups] + [as_role(F.col("ruleid"), "ruleid", IDENTIFIER)]
    imbalance = as_role(F.col("_gap"), "imbalance", MEASURE)
    tail = [as_role(F.when(err, F.col(c)), c, ATTRIBUTE) for c in ("errorcode", "errorlevel")]
    if output == "invalid":
        return res.where(err).select(*head, imbalance, *tail)
    if output == "all":
        return res.select(*head, as_role(F.col("bool_var"), "bool_var", MEASURE), imbalance, *tail)
    if output == "all_measures":
        return res.select(*head, as_role(F.col("parent"), value, MEASURE), as_role(F.col("bool_var"), "bool_var", MEASURE), imbalance, *tail)
    raise ValueError("output must be 'invalid', 'all' or 'all_measures'")


def hierarchy(
    ds: DataFrame,
    rules: Sequence[HierarchyRule],
    component: str,
    mode: str = "non_null",
    output: str = "computed",
    value: str | None = None,
) -> DataFrame:
    """Compute parent codes from their children; computed parents feed higher rules.

    A computed parent takes the place of an input row for the same code.
    ``non_null`` produces a parent only when every child is there with a
    non-null value; ``non_zero`` when the result is not zero (missing children
    count as 0); ``partial_null`` and ``partial_zero`` when at least one child
    is there (missing as null or 0); ``always_null`` and ``always_zero`` for
    every group of the other identifiers. A child without a value makes its
    parent null. ``output="all"`` adds the input rows that were not recomputed.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if output not in ("computed", "all"):
        raise ValueError("output must be 'computed' or 'all'")
    if unequal := [r.ruleid for r in rules if r.relation != "="]:
        raise StructureError(f"rules {unequal} are no equations and compute nothing")
    value = value or measures(ds)[0]
    groups = [i for i in identifiers(ds) if i != component]
    kind = ds.schema[value].dataType.simpleString()
    ordered = [r for level in rule_levels(rules) for r in level]
    used = col(component).isin(*ruleset_codes(rules))
    cell = lambda code, v, computed: F.struct(code.alias("code"), v.cast(kind).alias("v"), F.lit(computed).alias("computed"))

    def apply(cells: Column, rule: Column) -> Column:
        kids = _of_rule(cells, rule)
        complete = F.size(kids) == F.size(rule["signs"])
        v = _sum(_signed(kids, rule["signs"]), kind)
        if mode.endswith("null"):
            v = F.when(complete, v)
        produced = {
            "non_null": v.isNotNull(), "non_zero": F.coalesce(v != 0, F.lit(False)), "partial": F.size(kids) > 0, "always": F.lit(True),
        }[mode if mode.startswith("non") else mode.split("_")[0]]
        others = F.filter(cells, lambda c: c["code"] != rule["parent"])
        return F.when(produced, F.array_append(others, cell(rule["parent"], v, True))).otherwise(cells)

    given = cell(col(component), col(value), False)
    everything = mode.startswith("always") or output == "all"
    cells = (ds if everything else ds.where(used)).groupBy(*[col(g) for g in groups]).agg(
        F.collect_list(given if output == "all" else F.when(used, given)).alias("_cells")
    )
    result = F.aggregate(_literal_rules(ordered), F.col("_cells"), apply) if ordered else F.col("_cells")
    rows = cells.select(*[col(g) for g in groups], F.inline(result))
    if output == "computed":
        rows = rows.where("computed")
    return rows.select(
        *[as_role(col(g), g, IDENTIFIER) for g in groups],
        as_role(F.col("code"), component, IDENTIFIER),
        as_role(F.col("v"), value, MEASURE),
    )


def rebuild_aggregates(ds: DataFrame, rulesets: Mapping[str, Sequence[HierarchyRule]], value: str | None = None) -> DataFrame:
    """Every aggregate over several code components, beside the value given for it.

    ``rulesets`` names the rules of each code component. For each group of the
    other identifiers with a cell whose codes are all lowest-level, there is one
    row per combination of codes but those of lowest-level codes only.
    ``value_zero`` counts missing and null cells as 0; ``value_null`` is null if
    any cell it is computed from is missing or null; ``published`` is the value
    of ``ds`` for the same combination, if there is one. Rows with a code of no
    rule are left out.
    """
    value = value or measures(ds)[0]
    groups = [i for i in identifiers(ds) if i not in rulesets]
    closures = {c: ruleset_closure(rules) for c, rules in rulesets.items()}
    lowest = {c: [code for code, made in closure.items() if made == {code: 1}] for c, closure in closures.items()}
    combinations = [codes for codes in product(*closures.values()) if not all(code in lowest[c] for c, code in zip(closures, codes))]
    lit_codes = lambda codes: F.struct(*[F.lit(code).alias(c) for c, code in zip(closures, codes)])
    is_lowest = reduce(operator.and_, [col(c).isin(*lowest[c]) for c in closures])
    rows = ds.where(reduce(operator.and_, [col(c).isin(*closures[c]) for c in closures]))
    rows = rows.select(*[col(g) for g in groups], *[col(c) for c in closures], col(value).cast("double").alias("_v"), is_lowest.alias("_lowest"))

    # The cells of a group meet before they multiply, so each sum is made once and not once per task.
    # They go to as many more tasks as a cell has aggregates, or else a task would hold that many more rows.
    if groups:
        pairs = reduce(operator.mul, [sum(map(len, closure.values())) for closure in closures.values()])
        cells = reduce(operator.mul, map(len, lowest.values()))
        tasks = int(ds.sparkSession.conf.get("spark.sql.shuffle.partitions")) * -(-pairs // max(1, cells))
        rows = rows.repartition(tasks, *[col(g) for g in groups])
    # each lowest-level cell goes to the aggregates it is part of, any other row to its own combination
    weight = F.lit(1)
    for n, (c, closure) in enumerate(closures.items()):
        parts = {code: [(whole, made[code]) for whole, made in closure.items() if code in made] for code in lowest[c]}
        wholes = F.create_map(*[x for code, found in parts.items() for x in (F.lit(code), F.array(*[F.struct(F.lit(w).alias("code"), F.lit(k).alias("weight")) for w, k in found]))])
        own = F.array(F.struct(col(c).alias("code"), F.lit(1).alias("weight")))
        rows = rows.withColumn(f"_of{n}", F.explode(F.when(F.col("_lowest"), F.element_at(wholes, col(c))).otherwise(own)))
        weight = weight * F.col(f"_of{n}.weight")
    keys = [F.col(f"_of{n}.code").alias(c) for n, c in enumerate(closures)]
    part = F.when(F.col("_lowest"), F.col("_v"))
    sums = rows.groupBy(*[col(g) for g in groups], *keys).agg(
        F.sum(weight * part).alias("sum"), F.count(part).alias("n"), F.max("_lowest").alias("lowest"), F.max(F.when(~F.col("_lowest"), F.col("_v"))).alias("published")
    )

    # a group has at most one entry per combination; those without any cell are added here
    entry = F.struct(F.struct(*[col(c) for c in closures]).alias("codes"), "sum", "n", "published")
    by_group = sums.groupBy(*[col(g) for g in groups]).agg(F.collect_list(entry).alias("found"), F.max("lowest").alias("lowest")).where("lowest")
    blank = lambda codes: F.struct(codes.alias("codes"), F.lit(None).cast("double").alias("sum"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("published"))
    missing = F.array_except(F.array(*map(lit_codes, combinations)), F.transform("found", lambda x: x["codes"]))
    cells = by_group.select(*[col(g) for g in groups], F.inline(F.concat("found", F.transform(missing, blank))))
    needed = reduce(operator.mul, [F.element_at(F.create_map(*[F.lit(x) for code, made in closure.items() for x in (code, len(made))]), F.col(f"codes.`{c}`")) for c, closure in closures.items()])
    all_lowest = reduce(operator.and_, [F.col(f"codes.`{c}`").isin(*lowest[c]) for c in closures])
    total = F.coalesce("sum", F.lit(0.0))
    return cells.where(~all_lowest).select(
        *[as_role(col(g), g, IDENTIFIER) for g in groups],
        *[as_role(F.col(f"codes.`{c}`"), c, IDENTIFIER) for c in closures],
        as_role(total, "value_zero", MEASURE),
        as_role(F.when(F.col("n") == needed, total), "value_null", MEASURE),
        as_role(F.col("published"), "published", MEASURE),
    )
