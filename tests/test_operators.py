"""Operators on small datasets built here, with roles checked as well as values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statframe import IDENTIFIER, MEASURE, StructureError, identifiers, measures, roles, set_roles
from statframe.functions import when_then
from statframe.operators import (
    DatapointRule,
    HierarchyRule,
    add,
    aggr,
    aggregate,
    analytic,
    calc,
    check,
    check_datapoint,
    check_hierarchy,
    combine,
    compare,
    divide,
    drop,
    exists_in,
    fill_time_series,
    filter_rows,
    flow_to_stock,
    full_join,
    hierarchy,
    if_then_else,
    inner_join,
    intersect,
    keep,
    lag,
    left_join,
    map_measures,
    member,
    pivot,
    rank,
    ratio_to_report,
    rename,
    setdiff,
    stock_to_flow,
    subspace,
    symdiff,
    time_agg,
    timeshift,
    union,
    unpivot,
)

A_ROWS = [("N", 2020, 10, 1.5), ("N", 2021, 20, None), ("S", 2020, 30, 3.0)]
B_ROWS = [("N", 2020, 1, 0.5), ("N", 2021, 0, 2.0), ("E", 2020, 5, 5.0)]
SCHEMA = "area string, year long, m1 long, m2 double"


@pytest.fixture()
def a(spark):
    return set_roles(spark.createDataFrame(A_ROWS, SCHEMA), identifiers=["area", "year"])


@pytest.fixture()
def b(spark):
    return set_roles(spark.createDataFrame(B_ROWS, SCHEMA), identifiers=["area", "year"])


def rows(df, order=None):
    cols = order or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_roles_declared_and_defaulted(a):
    assert identifiers(a) == ["area", "year"]
    assert measures(a) == ["m1", "m2"]


def test_roles_survive_parquet(spark, a, scratch_dir):
    a.write.mode("overwrite").parquet(f"{scratch_dir}/a")
    back = spark.read.parquet(f"{scratch_dir}/a")
    assert roles(back) == roles(a)


def test_add(a, b):
    out = add(a, b)
    assert rows(out) == [("N", 2020, 11, 2.0), ("N", 2021, 20, None)]
    assert identifiers(out) == ["area", "year"] and measures(out) == ["m1", "m2"]


def test_add_with_itself(a):
    assert rows(add(a, a)) == [("N", 2020, 20, 3.0), ("N", 2021, 40, None), ("S", 2020, 60, 6.0)]


def test_divide_never_integer_and_zero_is_null(a, b):
    assert rows(divide(a, b)) == [("N", 2020, 10.0, 3.0), ("N", 2021, None, None)]


def test_alignment_needs_contained_identifiers(spark, a):
    other = set_roles(spark.createDataFrame([("x", 1, 1.0)], "k string, m1 long, m2 double"), identifiers=["k"])
    with pytest.raises(StructureError):
        add(a, other)


def test_alignment_on_subset_of_identifiers(spark, a):
    per_area = set_roles(spark.createDataFrame([("N", 1, 1.0), ("S", 2, 2.0)], "area string, m1 long, m2 double"),
                         identifiers=["area"])
    out = add(a, per_area)
    assert identifiers(out) == ["area", "year"]
    assert rows(out) == [("N", 2020, 11, 2.5), ("N", 2021, 21, None), ("S", 2020, 32, 5.0)]


def test_map_measures_and_compare(a):
    doubled = map_measures(a, lambda m: m * 2)
    assert rows(doubled) == [("N", 2020, 20, 3.0), ("N", 2021, 40, None), ("S", 2020, 60, 6.0)]
    cmp = compare(member(a, "m1"), 25, "<")
    assert rows(cmp) == [("N", 2020, True), ("N", 2021, True), ("S", 2020, False)]
    assert measures(cmp) == ["bool_var"]


def test_sets_match_on_identifiers_only(a, b):
    assert rows(union(a, b)) == sorted(A_ROWS + [("E", 2020, 5, 5.0)], key=lambda t: tuple((v is None, str(v)) for v in t))
    assert rows(intersect(a, b)) == [("N", 2020, 10, 1.5), ("N", 2021, 20, None)]
    assert rows(symdiff(a, b)) == [("E", 2020, 5, 5.0), ("S", 2020, 30, 3.0)]
    assert rows(setdiff(a, b)) == [("S", 2020, 30, 3.0)]


def test_union_of_itself_is_itself(a):
    assert rows(union(a, a)) == rows(a)


def test_aggregates_by_area(a):
    out = aggr(a, {"s": F.sum("m1"), "med": F.median("m1"), "vs": F.var_samp("m1")}, by=["area"])
    assert rows(out) == [("N", 30, 15.0, 50.0), ("S", 30, 30.0, None)]
    med = aggregate(a.drop("m2"), "median", by=["area"])
    assert rows(med) == [("N", 15.0), ("S", 30.0)]
    assert identifiers(med) == ["area"]


def test_group_except_and_having(a):
    out = aggregate(a, "sum", exclude=["year"], having=F.count(F.lit(1)) > 1)
    assert rows(out) == [("N", 30, 1.5)]


def test_count_gives_int_var(a):
    out = aggregate(a, "count", by=["area"])
    assert out.columns == ["area", "int_var"] and rows(out) == [("N", 2), ("S", 1)]


def test_ratio_to_report(a):
    out = ratio_to_report(a.drop("m2"), ["year"])
    assert rows(out) == [("N", 2020, 0.25), ("N", 2021, 1.0), ("S", 2020, 0.75)]


def test_datapoint_rules(a):
    rules = [
        DatapointRule("r1", F.col("m1") < 25, "E1", 1),
        DatapointRule("r2", F.col("m2") > 1, "E2", 2, when=F.col("area") == "N"),
    ]
    ds = a
    out = check_datapoint(ds, rules, output="all")
    got = {(r.area, r.year, r.ruleid): (r.bool_var, r.errorcode, r.errorlevel) for r in out.collect()}
    assert got[("N", 2020, "r1")] == (True, None, None)
    assert got[("S", 2020, "r1")] == (False, "E1", 1)
    assert got[("N", 2020, "r2")] == (True, None, None)
    assert got[("N", 2021, "r2")] == (None, None, None)
    assert got[("S", 2020, "r2")] == (True, None, None)
    invalid = check_datapoint(ds, rules, output="invalid")
    assert [(r.area, r.ruleid, r.errorcode) for r in invalid.collect()] == [("S", "r1", "E1")]
    assert identifiers(invalid) == ["area", "year", "ruleid"]


def test_when_then_semantics(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, None), (None, True), (True, None)], "w boolean, t boolean")
    got = [r[0] for r in df.select(when_then(F.col("w"), F.col("t"))).collect()]
    assert got == [True, False, True, None, None]


def test_check_with_imbalance(a, b):
    imb = combine(member(a, "m1"), member(b, "m1"), lambda l, r: l - r)
    cond = map_measures(imb, lambda m: F.abs(m) <= 10)
    out = check(cond, errorcode="BIG", errorlevel=1, imbalance=imb)
    assert rows(out, ["area", "year", "bool_var", "imbalance", "errorcode"]) == [
        ("N", 2020, True, 9, None), ("N", 2021, False, 20, "BIG"),
    ]


def test_if_then_else(spark, a, b):
    cond = set_roles(
        spark.createDataFrame([("N", 2020, True), ("N", 2021, None), ("S", 2020, False)], "area string, year long, c boolean"),
        identifiers=["area", "year"],
    )
    out = if_then_else(cond, a, b)
    assert rows(out) == [("N", 2020, 10, 1.5), ("N", 2021, 0, 2.0)]


def test_clauses_keep_roles(a):
    c = calc(a, {"m3": F.col("m1") * 2, "m1": F.col("m1") + 1})
    assert roles(c) == {"area": IDENTIFIER, "year": IDENTIFIER, "m1": MEASURE, "m2": MEASURE, "m3": MEASURE}
    assert rows(filter_rows(c, "m3 > 20"), ["area", "year", "m1"]) == [("N", 2021, 21), ("S", 2020, 31)]
    assert keep(a, "m2").columns == ["area", "year", "m2"]
    assert drop(a, "m2").columns == ["area", "year", "m1"]
    with pytest.raises(StructureError):
        drop(a, "year")
    swapped = rename(a, {"m1": "m2", "m2": "m1"})
    assert swapped.columns == ["area", "year", "m2", "m1"]
    assert rows(swapped, ["area", "year", "m2"]) == [("N", 2020, 10), ("N", 2021, 20), ("S", 2020, 30)]
    with pytest.raises(StructureError):
        calc(a, {"M1": F.lit(1)})


def test_subspace_pivot_unpivot(a):
    sub = subspace(a, area="N")
    assert identifiers(sub) == ["year"] and rows(sub) == [(2020, 10, 1.5), (2021, 20, None)]
    wide = pivot(a.drop("m2"), "area", "m1", ["N", "S"])
    assert rows(wide) == [(2020, 10, 30), (2021, 20, None)]
    long = unpivot(a, "measure", "value", value_type="double")
    assert ("N", 2021, "m2", None) not in rows(long)
    assert len(rows(long)) == 5 and identifiers(long) == ["area", "year", "measure"]


def test_joins(spark, a, b):
    lookup = set_roles(spark.createDataFrame([("N", "North"), ("S", "South")], "area string, name string"),
                       identifiers=["area"])
    out = left_join(a, lookup, using=["area"])
    assert rows(out, ["area", "year", "name"]) == [("N", 2020, "North"), ("N", 2021, "North"), ("S", 2020, "South")]
    bb = rename(b, {"m1": "b1", "m2": "b2"})
    assert len(rows(inner_join(a, bb))) == 2
    full = full_join(a, bb)
    assert len(rows(full)) == 4 and full.where(F.col("area").isNull()).count() == 0
    with pytest.raises(StructureError):
        inner_join(a, b)
    flagged = exists_in(a, b)
    assert rows(flagged) == [("N", 2020, True), ("N", 2021, True), ("S", 2020, False)]


def test_outer_combine_counts_missing_as_zero(a, b):
    out = combine(member(a, "m1"), member(b, "m1"), lambda l, r: F.coalesce(l, F.lit(0)) + F.coalesce(r, F.lit(0)), how="full")
    assert rows(out) == [("E", 2020, 5), ("N", 2020, 11), ("N", 2021, 20), ("S", 2020, 30)]


def test_rank_with_gaps(spark):
    df = set_roles(
        spark.createDataFrame([("g", 1, 5.0), ("g", 2, 7.0), ("g", 3, 7.0), ("g", 4, 1.0), ("h", 5, 2.0)],
                              "grp string, id long, v double"),
        identifiers=["grp", "id"],
    )
    out = rank(df, ["grp"], "v")
    assert rows(out, ["id", "rank"]) == [(1, 3), (2, 1), (3, 1), (4, 4), (5, 1)]


# --------------------------------------------------------------------------- time series

SERIES = [("A", "2020-01", 2), ("A", "2020-02", 5), ("A", "2020-04", -3), ("B", "2020-02", 4)]


@pytest.fixture()
def monthly(spark):
    return set_roles(spark.createDataFrame(SERIES, "k string, t string, v long"), identifiers=["k", "t"])


def test_flow_and_stock(monthly):
    stock = flow_to_stock(monthly, "t")
    assert rows(stock) == [("A", "2020-01", 2), ("A", "2020-02", 7), ("A", "2020-04", 4), ("B", "2020-02", 4)]
    flow = stock_to_flow(monthly, "t")
    assert rows(flow) == [("A", "2020-01", 2), ("A", "2020-02", 3), ("A", "2020-04", -8), ("B", "2020-02", 4)]
    assert rows(stock_to_flow(stock, "t")) == rows(monthly)


def test_fill_time_series(monthly):
    single = fill_time_series(monthly, "t", "single")
    assert len(rows(single)) == 5 and ("A", "2020-03", None) in rows(single)
    assert len(rows(fill_time_series(monthly, "t", "all"))) == 8


def test_timeshift_and_lag(spark, monthly):
    shifted = timeshift(monthly, "t", 11)
    assert ("A", "2020-12", 2) in rows(shifted) and ("A", "2021-03", -3) in rows(shifted)
    q = set_roles(spark.createDataFrame([("x", "2021-Q4", 1), ("y", "2021Q4", 2), ("z", "2021", 3)], "k string, t string, v long"),
                  identifiers=["k", "t"])
    assert rows(timeshift(q, "t", 1)) == [("x", "2022-Q1", 1), ("y", "2022Q1", 2), ("z", "2022", 3)]
    prev = lag(monthly, ["k"], [F.col("t")])
    assert rows(prev) == [("A", "2020-01", None), ("A", "2020-02", 2), ("A", "2020-04", 5), ("B", "2020-02", None)]


def test_time_agg_and_moving_window(monthly):
    assert rows(time_agg(monthly, "t", "Q")) == [("A", "2020-Q1", 7), ("A", "2020-Q2", -3), ("B", "2020-Q1", 4)]
    avg2 = analytic(monthly, "avg", ["k"], [F.col("t")], rows=(-1, 0))
    assert rows(avg2) == [("A", "2020-01", 2.0), ("A", "2020-02", 3.5), ("A", "2020-04", 1.0), ("B", "2020-02", 4.0)]


# --------------------------------------------------------------------------- hierarchies

RULES = [HierarchyRule("R_MAIN", "MAIN", (("N", 1), ("S", 1))), HierarchyRule("R_ALL", "ALL", (("ISL", 1), ("MAIN", 1)))]
H_ROWS = [(2020, "N", 10), (2020, "S", 30), (2020, "MAIN", 40), (2020, "ISL", 5), (2020, "ALL", 50),
          (2021, "N", 20), (2021, "MAIN", 20)]


@pytest.fixture()
def hier(spark):
    return set_roles(spark.createDataFrame(H_ROWS, "year long, code string, v long"), identifiers=["year", "code"])


def test_check_hierarchy_non_null(hier):
    out = check_hierarchy(hier, RULES, "code", mode="non_null", output="all")
    assert rows(out, ["year", "ruleid", "bool_var", "imbalance"]) == [(2020, "R_ALL", False, 5.0), (2020, "R_MAIN", True, 0.0)]
    bad = check_hierarchy(hier, RULES, "code", mode="non_null", output="invalid")
    assert rows(bad, ["year", "ruleid", "errorcode", "errorlevel"]) == [(2020, "R_ALL", "R_ALL", 1)]


def test_check_hierarchy_other_modes(hier):
    pz = check_hierarchy(hier, RULES, "code", mode="partial_zero", output="all")
    assert (2021, "R_MAIN", True, 0.0) in rows(pz, ["year", "ruleid", "bool_var", "imbalance"])
    pn = check_hierarchy(hier, RULES, "code", mode="partial_null", output="all")
    assert (2021, "R_MAIN", None, None) in rows(pn, ["year", "ruleid", "bool_var", "imbalance"])
    az = check_hierarchy(hier, RULES, "code", mode="always_zero", output="all")
    assert len(rows(az)) == 4
    an = check_hierarchy(hier, RULES, "code", mode="always_null", output="all")
    assert (2021, "R_ALL", None, None) in rows(an, ["year", "ruleid", "bool_var", "imbalance"])
    nz = check_hierarchy(hier, RULES, "code", mode="non_zero", output="all")
    assert len(rows(nz)) == 4


def test_hierarchy_rollup_modes(hier):
    leaves = hier.where(F.col("code").isin("N", "S", "ISL"))
    nn = hierarchy(leaves, RULES, "code", mode="non_null")
    assert rows(nn, ["year", "code", "v"]) == [(2020, "ALL", 45), (2020, "MAIN", 40)]
    pz = hierarchy(leaves, RULES, "code", mode="partial_zero")
    assert rows(pz, ["year", "code", "v"]) == [(2020, "ALL", 45), (2020, "MAIN", 40), (2021, "ALL", 20), (2021, "MAIN", 20)]
    assert identifiers(pz) == ["year", "code"]


def test_hierarchy_rejects_cycles(hier):
    cyclic = [HierarchyRule("R1", "A", (("B", 1),)), HierarchyRule("R2", "B", (("A", 1),))]
    with pytest.raises(StructureError):
        hierarchy(hier, cyclic, "code")


def test_dataset_mod_concat_boolean(spark, a, b):
    from statframe.operators import boolean, concat, mod

    assert rows(mod(member(a, "m1"), member(b, "m1"))) == [("N", 2020, 0), ("N", 2021, None)]
    s1 = set_roles(spark.createDataFrame([("k", "ab")], "id string, s string"), identifiers=["id"])
    s2 = set_roles(spark.createDataFrame([("k", "cd")], "id string, s string"), identifiers=["id"])
    assert rows(concat(s1, s2)) == [("k", "abcd")]
    t = set_roles(spark.createDataFrame([("x", True), ("y", None), ("z", False)], "id string, v boolean"), identifiers=["id"])
    f = set_roles(spark.createDataFrame([("x", None), ("y", False), ("z", False)], "id string, v boolean"), identifiers=["id"])
    assert rows(boolean(t, f, "and")) == [("x", None), ("y", False), ("z", False)]
    assert rows(boolean(t, f, "or")) == [("x", True), ("y", None), ("z", False)]
    assert rows(boolean(t, f, "xor")) == [("x", None), ("y", None), ("z", False)]


def test_key_violations(spark):
    from statframe.roles import key_violations

    df = set_roles(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v long"), identifiers=["k"])
    assert rows(key_violations(df)) == [("a", 2), (None, 1)]


def test_number_casts(spark):
    from statframe.functions import cast_number, exp

    df = spark.createDataFrame([(" 1.5 ",), ("1e3",), ("1,5",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(cast_number("s")).collect()] == [1.5, 1000.0, None, None, None]
    assert df.select(exp(F.lit(0))).first()[0] == 1.0


def test_fill_keeps_compact_quarter_notation(spark):
    q = set_roles(spark.createDataFrame([("x", "2021Q1", 1), ("x", "2021Q4", 4)], "k string, t string, v long"),
                  identifiers=["k", "t"])
    assert rows(fill_time_series(q, "t", "single")) == [("x", "2021Q1", 1), ("x", "2021Q2", None), ("x", "2021Q3", None),
                                                        ("x", "2021Q4", 4)]


def test_row_frames_break_ties_by_identifiers(spark):
    df = set_roles(spark.createDataFrame([("g", 3, 1.0, 30), ("g", 1, 1.0, 10), ("g", 2, 1.0, 20)],
                                         "grp string, id long, o double, v long"),
                   identifiers=["grp", "id"], attributes=["o"])
    prev = lag(df, ["grp"], ["o"])
    assert rows(prev, ["id", "v"]) == [(1, None), (2, 10), (3, 20)]
    running = analytic(df, "sum", ["grp"], ["o"], rows=(None, 0))
    assert rows(running, ["id", "v"]) == [(1, 10), (2, 30), (3, 60)]


def test_ratio_to_report_with_null_keys_and_grand_total(spark):
    df = set_roles(spark.createDataFrame([("a", 1, 1.0), ("a", 2, 3.0), (None, 3, 2.0), (None, 4, 0.0)],
                                         "g string, id long, v double"), identifiers=["g", "id"])
    for small in (False, True):
        assert rows(ratio_to_report(df, ["g"], small)) == [("a", 1, 0.25), ("a", 2, 0.75), (None, 3, 1.0), (None, 4, 0.0)]
    assert rows(ratio_to_report(df, []), ["id", "v"]) == [(1, 1 / 6), (2, 0.5), (3, 1 / 3), (4, 0.0)]


def test_cross_join_with_condition_and_combined_projection(spark, a):
    from statframe.operators import cross_join, keep_drop_rename

    limits = set_roles(spark.createDataFrame([("lo", 15), ("hi", 25)], "band string, cap long"), identifiers=["band"])
    under = cross_join(keep(a, "m1"), limits, F.col("m1") < F.col("cap"))
    assert rows(under, ["area", "year", "band"]) == [("N", 2020, "hi"), ("N", 2020, "lo"), ("N", 2021, "hi")]
    assert identifiers(under) == ["area", "year", "band"]
    out = keep_drop_rename(a, keep_=["m1", "m2"], drop_=["m2"], rename_={"m1": "value"})
    assert out.columns == ["area", "year", "value"] and roles(out)["value"] == MEASURE


def test_annual_aggregation_and_period_indicator(spark, monthly):
    from statframe.operators import period_indicator

    assert rows(time_agg(monthly, "t", "A")) == [("A", "2020", 4), ("B", "2020", 4)]
    flagged = period_indicator(monthly, "t")
    assert {r.period_freq for r in flagged.collect()} == {"M"}


def test_check_returns_failing_rows_only(a):
    cond = compare(member(a, "m1"), 25, "<")
    out = check(cond, errorcode="TOO_BIG", errorlevel=2, output="invalid")
    assert rows(out) == [("S", 2020, "TOO_BIG", 2)]


def test_exists_in_retains_and_range_frames(spark, a, b, monthly):
    assert rows(exists_in(a, b, retain="true")) == [("N", 2020, True), ("N", 2021, True)]
    assert rows(exists_in(a, b, retain="false")) == [("S", 2020, False)]
    idx = F.expr("cast(substr(t, 1, 4) as int) * 12 + cast(substr(t, 6, 2) as int)")
    within_two_months = analytic(monthly, "sum", ["k"], [idx], range_=(-1, 0))
    assert rows(within_two_months) == [("A", "2020-01", 2), ("A", "2020-02", 7), ("A", "2020-04", -3), ("B", "2020-02", 4)]
    med = analytic(monthly, "median", ["k"])
    assert rows(med) == [("A", "2020-01", 2.0), ("A", "2020-02", 2.0), ("A", "2020-04", 2.0), ("B", "2020-02", 4.0)]


def test_hierarchy_all_output_prefers_computed_parents(hier):
    out = hierarchy(hier, RULES, "code", mode="non_null", output="all")
    got = {(r.year, r.code): r.v for r in out.collect()}
    assert got[(2020, "ALL")] == 45 and got[(2020, "MAIN")] == 40
    assert got[(2021, "MAIN")] == 20 and got[(2021, "N")] == 20
    full = check_hierarchy(hier, RULES, "code", mode="non_null", output="all_measures")
    assert rows(full, ["year", "ruleid", "v", "bool_var"]) == [(2020, "R_ALL", 50, False), (2020, "R_MAIN", 40, True)]
