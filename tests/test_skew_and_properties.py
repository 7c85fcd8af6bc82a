"""Order statistics on a hot group against brute force, and algebraic properties of operators."""

from __future__ import annotations

import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statframe import set_roles
from statframe.operators import flow_to_stock, group_median, group_quantiles, rank_within, stock_to_flow, union


def skewed_rows(seed: int = 5):
    rnd = random.Random(seed)
    rows = [("hot", i, float(rnd.randint(0, 400))) for i in range(6000)]
    rows += [(f"g{j}", 10_000 + j, float(rnd.randint(0, 9))) for j in range(300)]
    rows += [(None, 20_000 + k, float(k % 3)) for k in range(50)]
    rows += [("hot", 30_000 + k, None) for k in range(20)]
    rows += [("empty", 40_000, None)]
    return rows


def test_rank_on_a_hot_group_matches_brute_force(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "grp string, id long, v double").where(F.col("v").isNotNull())
    got = {r.id: r.rank for r in rank_within(df, ["grp"], "v", "rank").collect()}
    by_group: dict = {}
    for g, i, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append((i, v))
    for g, members in by_group.items():
        values = [v for _, v in members]
        for i, v in members:
            assert got[i] == 1 + sum(1 for w in values if w > v), (g, i)
    assert len(got) == sum(len(m) for m in by_group.values())


def test_median_on_a_hot_group_matches_brute_force(spark):
    rows = skewed_rows(11)
    df = spark.createDataFrame(rows, "grp string, id long, v double")
    got = {r.grp: r.median for r in group_median(df, ["grp"], "v").collect()}
    expected: dict = {}
    for g, _, v in rows:
        expected.setdefault(g, [])
        if v is not None:
            expected[g].append(v)
    assert set(got) == set(expected)
    for g, values in expected.items():
        assert got[g] == (statistics.median(values) if values else None), g


def test_quantiles_match_brute_force(spark):
    """Values over many magnitudes, both signs, ties, infinite ones, and a group of one."""
    rnd = random.Random(3)
    rows = [("a", rnd.choice([-1, 1]) * 10 ** rnd.uniform(-9, 9)) for _ in range(500)] + [("a", 0.0)] * 40 + [("b", 7.0), ("b", None), ("c", float("inf")), ("c", 1.0), ("c", 2.0)]
    got = group_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"low": 0.25, "mid": 0.5, "high": 0.9})
    for r in got.collect():
        values = sorted(v for g, v in rows if g == r.g and v is not None)
        for q, found in ((0.25, r.low), (0.5, r.mid)) + (((0.9, r.high),) if r.g != "c" else ()):
            at = q * (len(values) - 1)
            low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
            wanted = low + (high - low) * (at - int(at)) if at > int(at) else low
            assert abs(found - wanted) <= 1e-9 * abs(found), (r.g, q)


def test_rank_orders_text_and_dates(spark):
    rows = [("ab", "2021-01-02"), ("abcde", "1969-12-31"), ("abcd", "2021-01-02"), ("é", None), (None, "2022-01-01"), ("", "1970-01-01")]
    df = spark.createDataFrame(rows, "s string, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    assert {r.s: r.rank for r in rank_within(df, [], "s", descending=False).collect()} == {"": 1, "ab": 2, "abcd": 3, "abcde": 4, "é": 5, None: 6}
    assert {r.s: r.rank for r in rank_within(df, [], "t").collect()} == {None: 1, "ab": 2, "abcd": 2, "": 4, "abcde": 5, "é": 6}


keys = st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5)), min_size=1, max_size=12, unique=True)


@settings(max_examples=8, deadline=None)
@given(keys, st.integers(-50, 50))
def test_union_with_itself_is_itself(spark, pairs, v):
    rows = [(k, t, v + t) for k, t in pairs]
    ds = set_roles(spark.createDataFrame(rows, "k string, t long, v long"), identifiers=["k", "t"])
    assert sorted(tuple(r) for r in union(ds, ds).collect()) == sorted(rows)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(2019, 2024), st.integers(-99, 99)), min_size=1, max_size=12,
                unique_by=lambda r: (r[0], r[1])))
def test_stock_to_flow_undoes_flow_to_stock(spark, rows):
    data = [(k, str(y), v) for k, y, v in rows]
    ds = set_roles(spark.createDataFrame(data, "k string, t string, v long"), identifiers=["k", "t"])
    back = stock_to_flow(flow_to_stock(ds, "t"), "t")
    assert sorted(tuple(r) for r in back.collect()) == sorted(data)
