"""Samples, calibrated weights and response rates against plain Python on small frames made up here."""

from __future__ import annotations

import hashlib
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from statframe.operators import calibrate, draw_sample, unit_rates


def expected_sample(rows, share):
    """Allocate round by round: strata whose part reaches their size are taken whole, the rest is shared anew."""
    strata = defaultdict(list)
    for unit, section, size in rows:
        strata[section].append((unit, size))
    n = {s: len(units) for s, units in strata.items()}
    spread = {s: statistics.pstdev([x for _, x in units if x is not None] or [0]) for s, units in strata.items()}
    left, open_strata, part = math.ceil(len(rows) / share), set(strata), {}
    while open_strata:
        total = sum(n[s] * spread[s] for s in open_strata)
        now = {s: left * n[s] * spread[s] / total if total else 0 for s in open_strata}
        full = {s for s in open_strata if now[s] >= n[s]}
        part |= {s: n[s] for s in full} if full else now
        left, open_strata = left - sum(n[s] for s in full), open_strata - full if full else set()
    out = {}
    for s, units in strata.items():
        m = min(n[s], max(2, math.floor(part[s] + 0.5)))
        drawn = sorted(units, key=lambda u: hashlib.sha256(str(u[0]).encode()).hexdigest())[:m]
        out |= {u: (s, n[s], m) for u, _ in drawn}
    return out


@pytest.mark.parametrize("spreads", [{"A": 1, "B": 30, "C": 900, None: 40}, {"A": 0, "B": 0}, {"A": 0, "B": 500}, {"A": 5, "B": 5}])
def test_sample_takes_varied_strata_whole(spark, spreads):
    rng, rows = random.Random(3), []
    for k, (section, spread) in enumerate(spreads.items()):
        rows += [(1000 * k + i, section, rng.choice([None, round(rng.uniform(0, spread) + 5)]) if spread else 5) for i in range((300, 40, 12, 1)[k])]
    frame = spark.createDataFrame(rows, "unit long, section string, size int")
    got = draw_sample(frame, "unit", "size", ["section"], 10).collect()
    assert {r.unit: (r.section, r.n_frame, r.n_sample) for r in got} == expected_sample(rows, 10)
    assert len({r.unit for r in got}) == len(got) and all(r.weight == r.n_frame / r.n_sample for r in got)


def test_sample_of_an_empty_frame(spark):
    assert draw_sample(spark.createDataFrame([], "unit long, section string, size int"), "unit", "size", ["section"], 10).count() == 0


def test_calibrated_weights_equal_those_of_single_rows(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["q1", "q2"]), rng.choice(["x", "y", None]), rng.choice(["a", "b", "c"]), rng.random() < 0.4) for i in range(400)]
    rows += [(900, "q1", "lonely", "a", False), (901, "q3", "x", "a", False)]  # a group and a quarter without a response
    frame = spark.createDataFrame(rows, "unit long, period string, region string, section string, responded boolean")
    got = {r.unit: r.weight for r in calibrate(frame, "responded", ["period"], ["region", "section"], rounds=20).collect()}
    weights = {r[0]: 1.0 for r in rows if r[4]}
    for _ in range(20):
        for margin in (2, 3):
            frame_rows, weighted = defaultdict(int), defaultdict(float)
            for r in rows:
                frame_rows[r[1], r[margin]] += 1
                weighted[r[1], r[margin]] += weights.get(r[0], 0)
            for r in rows:
                if r[4]:
                    weights[r[0]] *= frame_rows[r[1], r[margin]] / weighted[r[1], r[margin]]
    assert got == pytest.approx(weights)


def test_rates_follow_own_history(spark):
    rows = [(1, True, True)] * 9 + [(1, False, True)] + [(2, False, True)] * 10 + [(3, True, True)] + [(4, True, False)]
    rates = {r.unit: r.rate for r in unit_rates(spark.createDataFrame(rows, "unit int, hit boolean, past boolean"), "unit", "hit", "past").collect()}
    common = 10 / 21
    assert rates[4] == pytest.approx(common)  # nothing is known of it: its only row is not to be learned from
    assert rates[2] < common < rates[3] and common < rates[1] < 0.9
    alike = spark.createDataFrame([(u, i % 2 == 0, True) for u in range(5) for i in range(4)], "unit int, hit boolean, past boolean")
    assert all(r.rate == pytest.approx(0.5) for r in unit_rates(alike, "unit", "hit", "past").collect())
    assert unit_rates(alike.where(F.lit(False)), "unit", "hit", "past").count() == 0


def test_propensities_tell_later_responses(spark, tables):
    from statframe.plans.returns import latest_from
    from statframe.plans.survey import response_propensity

    base = f"{tables}/sf0.01"
    hits = latest_from(spark, base, ("turnover",)).where("turnover is not null").select("unit_id", "period", F.lit(1).alias("hit"))
    rows = response_propensity(spark, base).join(hits, ["unit_id", "period"], "left").toPandas()
    hit = rows["hit"].notna()
    assert abs(rows["probability"].mean() - hit.mean()) < 0.05
    rank, n = rows["probability"].rank(), hit.sum()
    assert (rank[hit].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) > 0.58
