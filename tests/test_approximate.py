"""Approximate aggregates checked against exact values computed by brute force."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from statframe.plans import returns


def test_approx_distinct_within_five_percent(spark, tables):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(tables, folder)
        approx = returns.returns_approx_distinct_units(spark, base)
        exact = returns.returns_typed(spark, base).groupBy("reporter_id").agg(
            F.count_distinct("unit_id").alias("exact"), F.count(F.lit(1)).alias("n")
        )
        rows = approx.join(exact, ["reporter_id"], "full").collect()
        assert len(rows) == approx.count()
        for r in rows:
            assert r.n_rows == r.n
            assert abs(r.approx_units - r.exact) <= 0.05 * r.exact


def test_approx_median_rank_bound(spark, tables):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(tables, folder)
        approx = {(r.region_code, r.period): r for r in returns.returns_approx_median(spark, base).collect()}
        values: dict = {}
        for r in returns.returns_register_inner(spark, base).select("region_code", "period", "turnover").collect():
            values.setdefault((r.region_code, r.period), [])
            if r.turnover is not None:
                values[(r.region_code, r.period)].append(float(r.turnover))
        assert set(approx) == set(values)
        for key, row in approx.items():
            vals = sorted(values[key])
            assert row.n_turnover == len(vals)
            if not vals:
                assert row.approx_median is None
                continue
            n = len(vals)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row.approx_median]
            assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
