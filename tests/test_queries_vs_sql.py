"""Every plan with reference SQL gives the same rows as DuckDB, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from statframe.plans.catalog import analyses
from statframe.plans.oracle import oracle_queries

from .compare import assert_same, duck

PLANS = {name: fn for name, fn in analyses().items() if name in oracle_queries()}


def test_every_sql_file_belongs_to_an_analysis():
    assert set(oracle_queries()) == set(PLANS)


# sf0.001 holds only annual series, so it also covers analyses with empty inputs
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql(spark, tables, name, folder):
    base = os.path.join(tables, folder)
    con = duck(base)
    assert_same(PLANS[name](spark, base), con, oracle_queries()[name], f"{name}@{folder}")


# only the largest tables hold monthly series
MONTHLY = ["obs_range_window", "obs_half_year_totals", "obs_year_on_year", "obs_fill_all", "obs_seasonal_adjustment"]
