"""Physical plans: JVM-only expressions, single scans, pushed filters and pruned columns."""

from __future__ import annotations

import os

import pytest

from statframe.plans import observations, returns
from statframe.plans.catalog import analyses

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANS = analyses()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_in_plans(spark, tables, name):
    text = plan_text(PLANS[name](spark, os.path.join(tables, "sf0.01")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_datapoint_validation_scans_once(spark, tables):
    df = returns.returns_datapoint_all(spark, os.path.join(tables, "sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 1


@pytest.mark.parametrize("name", ["obs_export_share", "obs_join_apply_outer", "obs_flows_full_join", "returns_weekly_intake", "obs_ratio_to_report",
                                  "returns_panel_union", "returns_panel_symdiff", "order_series", "business_demography"])
def test_table_is_read_once(spark, tables, name):
    df = PLANS[name](spark, os.path.join(tables, "sf0.01"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_filters_reach_the_scan(spark, tables):
    df = observations.obs_subspace(spark, os.path.join(tables, "sf0.01"))
    text = plan_text(df)
    assert "EqualTo(indicator,TURN)" in text and "EqualTo(ref_area,NAT)" in text


def test_columns_are_pruned(spark, tables):
    df = observations.obs_flow_to_stock(spark, os.path.join(tables, "sf0.01"))
    schema = df._jdf.queryExecution().executedPlan().toString()
    assert "obs_status" not in schema and "unit_mult" not in schema


@pytest.mark.parametrize("name", ["returns_latest", "obs_latest", "register_apply_changes", "returns_key_violations"])
def test_hot_keys_are_reduced_before_the_shuffle(spark, tables, name):
    text = plan_text(PLANS[name](spark, os.path.join(tables, "sf0.01")))
    assert "partial_" in text, name
