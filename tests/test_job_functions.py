"""Operators that a job file declares, and the register's history against its merged state."""

import os

import pytest
from statframe.plans.register import CHANGE_FIELDS, register_apply_changes, register_history


def job(scratch_dir, call="share_of(v, 4)", **function):
    declared = {"name": "share_of", "parameters": "part DOUBLE, whole DOUBLE", "returns": "DOUBLE", "body": "try_divide(part, whole)"} | function
    return {
        "functions": [declared],
        "inputs": [{"name": "a", "format": "parquet", "location": f"{scratch_dir}/in"}],
        "steps": [{"name": "b", "sql": "SELECT share_of(v, 2) AS v FROM a"}, {"name": "c", "sql": f"SELECT {call} AS v FROM b"}],
        "outputs": [{"name": "b", "location": f"{scratch_dir}/b"}, {"name": "c", "location": f"{scratch_dir}/c"}],
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_versions_are_the_merged_register(spark, tables, folder):
    base = os.path.join(tables, folder)
    last = register_history(spark, base).where("valid_to is null").select("unit_id", *CHANGE_FIELDS)
    merged = register_apply_changes(spark, base).select("unit_id", *CHANGE_FIELDS)
    assert last.count() == merged.count() and last.exceptAll(merged).count() == 0
