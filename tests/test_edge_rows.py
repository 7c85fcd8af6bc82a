"""Rows that operators must neither lose nor mix up, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statframe import StructureError, set_roles
from statframe.functions import scalar
from statframe.functions.periods import period_freq
from statframe.operators import HierarchyRule, aggregate, fill_time_series, hierarchy, multiply, subtract, time_agg
from statframe.plans.observations import ratio_to_earlier
from statframe.plans.register import CHANGE_FIELDS, REGISTER_COLUMNS, apply_changes
from statframe.streaming.register import CHANGES_SCHEMA


def series(spark, rows):
    return set_roles(spark.createDataFrame(rows, "k string, t string, v double"), identifiers=["k", "t"])


@pytest.mark.parametrize("limits", ["single", "all"])
def test_filling_keeps_every_input_row(spark, limits):
    rows = [("A", "2021-Q1", 1.0), ("A", "2021-Q3", 3.0), ("W", "2021-W05", 5.0), ("A", "spoilt", 7.0), (None, "2021-Q2", 9.0), ("A", "2021-Q3", 3.0)]
    got = [tuple(r) for r in fill_time_series(series(spark, rows), "t", limits).collect()]
    assert all(got.count(r) == rows.count(r) for r in rows)
    assert got.count(("A", "2021-Q2", None)) == 1


def test_median_with_having_null_groups_and_no_grouping(spark):
    rows = [("a", 1, 1.0, 10.0), ("a", 2, 3.0, None), (None, 1, 5.0, 50.0), (None, 2, 7.0, 70.0), (None, 3, 9.0, 90.0)]
    ds = set_roles(spark.createDataFrame(rows, "g string, n int, x double, y double"), identifiers=["g", "n"])
    assert {tuple(r) for r in aggregate(ds, "median", by=["g"]).collect()} == {("a", 2.0, 10.0), (None, 7.0, 70.0)}
    assert [tuple(r) for r in aggregate(ds, "median", by=["g"], having=F.count("*") > 2).collect()] == [(None, 7.0, 70.0)]
    assert [tuple(r) for r in aggregate(ds, "median").collect()] == [(5.0, 60.0)]


def test_frequencies_of_one_series_are_kept_apart(spark):
    rows = [("A", "2020", "A", 100.0), ("A", "2021", "A", 200.0), ("A", "2020-Q1", "Q", 1.0), ("A", "2021-Q1", "Q", 3.0)]
    ds = set_roles(spark.createDataFrame(rows, "k string, t string, freq string, v double"), identifiers=["k", "t"], attributes=["freq"])
    got = {r.t: r.v for r in ratio_to_earlier(ds, "t", {"A": 1, "Q": 4}).collect()}
    assert got == {"2021": 2.0, "2021-Q1": 3.0}


def test_finer_target_is_refused(spark):
    with pytest.raises(Exception, match="can't aggregate to 'Q'"):
        time_agg(series(spark, [("A", "2021", 1.0)]), "t", "Q").collect()


def test_two_rules_for_one_code_are_refused(spark):
    rules = [HierarchyRule("r1", "P", (("A", 1),)), HierarchyRule("r2", "P", (("B", 1),))]
    with pytest.raises(StructureError):
        hierarchy(series(spark, [("A", "2021", 1.0)]), rules, "k")


def test_closure_sets_the_death_date_only(spark):
    unit = dict.fromkeys(REGISTER_COLUMNS) | {"unit_id": 1, "unit_name": "Old", "employees": 5}
    kinds = {"unit_id": "long", "enterprise_id": "long", "employees": "int", "birth_date": "date", "death_date": "date", "updated_at": "timestamp_ntz"}
    register = spark.createDataFrame([tuple(unit.values())], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in REGISTER_COLUMNS))
    day = dt.date(2024, 1, 2)
    change = {"unit_name": "New", "region_code": "M1A", "activity_code": "A1", "size_class": "0-9", "employees": 9, "death_date": day}
    changes = spark.createDataFrame([(1, 1, "D", dt.datetime(2024, 1, 1), *(change[f] for f in CHANGE_FIELDS))], CHANGES_SCHEMA)
    row = apply_changes(register, changes).first()
    assert (row.unit_name, row.region_code, row.employees, row.death_date) == ("Old", None, 5, day)


def test_casts_and_whole_text_patterns(spark):
    row = spark.range(1).select(
        scalar.cast_date(F.lit("31/12/2020"), "dd/MM/yyyy").alias("date"), scalar.cast_date(F.lit("soon")).alias("bad_date"),
        period_freq(F.lit("2021\n")).alias("freq"), scalar.match_characters(F.lit("12\n"), "[0-9]+").alias("match"),
        scalar.cast_string(F.lit(5)).alias("text"), scalar.log(F.lit(8), 2).alias("log"), scalar.nvl(F.lit(None).cast("int"), 3).alias("nvl"),
        scalar.round_half_up(F.lit("2.5").cast("decimal(3,1)")).cast("int").alias("round"),
    ).first()
    assert tuple(row) == (dt.date(2020, 12, 31), None, None, False, "5", 3.0, 3, 3)


def test_subtract_and_multiply(spark):
    a, b = series(spark, [("A", "2021", 6.0), ("B", "2021", 1.0)]), series(spark, [("A", "2021", 4.0)])
    assert [r.v for r in subtract(a, b).collect()] == [2.0] and [r.v for r in multiply(a, b).collect()] == [24.0]
