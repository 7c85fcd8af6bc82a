"""Production plans on small inputs built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from statframe import identifiers, measures
from statframe.functions import completed_years, instr, period_end, period_index, period_start, shift_period
from statframe.plans.quality import classify_returns, small_active_returns
from statframe.plans.register import apply_changes
from statframe.plans.returns import latest_returns, type_returns
from statframe.streaming import merge_latest

RAW = "return_id string, unit_id string, reporter_id string, period string, region_code string, activity_code string, " \
      "turnover string, exports string, employees string, active_flag string, received_at string, comment string"


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_typing_dirty_values(spark):
    # made-up raw returns with the kinds of dirt the export produces
    rows = [
        ("R1", " 000000000042 ", "x", " 2021-q3 ", " m1a ", " C1", " 1234.5 ", "12,50", "12.0", "TRUE", "2021-10-01T10:00:00", None),
        ("R2", "", "x", "2021Q5", None, "", "n/a", "-7", " -3 ", "0", "2021-02-30 10:00:00", "a;b;c"),
        ("R3", "12a", "x", "", "M2D", None, "99999999999999999999999.00", "", "unknown", "yes", "garbage", ""),
    ]
    typed = type_returns(raw_rows(spark, rows))
    got = {r.return_id: r for r in typed.collect()}
    r1, r2, r3 = got["R1"], got["R2"], got["R3"]
    assert (r1.unit_id, r1.period, r1.region_code, r1.activity_code) == (42, "2021Q3", "M1A", "C1")
    assert (r1.turnover, r1.exports, r1.employees, r1.active) == (Decimal("1234.50"), None, None, True)
    assert r1.received_at == dt.datetime(2021, 10, 1, 10, 0, 0)
    assert (r2.unit_id, r2.period, r2.activity_code, r2.turnover, r2.exports, r2.employees, r2.active) == (
        None, None, None, None, Decimal("-7.00"), -3, False)
    assert r2.received_at is None and r2.comment == "a;b;c"
    assert (r3.unit_id, r3.period, r3.turnover, r3.employees, r3.active, r3.received_at) == (None, None, None, None, None, None)
    assert identifiers(typed) == ["return_id"] and measures(typed) == ["turnover", "exports", "employees"]


def test_latest_ordering_and_copies(spark):
    rows = [
        ("R1", "1", "x", "2021Q1", "M1A", "A1", "10.00", "0", "1", "true", "2021-04-01 00:00:00", None),
        ("R2", "1", "x", "2021Q1", "M1A", "A1", "20.00", "0", "1", "true", "2021-05-01 00:00:00", None),
        ("R2", "1", "x", "2021Q1", "M1A", "A1", "20.00", "0", "1", "true", "2021-05-01 00:00:00", None),
        ("R0", "1", "x", "2021Q2", "M1A", "A1", "1.00", "0", "1", "true", None, None),
        ("R9", "1", "x", "2021Q2", "M1A", "A1", "2.00", "0", "1", "true", None, None),
        ("R3", "2", "x", "2021Q1", "M1A", "A1", "5.00", "0", "1", "true", "2021-05-01 00:00:00", None),
        ("R4", "2", "x", "2021Q1", "M1A", "A1", "6.00", "0", "1", "true", "2021-05-01 00:00:00", None),
        ("R5", None, "x", "2021Q1", "M1A", "A1", "6.00", "0", "1", "true", "2021-05-01 00:00:00", None),
    ]
    latest = latest_returns(type_returns(raw_rows(spark, rows)))
    got = sorted((r.unit_id, r.period, r.return_id) for r in latest.collect())
    assert got == [(1, "2021Q1", "R2"), (1, "2021Q2", "R9"), (2, "2021Q1", "R4")]
    assert identifiers(latest) == ["unit_id", "period"]


def test_streaming_merge_matches_batch_latest(spark):
    rows = [
        ("R1", "1", "x", "2021Q1", "M1A", "A1", "10.00", "0", "1", "true", "2021-04-01 00:00:00", None),
        ("R2", "1", "x", "2021Q1", "M1A", "A1", "20.00", "0", "1", "true", "2021-05-01 00:00:00", None),
        ("R3", "2", "x", "2021Q1", "M1A", "A1", "5.00", "0", "1", "true", None, None),
    ]
    typed = type_returns(raw_rows(spark, rows))
    first = latest_returns(typed.where(F.col("return_id") == "R2"))
    late = latest_returns(typed.where(F.col("return_id") != "R2"))
    merged = merge_latest(merge_latest(None, first), late)
    assert sorted((r.unit_id, r.return_id) for r in merged.collect()) == [(1, "R2"), (2, "R3")]


def test_extract_step(spark):
    rows = [
        ("R1", " 7 ", "x", "2021Q1", "M1A", "A1", "1", "0", " 3 ", " True ", "2021-04-01 00:00:00", None),
        ("R2", "8", "x", "2021Q1", "M1A", "A1", "1", "0", "10", "true", "2021-04-01 00:00:00", None),
        ("R3", "  ", "x", "2021Q1", "M1A", "A1", "1", "0", "-1", "1", "2021-04-01 00:00:00", None),
        ("R4", "9", "x", "2021Q1", "M1A", "A1", "1", "0", "2.0", "true", "2021-04-01 00:00:00", None),
        ("R5", "9", "x", "2021Q1", "M1A", "A1", "1", "0", "2", "maybe", "2021-04-01 00:00:00", None),
    ]
    out = small_active_returns(raw_rows(spark, rows))
    assert out.columns == ["return_id", "unit_id"]
    assert sorted(tuple(r) for r in out.collect()) == [("R1", "7"), ("R3", None)]


def test_classify_returns(spark):
    rows = [
        ("R1", None, "x", "2021Q1", None, None, "1", None, None, None, "2021-04-01 00:00:00", None),
        ("R2", "1", "x", "bad", None, None, "1", None, None, None, "2021-04-01 00:00:00", None),
        ("R3", "1", "x", "2021Q1", None, None, None, None, None, None, "2021-04-01 00:00:00", None),
        ("R4", "2", "x", "2021Q1", None, None, "1", None, None, None, "2021-04-01 00:00:00", None),
        ("R5", "1", "x", "2021Q1", None, None, "1", None, None, None, "2021-04-01 00:00:00", None),
        ("R5", "1", "x", "2021Q1", None, None, "1", None, None, None, "2021-04-01 00:00:00", None),
    ]
    register = spark.createDataFrame([(1,)], "unit_id long")
    out = classify_returns(type_returns(raw_rows(spark, rows)), register)
    got = sorted((r.return_id, r.reason) for r in out.collect())
    assert got == [("R1", "no_unit"), ("R2", "no_period"), ("R3", "no_turnover"), ("R4", "unknown_unit"), ("R5", None)]


REG = "unit_id long, enterprise_id long, unit_name string, region_code string, activity_code string, size_class string, " \
      "employees int, legal_form string, birth_date date, death_date date, updated_at timestamp_ntz"
CHG = "change_id long, unit_id long, op string, changed_at timestamp_ntz, unit_name string, region_code string, " \
      "activity_code string, size_class string, employees int, death_date date"


def t(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def test_apply_changes(spark):
    register = spark.createDataFrame(
        [(1, 10, "One", "M1A", "A1", "0-9", 3, "SA", dt.date(2000, 1, 1), None, t(1))], REG)
    changes = spark.createDataFrame([
        (1, 1, "U", t(5), None, "M2A", None, None, 12, None),
        (2, 1, "U", t(3), "Old", "M3A", None, None, None, None),
        (2, 1, "U", t(3), "Old", "M3A", None, None, None, None),
        (3, 1, "D", t(6), None, None, None, None, None, dt.date(2025, 2, 1)),
        (4, 2, "U", t(2), "Ignored", None, None, None, None, None),
        (5, 2, "I", t(4), "Two", "M4A", None, None, None, None),
        (6, 2, "U", t(7), None, None, "B2", None, None, None),
        (7, 3, "D", t(8), None, None, None, None, None, dt.date(2025, 3, 1)),
        (8, 4, "I", t(9), "Four", None, None, None, None, None),
        (9, 4, "I", t(9), None, "M1B", None, None, None, None),
    ], CHG)
    out = {r.unit_id: r for r in apply_changes(register, changes).collect()}
    assert set(out) == {1, 2, 4}
    one = out[1]
    assert (one.unit_name, one.region_code, one.employees, one.death_date, one.updated_at) == (
        "Old", "M2A", 12, dt.date(2025, 2, 1), t(6))
    two = out[2]
    assert (two.unit_name, two.region_code, two.activity_code, two.enterprise_id, two.updated_at) == (
        "Two", "M4A", "B2", None, t(7))
    assert (out[4].unit_name, out[4].region_code) == ("Four", "M1B")


def test_period_functions(spark):
    df = spark.createDataFrame([("2021-Q3",), ("2021Q4",), ("2021-07",), ("2021",), ("2021-13",)], "p string")
    got = df.select(
        period_index("p").alias("i"), period_start("p").alias("s"), period_end("p").alias("e"),
        shift_period(F.col("p"), 1).alias("n"),
    ).collect()
    assert [tuple(r) for r in got[:4]] == [
        (2021 * 12 + 6, dt.date(2021, 7, 1), dt.date(2021, 9, 30), "2021-Q4"),
        (2021 * 12 + 9, dt.date(2021, 10, 1), dt.date(2021, 12, 31), "2022Q1"),
        (2021 * 12 + 6, dt.date(2021, 7, 1), dt.date(2021, 7, 31), "2021-08"),
        (2021 * 12, dt.date(2021, 1, 1), dt.date(2021, 12, 31), "2022"),
    ]
    assert got[4].i is None


def test_instr_and_age(spark):
    df = spark.createDataFrame([("a;b;c",), ("a;b",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(instr(F.col("s"), ";", 1, 2)).collect()] == [4, 0, 0, None]
    ages = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
         (dt.date(2000, 5, 5), dt.date(2021, 5, 5))], "b date, d date")
    assert [r[0] for r in ages.select(completed_years("b", "d")).collect()] == [20, 21, 21]


def test_latest_with_one_hot_unit_quarter(spark):
    # made-up resubmissions: one unit-quarter filed 500 times, plus copies of each row
    rows = []
    for i in range(500):
        stamp = f"2021-04-{1 + i % 28:02d} {i % 24:02d}:00:00"
        rows.append((f"R{i:05d}", "7", "x", "2021Q1", "M1A", "A1", f"{i}.00", "0", "1", "true", stamp, None))
    rows += rows[:50]
    rows.append(("S1", "8", "x", "2021Q1", "M1A", "A1", "1.00", "0", "1", "true", "2021-04-01 00:00:00", None))
    latest = latest_returns(type_returns(raw_rows(spark, rows)))
    got = {(r.unit_id, r.period): r.return_id for r in latest.collect()}
    hot = [r for r in rows if r[1] == "7"]
    newest = max(hot, key=lambda r: (r[10], r[0]))
    assert got == {(7, "2021Q1"): newest[0], (8, "2021Q1"): "S1"}


def test_valid_returns_keep_the_typed_layout(spark):
    rows = [("R1", "1", "x", "2021Q1", None, None, "1", None, None, None, "2021-04-01 00:00:00", None)]
    typed = type_returns(raw_rows(spark, rows))
    register = spark.createDataFrame([(1,)], "unit_id long")
    from statframe.plans.quality import classify_raw_returns, valid_returns

    valid = valid_returns(classify_raw_returns(raw_rows(spark, rows), register))
    assert valid.columns == typed.columns and valid.count() == 1
