"""Time operators on one dataset with years, quarters, months, weeks and days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statframe.functions import period_number, shift_period
from statframe.operators import fill_time_series, flow_to_stock, period_indicator, stock_to_flow, time_agg, timeshift
from statframe.roles import set_roles

#: Invented flows of one series, out of order, around year ends; the last two periods don't exist.
ROWS = [
    ("2021-W02", 3), ("2020-W53", 1), ("2021-W01", 2), ("2021-01-02", 30), ("2020-12-31", 10), ("2021", 7), ("2020", 5), ("2021-Q1", 60),
    ("2020-Q3", 50), ("2021-01", 8), ("2020-11", 6), ("2021-W53", 100), ("2021-02-30", 200),
]


@pytest.fixture(scope="module")
def mixed(spark):
    return set_roles(spark.createDataFrame([("k", t, v) for t, v in ROWS], "k string, t string, v long"), identifiers=["k", "t"], measures=["v"])


def values(ds):
    return {r.t: r.v for r in ds.collect()}


def test_running_totals_and_changes_stay_within_a_frequency(mixed):
    stock = values(flow_to_stock(mixed, "t"))
    assert [stock[t] for t in ("2020-W53", "2021-W01", "2021-W02", "2020-12-31", "2021-01-02", "2020", "2021", "2021-Q1", "2021-01")] == [1, 3, 6, 10, 40, 5, 12, 110, 14]
    flow = values(stock_to_flow(mixed, "t"))
    assert [flow[t] for t in ("2020-W53", "2021-W01", "2021-01-02", "2021", "2020-Q3")] == [1, 1, 20, 2, 50]


def test_shift_crosses_year_ends_and_keeps_what_is_no_period(mixed):
    later = values(timeshift(mixed, "t", 1))
    assert set(later) == {
        "2021-W03", "2021-W01", "2021-W02", "2021-01-03", "2021-01-01", "2022", "2021", "2021-Q2", "2020-Q4", "2021-02", "2020-12", "2021-W53", "2021-02-30",
    }


def test_gaps_are_filled_in_every_frequency(mixed):
    filled = values(fill_time_series(mixed, "t", "single"))
    assert set(filled) - {t for t, _ in ROWS} == {"2021-01-01", "2020-Q4", "2020-12"}
    other = set_roles(mixed.sparkSession.createDataFrame([("z", "2021W01", 1), ("z", "2020-Q4", 2)], "k string, t string, v long"), identifiers=["k", "t"], measures=["v"])
    everywhere = {(r.k, r.t) for r in fill_time_series(mixed.unionByName(other), "t", "all").collect()}
    assert {t for k, t in everywhere if k == "z"} == {"2020W53", "2021W01", "2021W02", "2020-Q3", "2020-Q4", "2021-Q1"}


def test_aggregation_puts_weeks_where_their_thursday_is(mixed):
    fine = mixed.where(F.col("t").rlike("W|-..-"))
    assert values(time_agg(fine, "t", "A")) == {"2020": 11, "2021": 35, "2021-W53": 100, "2021-02-30": 200}
    assert values(time_agg(fine, "t", "M")) == {"2020-12": 11, "2021-01": 35, "2021-W53": 100, "2021-02-30": 200}
    assert values(time_agg(mixed.where("t like '20__-__-__'"), "t", "W")) == {"2020-W53": 40, "2021-02-30": 200}
    with pytest.raises(Exception, match="can't aggregate"):
        time_agg(mixed, "t", "M").collect()


def test_indicator(mixed):
    found = {r.t: r.f for r in period_indicator(mixed, "t", "f").collect()}
    assert [found[t] for t in ("2021-W02", "2021-01-02", "2021", "2021-Q1", "2021-01", "2021-W53", "2021-02-30")] == ["W", "D", "A", "Q", "M", None, None]


def test_weeks_match_the_calendar(spark):
    days = [dt.date(1995, 1, 1) + dt.timedelta(7 * i) for i in range(1600)]
    weeks = ["{}-W{:02d}".format(*d.isocalendar()) for d in days]
    rows = spark.createDataFrame(list(zip(weeks, weeks[1:])), "a string, b string")
    assert rows.where((shift_period("a", 1) != F.col("b")) | (period_number("b") - period_number("a") != 1) | (shift_period("b", -1) != F.col("a"))).count() == 0
