"""Time periods written as text.

Spark has no period type, so a period is kept in its published notation
('2021', '2021-S2', '2021-Q3' or '2021Q3', '2021-07', '2021-W35', '2021-08-31').
To be ordered, shifted or filled it is turned into its running number within its
own frequency (``period_number``), so that neighbours differ by 1 across year
ends too. Weeks are those of ISO 8601, which belong to the year of their Thursday.

Whole months also have a common month index, the months from year 0 to the
period's first day (``year * 12 + month - 1``), in which a year is always 12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months per period of each frequency code: annual, half-year, quarter, month.
MONTHS_PER_PERIOD = {"A": 12, "S": 6, "Q": 3, "M": 1}

ANNUAL_TEXT = r"^[0-9]{4}\z"
HALF_TEXT = r"^[0-9]{4}-?S[1-2]\z"
QUARTER_TEXT = r"^[0-9]{4}-?Q[1-4]\z"
MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
WEEK_TEXT = r"^[0-9]{4}-?W(0[1-9]|[1-4][0-9]|5[0-3])\z"
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Frequency codes from coarse to fine: annual, half-year, quarter, month, ISO week, day.
FREQUENCIES = ("A", "S", "Q", "M", "W", "D")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def period_freq(period: Column | str) -> Column:
    """Frequency code read from the notation; null when it is none of them."""
    p = _c(period)
    return (
        F.when(p.rlike(ANNUAL_TEXT), F.lit("A"))
        .when(p.rlike(QUARTER_TEXT), F.lit("Q"))
        .when(p.rlike(MONTH_TEXT), F.lit("M"))
        .when(p.rlike(HALF_TEXT), F.lit("S"))
        .when(_week_start(p).isNotNull(), F.lit("W"))
        .when(_day(p).isNotNull(), F.lit("D"))
    )


def _day(p: Column) -> Column:
    return F.when(p.rlike(DAY_TEXT), p.try_cast("date"))


def _week_start(p: Column) -> Column:
    """The week's Monday; null for a week 53 that its year doesn't have."""
    year, week = F.substring(p, 1, 4).try_cast("int"), F.substring(p, -2, 2).try_cast("int")
    fourth = F.make_date(year, F.lit(1), F.lit(4))  # always in week 1
    monday = F.date_add(F.date_sub(fourth, F.weekday(fourth)), (week - 1) * 7)
    return F.when(p.rlike(WEEK_TEXT) & (F.year(F.date_add(monday, 3)) == year), monday)


def week_number(day: Column) -> Column:
    """Running number of the ISO week that holds ``day``."""
    return F.floor((F.unix_date(day) + 3) / 7)


def period_number(period: Column | str) -> Column:
    """Running number of the period within its own frequency; null for text that is not a period."""
    p = _c(period)
    months = period_index(p)
    whole = months_per_period(period_freq(p))
    return F.coalesce(F.floor(months / whole), week_number(_week_start(p)), F.unix_date(_day(p))).cast("long")


def period_text(number: Column, freq: Column | str, dash: bool = True) -> Column:
    """The period of ``freq`` with this running number; ``dash`` as in ``format_period``."""
    f = _c(freq)
    thursday = F.date_from_unix_date((number * 7).cast("int"))
    week = F.concat(F.lpad(F.year(thursday).cast("string"), 4, "0"), F.lit("-W" if dash else "W"), F.lpad(F.weekofyear(thursday).cast("string"), 2, "0"))
    return (
        F.when(f == "W", week)
        .when(f == "D", F.date_from_unix_date(number.cast("int")).cast("string"))
        .otherwise(format_period(number * months_per_period(f), f, dash))
    )


def period_in(period: Column | str, to_freq: str) -> Column:
    """The period of the coarser frequency ``to_freq`` that holds the period; a week is where its Thursday is."""
    p = _c(period)
    day = F.coalesce(F.date_add(_week_start(p), 3), _day(p))
    if to_freq in ("W", "D"):
        number = week_number(day) if to_freq == "W" else F.unix_date(day)
    else:
        months = F.coalesce(period_index(p), F.year(day) * 12 + F.month(day) - 1)
        number = F.floor(months / MONTHS_PER_PERIOD[to_freq])
    return period_text(number, F.lit(to_freq))


def months_per_period(freq: Column | str) -> Column:
    f = _c(freq)
    out = None
    for code, months in MONTHS_PER_PERIOD.items():
        out = (F.when(f == code, F.lit(months)) if out is None else out.when(f == code, F.lit(months)))
    return out


def period_index(period: Column | str) -> Column:
    """Month index of the period's first day; null for text that is not a period."""
    p = _c(period)
    year = F.substring(p, 1, 4).try_cast("int")
    last = F.substring(p, -1, 1).try_cast("int")
    month = F.substring(p, 6, 2).try_cast("int")
    return (
        F.when(p.rlike(ANNUAL_TEXT), year * 12)
        .when(p.rlike(QUARTER_TEXT), year * 12 + (last - 1) * 3)
        .when(p.rlike(MONTH_TEXT), year * 12 + month - 1)
        .when(p.rlike(HALF_TEXT), year * 12 + (last - 1) * 6)
    )


def index_start(index: Column) -> Column:
    """First day of the month with this index."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def period_start(period: Column | str) -> Column:
    return index_start(period_index(period))


def period_end(period: Column | str, freq: Column | str | None = None) -> Column:
    """Last day of the period."""
    f = period_freq(period) if freq is None else _c(freq)
    return F.date_sub(F.add_months(period_start(period), months_per_period(f)), 1)


def format_period(index: Column, freq: Column | str, dash: bool = True) -> Column:
    """Write a month index back as a period of ``freq``.

    ``dash`` chooses '2021-Q3' over '2021Q3' for quarters and half-years; months
    are always '2021-07'.
    """
    f = _c(freq)
    year = F.floor(index / 12).cast("int")
    month0 = (index % 12).cast("int")
    sep = "-" if dash else ""
    y = F.lpad(year.cast("string"), 4, "0")
    return (
        F.when(f == "A", y)
        .when(f == "Q", F.concat(y, F.lit(sep + "Q"), (F.floor(month0 / 3) + 1).cast("string")))
        .when(f == "M", F.concat(y, F.lit("-"), F.lpad((month0 + 1).cast("string"), 2, "0")))
        .when(f == "S", F.concat(y, F.lit(sep + "S"), (F.floor(month0 / 6) + 1).cast("string")))
    )


def shift_period(period: Column | str, n: int | Column) -> Column:
    """The period ``n`` periods later, in the same notation; text that is not a period stays as it is."""
    p = _c(period)
    number, f = period_number(p) + n, period_freq(p)
    return F.coalesce(F.when(p.contains("-"), period_text(number, f)).otherwise(period_text(number, f, False)), p)


def quarter_code(year: Column, quarter: Column) -> Column:
    """'yyyyQn' from a year and a quarter number."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("Q"), quarter.cast("string"))
