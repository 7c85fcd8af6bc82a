"""Casts that tell missing from bad text, and loads that are whole or not at all."""

import pytest

from statframe.functions import cast_boolean, cast_date, cast_decimal, cast_integer, cast_number, cast_timestamp

CASTS = {
    cast_integer: ("12", "12.7"), cast_decimal: ("1.50", "1,5"), cast_number: ("1e3", "n/a"), cast_boolean: ("TRUE", "yes"),
    cast_timestamp: ("2021-02-03T04:05:06", "2021-02-30 00:00:00"), cast_date: ("2021-02-03", "03.02.2021"),
}


@pytest.mark.parametrize("cast", list(CASTS))
def test_strict_cast_fails_on_bad_text_only(spark, cast):
    good, bad = CASTS[cast]
    table = spark.createDataFrame([(good,), (" \t",), (None,), ("",)], "x string")
    values = [r.v for r in table.select(cast("x", strict=True).alias("v")).collect()]
    assert values[0] is not None and values[1:] == [None] * 3
    one = spark.createDataFrame([(bad,)], "x string")
    assert one.select(cast("x").alias("v")).first().v is None
    with pytest.raises(Exception, match="not a valid"):
        one.select(cast("x", strict=True).alias("v")).collect()


def deliveries(spark):
    """Made-up returns: one delivery with a bad value, one clean, one of an unreadable time, one without an amount."""
    fields = "return_id unit_id reporter_id period region_code activity_code turnover exports employees active_flag received_at comment".split()
    rows = [
        ("R1", "1", "A", "2021Q1", None, None, "1.5", "0", "3", "1", "2021-04-01 10:00:00", None),
        ("R2", "2", "A", "2021Q1", None, None, "1,5", "0", "unknown", "1", "2021-04-01 23:59:59", None),
        ("R3", "3", "A", "2021Q1", None, None, "2.5", "", " ", None, "2021-04-02 00:00:00", None),
        ("R4", "4", None, "2021Q1", None, None, "2.5", "1", "2", "0", "soon", None),
        ("R5", "5", None, "2021Q1", None, None, "2.5", "1", "2", "0", "2021-04-02 00:00:00", None),
    ]
    return spark.createDataFrame([*rows, rows[1], rows[2]], ", ".join(f"{f} string" for f in fields))


class Stopped(RuntimeError):
    """Raised to simulate a job stopped before its second output."""
