"""Column functions used inside ``calc``, ``filter_rows`` and ``map_measures``.

Everything here builds JVM-side Spark expressions, so it stays inside
whole-stage code generation. Bad casts, zero divisors and out-of-domain maths
give null (through ``try_*`` functions and guards) instead of failing the job,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the text forms accepted by the casts below.
INTEGER_TEXT = r"^-?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL2_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
BOOLEAN_TRUE = ("true", "1")
BOOLEAN_FALSE = ("false", "0")
# Characters counted as white space when trimming: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip(x: Column | str) -> Column:
    """Remove outer white space (any kind), without a regular expression."""
    return F.trim(_c(x), F.lit(WHITE_SPACE))


def null_if_empty(x: Column | str) -> Column:
    c = _c(x)
    return F.when(c != "", c)


def is_bad(text: Column | str, value: Column) -> Column:
    """Does ``text`` hold more than white space, though its cast ``value`` is null? Missing text is not bad."""
    return F.coalesce(strip(text) != "", F.lit(False)) & value.isNull()


def checked(text: Column | str, value: Column, kind: str, strict: bool = True) -> Column:
    """``value``; with ``strict``, text that was lost in the cast fails the job."""
    if not strict:
        return value
    refused = F.raise_error(F.concat(F.lit(f"not a valid {kind}: "), _c(text)))
    return F.when(is_bad(text, value), refused).otherwise(value)


# The casts below give null for text that doesn't fit. With ``strict`` only
# missing text gives null, and text that doesn't fit fails the job.


def cast_integer(x: Column | str, pattern: str = INTEGER_TEXT, strict: bool = False) -> Column:
    """Text to bigint when it is an optional minus and digits only."""
    s = strip(x)
    return checked(x, F.when(s.rlike(pattern), s.try_cast("bigint")), "integer", strict)


def cast_decimal(x: Column | str, precision: int = 20, scale: int = 2, pattern: str = DECIMAL2_TEXT, strict: bool = False) -> Column:
    """Text to decimal when it matches ``pattern`` (a point decimal)."""
    s = strip(x)
    return checked(x, F.when(s.rlike(pattern), s.try_cast(f"decimal({precision},{scale})")), "decimal", strict)


NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def cast_number(x: Column | str, strict: bool = False) -> Column:
    """Text to double when it is a plain or scientific decimal number."""
    s = strip(x)
    return checked(x, F.when(s.rlike(NUMBER_TEXT), s.try_cast("double")), "number", strict)


def cast_string(x: Column | str) -> Column:
    return _c(x).cast("string")


def cast_boolean(x: Column | str, strict: bool = False) -> Column:
    """'true'/'1' to true and 'false'/'0' to false, any case."""
    s = F.lower(strip(x))
    return checked(x, F.when(s.isin(*BOOLEAN_TRUE), F.lit(True)).when(s.isin(*BOOLEAN_FALSE), F.lit(False)), "boolean", strict)


def cast_timestamp(x: Column | str, strict: bool = False) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (space or 'T') to timestamp_ntz; impossible dates don't fit."""
    s = strip(x)
    return checked(x, F.when(s.rlike(TIMESTAMP_TEXT), F.translate(s, "T", " ").try_cast("timestamp_ntz")), "timestamp", strict)


def cast_date(x: Column | str, mask: str = "yyyy-MM-dd", strict: bool = False) -> Column:
    """Text to date by a mask such as 'dd/MM/yyyy'."""
    return checked(x, F.try_to_timestamp(_c(x), F.lit(mask)).cast("date"), "date", strict)


def nvl(x: Column | str, default) -> Column:
    return F.coalesce(_c(x), default if isinstance(default, Column) else F.lit(default))


def divide(a: Column | str, b: Column | str) -> Column:
    """Never integer division; null for a null or zero divisor."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def mod(a: Column | str, b: Column | str) -> Column:
    """Remainder with the sign of the dividend; null for a zero divisor."""
    return F.try_mod(_c(a), _c(b))


def trunc_to(x: Column | str, digits: int = 0) -> Column:
    """Cut toward zero to ``digits`` decimals, keeping the input's decimal type."""
    c = _c(x)
    return F.when(c >= 0, F.floor(c, digits)).otherwise(F.ceil(c, digits))


def round_half_up(x: Column | str, digits: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round`` on decimals)."""
    return F.round(_c(x), digits)


def ln(x: Column | str) -> Column:
    c = _c(x)
    return F.when(c > 0, F.log(c.cast("double")))


def log(x: Column | str, base: float) -> Column:
    c = _c(x)
    return F.when(c > 0, F.log(float(base), c.cast("double")))


def exp(x: Column | str) -> Column:
    return F.exp(_c(x).cast("double"))


def sqrt(x: Column | str) -> Column:
    c = _c(x)
    return F.when(c >= 0, F.sqrt(c.cast("double")))


def power(x: Column | str, p) -> Column:
    return F.pow(_c(x).cast("double"), p)


def instr(s: Column | str, pattern: str, start: int = 1, occurrence: int = 1) -> Column:
    """1-based position of the ``occurrence``-th ``pattern`` at or after ``start``, or 0."""
    c = _c(s)
    pat = F.lit(pattern)
    pos = F.call_function("locate", pat, c, F.lit(start))
    for _ in range(occurrence - 1):
        pos = F.when(pos > 0, F.call_function("locate", pat, c, pos + F.lit(len(pattern)))).otherwise(F.lit(0))
    return F.when(c.isNotNull(), pos)


def match_characters(s: Column | str, regex: str) -> Column:
    """Whole-string regular expression match."""
    return _c(s).rlike(r"\A(?:" + regex + r")\z")


def when_then(condition: Column, then: Column) -> Column:
    """Data-point rule ``when c then t``: true where ``c`` is false, null where ``c`` is null."""
    return F.when(condition.isNull(), F.lit(None).cast("boolean")).when(~condition, F.lit(True)).otherwise(then)


def xor(a: Column, b: Column) -> Column:
    """Exclusive or; null when either side is null."""
    return a != b


def completed_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years from ``birth`` to ``on``; 29 February birthdays complete on 1 March."""
    b, d = _c(birth), _c(on)
    had_birthday = (F.month(d) > F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) >= F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(had_birthday, 0).otherwise(1)).cast("int")
