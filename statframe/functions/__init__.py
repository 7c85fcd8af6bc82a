"""Column functions: casts, arithmetic with null semantics, strings and periods."""

from .periods import (
    FREQUENCIES,
    MONTHS_PER_PERIOD,
    format_period,
    index_start,
    months_per_period,
    period_end,
    period_freq,
    period_in,
    period_index,
    period_number,
    period_start,
    period_text,
    quarter_code,
    shift_period,
)
from .scalar import (
    cast_boolean,
    cast_date,
    cast_decimal,
    cast_integer,
    cast_number,
    cast_string,
    cast_timestamp,
    checked,
    completed_years,
    divide,
    exp,
    instr,
    is_bad,
    ln,
    log,
    match_characters,
    mod,
    null_if_empty,
    nvl,
    power,
    round_half_up,
    sqrt,
    strip,
    trunc_to,
    when_then,
    xor,
)

__all__ = [
    "FREQUENCIES",
    "MONTHS_PER_PERIOD",
    "cast_boolean",
    "cast_date",
    "cast_decimal",
    "cast_integer",
    "cast_number",
    "cast_string",
    "cast_timestamp",
    "checked",
    "completed_years",
    "divide",
    "exp",
    "format_period",
    "index_start",
    "instr",
    "is_bad",
    "ln",
    "log",
    "match_characters",
    "mod",
    "months_per_period",
    "null_if_empty",
    "nvl",
    "period_end",
    "period_freq",
    "period_in",
    "period_index",
    "period_number",
    "period_start",
    "period_text",
    "power",
    "quarter_code",
    "round_half_up",
    "shift_period",
    "sqrt",
    "strip",
    "trunc_to",
    "when_then",
    "xor",
]
