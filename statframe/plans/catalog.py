"""The named analyses of this package, found by their ``(spark, base)`` signature."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from . import observations, quality, register, returns, sales, survey

MODULES = (returns, observations, register, survey, sales, quality)
# building blocks with the same signature that are not analyses of their own
HELPERS = {"latest_from", "typed_from", "inner_from", "cell_table", "part_prices"}


def analyses() -> dict[str, Callable]:
    """Name to function of every analysis taking only ``(spark, base)``."""
    out: dict[str, Callable] = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = inspect.signature(fn).parameters.values()
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "base"]:
                out[name] = fn
    return dict(sorted(out.items()))


def describe(name: str) -> str:
    return ((analyses()[name].__doc__ or "").strip().splitlines() or [""])[0]
