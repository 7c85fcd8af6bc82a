"""Validation: boolean checks and data-point rulesets.

``errorcode`` and ``errorlevel`` are set only where ``bool_var`` is false; a
null outcome is not a failure. Ruleset operators add ``ruleid`` as an
identifier and offer three outputs: ``invalid`` (failing rows with their
measures), ``all`` (every row with ``bool_var``) and ``all_measures``
(every row with both). Rules between codes are in ``hierarchies``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import when_then
from ..roles import IDENTIFIER, MEASURE, StructureError, as_role, col, identifiers, measures


@dataclass(frozen=True)
class DatapointRule:
    """``when`` (optional) then ``condition``; ``errorcode``/``errorlevel`` when false."""

    ruleid: str
    condition: Column
    errorcode: str | None = None
    errorlevel: int | None = None
    when: Column | None = None

    def outcome(self) -> Column:
        return self.condition if self.when is None else when_then(self.when, self.condition)


def check_datapoint(ds: DataFrame, rules: Sequence[DatapointRule], output: str = "invalid") -> DataFrame:
    """Test every row against every rule in one scan of ``ds``."""
    ids = identifiers(ds)
    ms = measures(ds)
    outcomes = F.array(
        *[
            F.struct(
                F.lit(r.ruleid).alias("ruleid"),
                r.outcome().cast("boolean").alias("bool_var"),
                F.lit(r.errorcode).cast("string").alias("errorcode"),
                F.lit(r.errorlevel).cast("int").alias("errorlevel"),
            )
            for r in rules
        ]
    )
    exploded = ds.select(*[col(c) for c in ids + ms], F.inline(outcomes))
    err = ~F.col("bool_var")
    code = F.when(err, F.col("errorcode"))
    level = F.when(err, F.col("errorlevel"))
    head = [as_role(col(i), i, IDENTIFIER) for i in ids] + [as_role(F.col("ruleid"), "ruleid", IDENTIFIER)]
    if output == "invalid":
        return exploded.where(err).select(
            *head, *[as_role(col(m), m, MEASURE) for m in ms], as_role(code, "errorcode", "attribute"),
            as_role(level, "errorlevel", "attribute"),
        )
    if output == "all":
        return exploded.select(*head, as_role(F.col("bool_var"), "bool_var", MEASURE),
                               as_role(code, "errorcode", "attribute"), as_role(level, "errorlevel", "attribute"))
    if output == "all_measures":
        return exploded.select(*head, *[as_role(col(m), m, MEASURE) for m in ms],
                               as_role(F.col("bool_var"), "bool_var", MEASURE),
                               as_role(code, "errorcode", "attribute"), as_role(level, "errorlevel", "attribute"))
    raise ValueError("output must be 'invalid', 'all' or 'all_measures'")


def check(
    condition: DataFrame,
    errorcode: str | None = None,
    errorlevel: int | None = None,
    imbalance: DataFrame | str | None = None,
    output: str = "all",
) -> DataFrame:
    """Turn a one-measure boolean dataset into a validation result.

    ``imbalance``, if given, is a one-measure dataset on the same identifiers,
    or the name of a second measure of ``condition`` (no join needed).
    """
    ids = identifiers(condition)
    cm = [m for m in measures(condition) if m != imbalance]
    if len(cm) != 1:
        raise StructureError("check needs one boolean measure")
    src = condition.select(*[col(i) for i in ids], col(cm[0]).alias("bool_var"),
                           *([col(imbalance).alias("imbalance")] if isinstance(imbalance, str) else []))
    if isinstance(imbalance, DataFrame):
        im = measures(imbalance)
        if len(im) != 1:
            raise StructureError("imbalance needs one measure")
        src = src.join(imbalance.select(*[col(i) for i in ids], col(im[0]).alias("imbalance")), ids, "left")
    err = ~F.col("bool_var")
    cols = [as_role(col(i), i, IDENTIFIER) for i in ids]
    if output == "all":
        cols.append(as_role(F.col("bool_var"), "bool_var", MEASURE))
    if imbalance is not None:
        cols.append(as_role(F.col("imbalance"), "imbalance", MEASURE))
    cols += [
        as_role(F.when(err, F.lit(errorcode)).cast("string"), "errorcode", "attribute"),
        as_role(F.when(err, F.lit(errorlevel)).cast("int"), "errorlevel", "attribute"),
    ]
    out = src if output == "all" else src.where(err)
    return out.select(*cols)
