"""Component roles carried in column metadata.

A statistical dataset is an ordinary DataFrame whose columns play one of three
roles: identifiers (together the key of a row), measures (the observed values
that dataset-level operators act on) and attributes (qualifiers of an
observation). The role lives in ``StructField.metadata["role"]`` so it survives
projections, filters, joins and Parquet round trips without a wrapper class.
A column without a role counts as a measure.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTIFIER = "identifier"
MEASURE = "measure"
ATTRIBUTE = "attribute"
VIRAL_ATTRIBUTE = "viral_attribute"

ROLES = (IDENTIFIER, MEASURE, ATTRIBUTE, VIRAL_ATTRIBUTE)


class StructureError(ValueError):
    """Raised when datasets do not have the structure an operator needs."""


def role_of(df: DataFrame, name: str) -> str:
    field = df.schema[name]
    return (field.metadata or {}).get("role", MEASURE)


def roles(df: DataFrame) -> dict[str, str]:
    """Role of every column, in column order."""
    return {f.name: (f.metadata or {}).get("role", MEASURE) for f in df.schema.fields}


def identifiers(df: DataFrame) -> list[str]:
    return [n for n, r in roles(df).items() if r == IDENTIFIER]


def measures(df: DataFrame) -> list[str]:
    return [n for n, r in roles(df).items() if r == MEASURE]


def attributes(df: DataFrame) -> list[str]:
    return [n for n, r in roles(df).items() if r in (ATTRIBUTE, VIRAL_ATTRIBUTE)]


def viral_attributes(df: DataFrame) -> list[str]:
    return [n for n, r in roles(df).items() if r == VIRAL_ATTRIBUTE]


def as_role(column: Column | str, name: str, role: str) -> Column:
    """Alias ``column`` to ``name`` and tag it with ``role``."""
    if role not in ROLES:
        raise StructureError(f"unknown role {role!r}")
    col = F.col(quote(column)) if isinstance(column, str) else column
    return col.alias(name, metadata={"role": role})


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def check_names(names: Iterable[str]) -> None:
    """Reject names that differ only by case; Spark resolves them as one."""
    seen: dict[str, str] = {}
    for n in names:
        low = n.lower()
        if low in seen and seen[low] != n:
            raise StructureError(f"component names {seen[low]!r} and {n!r} differ only by case")
        if low in seen:
            raise StructureError(f"component {n!r} appears twice")
        seen[low] = n


def select_with_roles(df: DataFrame, columns: Mapping[str, tuple[Column, str]]) -> DataFrame:
    """One ``select`` producing ``name -> (expression, role)`` in the given order."""
    check_names(columns)
    return df.select(*[as_role(expr, name, role) for name, (expr, role) in columns.items()])


def set_roles(
    df: DataFrame,
    identifiers: Iterable[str] = (),
    measures: Iterable[str] = (),
    attributes: Iterable[str] = (),
    viral: Iterable[str] = (),
    default: str | None = None,
) -> DataFrame:
    """Declare component roles. Unlisted columns keep their role, or take ``default``."""
    wanted: dict[str, str] = {}
    for role, names in (
        (IDENTIFIER, identifiers),
        (MEASURE, measures),
        (ATTRIBUTE, attributes),
        (VIRAL_ATTRIBUTE, viral),
    ):
        for n in names:
            if n in wanted:
                raise StructureError(f"component {n!r} given two roles")
            wanted[n] = role
    current = roles(df)
    missing = [n for n in wanted if n not in current]
    if missing:
        raise StructureError(f"unknown components {missing}")
    out = {}
    for n, r in current.items():
        out[n] = (col(n), wanted.get(n, default or r))
    return select_with_roles(df, out)


def restore_roles(df: DataFrame, role_map: Mapping[str, str]) -> DataFrame:
    """Re-apply roles after an operation that loses metadata (casts, unions, full joins)."""
    cur = roles(df)
    return df.select(*[as_role(col(n), n, role_map.get(n, r)) for n, r in cur.items()])


def key_violations(df: DataFrame) -> DataFrame:
    """Identifier values that are null or carried by more than one row.

    Grouping with partial aggregation keeps a hot key from landing whole in
    one task.
    """
    ids = identifiers(df)
    if not ids:
        raise StructureError("dataset has no identifiers")
    null_part = F.lit(False)
    for i in ids:
        null_part = null_part | col(i).isNull()
    return (
        df.groupBy(*[col(i) for i in ids])
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(null_part).alias("_null"))
        .where(F.col("_null") | (F.col("n_rows") > 1))
        .drop("_null")
    )
