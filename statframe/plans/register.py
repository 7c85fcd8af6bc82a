"""The business register: projections, current units and the change feed.

``apply_changes`` merges the register's change feed into a snapshot without
replaying changes one by one: the outcome of an ordered sequence of
"set non-null fields" changes is, per field, the value of the last applied
change that carries one. So the merge is one grouped aggregation keyed by
unit (reduced on the map side, so a unit with very many changes is never
gathered into one task) and one outer join with the snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import completed_years
from ..operators import keep, near_names, plain_name, rename, smallest_reachable
from ..roles import key_violations, set_roles
from ..sources import publish_parquet
from .tables import load

REGISTER_COLUMNS = (
    "unit_id", "enterprise_id", "unit_name", "region_code", "activity_code", "size_class",
    "employees", "legal_form", "birth_date", "death_date", "updated_at",
)
# Fields a change may set; a null never overwrites.
CHANGE_FIELDS = ("unit_name", "region_code", "activity_code", "size_class", "employees", "death_date")


def register_projection(spark: SparkSession, base: str) -> DataFrame:
    """Keep five components, swap the two code names and rename the unit name, in one projection."""
    reg = set_roles(load(spark, base, "business_register"), identifiers=["unit_id"], default="attribute")
    kept = keep(reg, "unit_name", "region_code", "activity_code", "employees")
    swapped = rename(kept, {"region_code": "activity_code", "activity_code": "region_code", "unit_name": "name"})
    return swapped.select("unit_id", "name", "activity_code", "region_code", "employees")


def open_units_on(register: DataFrame, day) -> DataFrame:
    """Units open on ``day`` with their age in completed years."""
    d = day if not isinstance(day, str) else F.lit(day).cast("date")
    alive = (F.col("death_date").isNull() | (F.col("death_date") > d)) & (F.col("birth_date") <= d)
    return register.where(alive).select("unit_id", completed_years(F.col("birth_date"), d).alias("age_years"))


def register_age_today(spark: SparkSession, base: str) -> DataFrame:
    """Register units still open on the run's date, with their age in completed years."""
    return open_units_on(load(spark, base, "business_register"), F.current_date())


def _order() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"))


def change_summary(changes: DataFrame) -> DataFrame:
    """Per unit: the first insert, the last change time, and per field the latest change carrying a value.

    Every column is a minimum or a maximum, so summaries of any split of the
    feed (micro-batches, repeated deliveries) fold into the summary of the
    whole feed with ``fold_summaries``, in any order.
    """
    return changes.groupBy("unit_id").agg(
        F.min(F.when(F.col("op") == "I", _order())).alias("_first_insert"),
        F.max("changed_at").alias("_last_change"),
        *[F.max(F.when(F.col(f).isNotNull() & _may_set(f), F.struct(F.col("changed_at"), F.col("change_id"), F.col(f).alias("v")))).alias(f)
          for f in CHANGE_FIELDS],
    )


def _may_set(field: str) -> Column:
    """A closure ('D') sets the death date only, whatever else its row carries."""
    return F.lit(True) if field == "death_date" else F.col("op") != "D"


def fold_summaries(summaries: DataFrame) -> DataFrame:
    """Combine change summaries of parts of the feed into one per unit."""
    return summaries.groupBy("unit_id").agg(
        F.min("_first_insert").alias("_first_insert"),
        F.max("_last_change").alias("_last_change"),
        *[F.max(f).alias(f) for f in CHANGE_FIELDS],
    )


def apply_summary(register: DataFrame, summary: DataFrame) -> DataFrame:
    """The register with a change summary applied (see ``apply_changes``).

    ``from_feed`` marks the units that only the changes brought.
    """
    marked = register.select(*REGISTER_COLUMNS, F.lit(True).alias("_in_snapshot"))
    merged = marked.alias("r").join(summary.alias("c"), "unit_id", "full")
    in_snapshot = F.coalesce(F.col("r._in_snapshot"), F.lit(False))
    inserted = F.col("c._first_insert").isNotNull()

    def applied(f: str) -> Column:
        change = F.col(f"c.{f}")
        at = F.struct(change.getField("changed_at"), change.getField("change_id"))
        return change.isNotNull() & (in_snapshot | (at >= F.col("c._first_insert")))

    def pick(f: str) -> Column:
        if f in CHANGE_FIELDS:
            return F.when(applied(f), F.col(f"c.{f}.v")).otherwise(F.col(f"r.{f}")).alias(f)
        if f == "updated_at":
            return F.coalesce(F.when(in_snapshot | inserted, F.col("c._last_change")), F.col("r.updated_at")).alias(f)
        return F.col(f"r.{f}").alias(f)

    kept = merged.where(in_snapshot | inserted)
    return kept.select(F.col("unit_id"), *[pick(f) for f in REGISTER_COLUMNS if f != "unit_id"], (~in_snapshot).alias("from_feed"))


def apply_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a register snapshot.

    Changes take effect per unit in ``(changed_at, change_id)`` order; a
    repeated change is harmless. An 'I' creates the unit if absent and then
    behaves as an update; 'U' and 'D' of a unit that does not exist yet are
    ignored. Nothing removes a unit, so a change applies when the unit is in
    the snapshot or an 'I' for it comes no later than the change. Hence for
    each field the latest change carrying a value is applied exactly when
    that condition holds for it, and earlier changes never matter: one
    grouping per unit (reduced map-side) and one join with the snapshot.
    """
    return apply_summary(register, change_summary(changes)).select(*REGISTER_COLUMNS)


def register_changes_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Change ids delivered more than once (or null): the feed's identifier checked as a key."""
    changes = set_roles(load(spark, base, "register_changes").select("change_id"), identifiers=["change_id"])
    return key_violations(changes)


def register_apply_changes(spark: SparkSession, base: str) -> DataFrame:
    """The register after merging its change feed."""
    return apply_changes(load(spark, base, "business_register"), load(spark, base, "register_changes"))


def register_versions(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each unit with the time span in which it held.

    Changes apply as in ``apply_changes``. A unit of the snapshot starts with
    version 1, which has no ``valid_from``; a unit that the feed creates starts
    at its creation. Each moment with an applied change starts the next version:
    the state after all changes of that moment. The last versions are the
    register after ``apply_changes``.

    The changes of a moment are reduced to one row before they are put in
    order, so the windows hold one row per moment of a unit.
    """
    fields = [F.col(f) for f in CHANGE_FIELDS]
    start = register.select("unit_id", F.lit("S").alias("op"), F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"), *fields)
    events = start.unionByName(changes.select("unit_id", "op", "changed_at", "change_id", *fields))
    unit = Window.partitionBy("unit_id")
    # the snapshot has no time, which comes before any other
    created = F.min(F.when(F.col("op").isin("S", "I"), _order())).over(unit)
    applied = events.withColumn("_created", created).where(_order() >= F.col("_created"))
    moments = applied.groupBy("unit_id", "changed_at").agg(
        *[F.max(F.when(F.col(f).isNotNull() & _may_set(f), F.struct("change_id", F.col(f).alias("v"))))["v"].alias(f) for f in CHANGE_FIELDS]
    )
    ordered = unit.orderBy(F.col("changed_at").asc_nulls_first())
    return moments.select(
        "unit_id",
        F.row_number().over(ordered).alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(ordered).alias("valid_to"),
        *[F.last(f, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias(f) for f in CHANGE_FIELDS],
    )


def register_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every register unit, for looking up the register at any time."""
    return register_versions(load(spark, base, "business_register"), load(spark, base, "register_changes"))


def business_demography(spark: SparkSession, base: str, last_year: int = 2024) -> DataFrame:
    """Active, new, closed and surviving enterprises per activity section and year.

    An enterprise lives from the first birth of its units to the last death, and
    has the section of its largest unit. Enterprises are counted by section,
    birth year and death year first; every figure follows from these counts.
    """
    units = load(spark, base, "business_register")
    open_units = F.count_if(F.col("death_date").isNull())
    enterprises = units.groupBy("enterprise_id").agg(
        F.min("birth_date").alias("born"),
        F.when(open_units == 0, F.max("death_date")).alias("died"),
        F.max_by("activity_code", F.struct("employees", -F.col("unit_id"))).alias("activity_code"),
    )
    lived = enterprises.where("died is null or died >= born")
    section = F.upper(F.substring("activity_code", 1, 1)).alias("section")
    counts = lived.groupBy(section, F.year("born").alias("born"), F.year("died").alias("died")).agg(F.count(F.lit(1)).alias("n"))
    until = F.least(F.lit(last_year), F.col("died"))
    years = counts.where(F.col("born") <= last_year).select("*", F.explode(F.sequence("born", until)).alias("year"))
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    age = F.col("year") - F.col("born")
    return years.groupBy("section", "year").agg(
        F.sum("n").alias("n_active"),
        total(age == 0).alias("n_born"),
        total(F.col("year") == F.col("died")).alias("n_died"),
        total(age == 1).alias("survived_1"),
        total(age == 5).alias("survived_5"),
    )


def duplicate_units(register: DataFrame) -> DataFrame:
    """Units that are probably registered more than once, as (unit_id, group_id, n_units).

    Units match when they have the same region and their names differ by at most
    one character, apart from case, accents and white space. A group is all
    units connected by matches. Units without a name or region match nothing.
    Equal names become one row first, so a very common name costs no more than
    others.
    """
    units = register.select("unit_id", F.upper(F.trim(F.regexp_replace("region_code", r"(?U)\s+", " "))).alias("part"), plain_name(F.col("unit_name")).alias("name"))
    units = units.where("part <> '' and name is not null")
    names = units.groupBy("part", "name").agg(F.min("unit_id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()
    groups = names.join(smallest_reachable(names, near_names(names)), "id")
    sizes = groups.groupBy("group").agg(F.sum("n").alias("n_units")).where("n_units > 1")
    members = groups.join(sizes, "group").select("part", "name", F.col("group").alias("group_id"), "n_units")
    return units.join(members, ["part", "name"]).select("unit_id", "group_id", "n_units")


def run_register_duplicates(spark: SparkSession, base: str, location: str) -> DataFrame:
    """Write the groups of probable duplicates to ``location``, replacing earlier ones; return them as written."""
    return publish_parquet(duplicate_units(load(spark, base, "business_register")), location)
