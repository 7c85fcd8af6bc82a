"""Groups of rows whose names are nearly the same."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@cache
def accents() -> tuple[str, str]:
    """Characters for ``translate``: letters with accents and what they are without; combining marks have no counterpart."""
    letters, plain, marks = [], [], []
    for c in map(chr, range(0xC0, sys.maxunicode + 1)):
        if unicodedata.combining(c):
            marks.append(c)
        elif len(parts := unicodedata.normalize("NFD", c)) > 1:
            base = "".join(p for p in parts if not unicodedata.combining(p))
            if len(base) == 1 and base != c:
                letters.append(c)
                plain.append(base)
    return "".join(letters + marks), "".join(plain)


def plain_name(name: Column) -> Column:
    """The name in lower case, without accents, and with single blanks only between words; null if nothing is left."""
    words = F.trim(F.regexp_replace(F.translate(F.lower(name), *accents()), r"(?U)\s+", " "))
    return F.when(words != "", words)


def near_names(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect all rows of ``names`` (id, part, name) whose names differ by one character in the same part.

    ``part`` and ``name`` together are different in every row. Instead of comparing pairs,
    every name is written down once without each of its characters. Names that
    agree in what is left and in the place of the gap differ by a replaced
    character, and all of them by no more than that, so one link each connects
    them. A name that equals another one with a gap differs by an inserted one.
    """
    n = F.length("name")
    gap = lambda i: F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, n))
    place = F.explode(F.sequence(F.lit(1), n)).alias("place")
    gaps = names.select("id", "part", "name", place).select("id", "part", "place", gap(F.col("place")).alias("rest"))
    replaced = gaps.groupBy("part", "place", "rest").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").drop("last")
    inserted = names.select("part", F.col("name").alias("rest"), F.col("id").alias("b"))
    links = gaps.join(replaced, ["part", "place", "rest"]).unionByName(gaps.join(inserted, ["part", "rest"]).select("part", "place", "rest", "id", "b"))
    return links.where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, group) for all ``nodes`` (id): the smallest id that ``links`` (a, b) lead to, itself included.

    In each round a node takes the smallest group among its neighbours and then
    the group of that group, so long chains close in few rounds. Rounds are cut
    by checkpoints: the session needs a checkpoint folder that all of its
    machines share.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    groups, total = nodes.select("id", F.col("id").alias("group")).checkpoint(), None
    while True:
        now = groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return groups
        total = now
        around = both.join(groups, F.expr("b = id")).groupBy("a").agg(F.min("group").alias("near"))
        lower = groups.join(around, F.expr("id = a"), "left").select("id", F.least("group", "near").alias("group"))
        beyond = groups.select(F.col("id").alias("group"), F.col("group").alias("next"))
        groups = lower.join(beyond, "group").select("id", F.least("group", "next").alias("group")).checkpoint()
