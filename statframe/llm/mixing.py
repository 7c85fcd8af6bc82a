"""Mixing sources to target weights by whole copies of documents.

A source of which the mix wants 1.3 times its words takes every document once
and needs three tenths of its words again. Which documents are repeated is
decided by pivotal rounding: two documents with fractional copies trade words
at random until one of them is integral, so that every document keeps its
expected share and the source's total stays put. Trades run inside small
groups, and what each group leaves over meets in the next round, as in a
reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import save

WORD = r"[^\x20\x09-\x0D]+"
UNIT = "struct<doc_id:bigint,size:bigint,p:double>"
GROUP_SIZE = 256


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def alternating_weights(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """(source, weight): the sources in code point order, null last, take ``weights`` in turn."""
    # one row per source, so one task can number them
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return documents.select("source").distinct().select("source", F.get(turns, nth % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt out by weight.

    No target exceeds ``most`` times its source; what that leaves over goes to
    the others by weight, until none is above. A source without a positive
    weight gets 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    totals = totals.join(weights.alias("w"), F.expr("t.source <=> w.source"), "left").select("t.*", F.greatest(F.coalesce("w.weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    # Sources that fill up first come first. The level is what a weight of 1
    # gets once all before are full; it peaks where the next is no longer full.
    # These windows hold one row per source.
    order = Window.orderBy("fills", F.col("source").asc_nulls_first())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    table = totals.withColumn("most", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(most)).otherwise(0.0))
    table = table.withColumn("fills", F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0)).withColumn("wanted", F.sum("source_size").over(everything) * share)
    table = table.withColumn("level", F.when(open_weight > 0, (F.col("wanted") - full) / open_weight)).withColumn("level", F.max("level").over(everything))
    return table.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))).alias("target"))


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*of), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)


def _trade(state: Column, b: Column) -> Column:
    """Let the held document and ``b`` trade words until one is integral; hold the other."""
    a = state["held"]
    gain = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])  # words that a can take from b
    loss = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    moved = F.when(_chance(a["doc_id"], b["doc_id"], a["size"], b["size"]) * (gain + loss) < loss, gain).otherwise(-loss)

    def settled(moved: Column) -> Column:
        pa, pb = a["p"] + moved / a["size"], b["p"] - moved / b["size"]
        distance = lambda p: F.least(F.abs(p), F.abs(1 - p))
        unit = lambda x, p: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), p.alias("p"))
        pair = F.when(distance(pa) <= distance(pb), F.struct(unit(b, pb).alias("held"), unit(a, F.round(pa)).alias("done")))
        return pair.otherwise(F.struct(unit(a, pa).alias("held"), unit(b, F.round(pb)).alias("done")))

    both = F.transform(F.array(moved), settled)[0]
    return F.when(a.isNull(), F.struct(b.alias("held"), state["done"].alias("done"))).otherwise(F.struct(both["held"].alias("held"), F.array_append(state["done"], both["done"]).alias("done")))


def pivotal_rounding(units: DataFrame) -> DataFrame:
    """(source, doc_id, extra): 0 or 1 for each unit (source, doc_id, size, p), p being its chance of 1.

    The sum of ``size * extra`` of a source is that of ``size * p`` but for
    half the size of one document at most.
    """
    rest, settled, level = save(units, "units"), None, 0
    while True:
        largest = rest.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        groups = -(-largest // GROUP_SIZE)
        grouped = rest.groupBy("source", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(max(1, groups))).alias("nth"))
        items = F.reverse(F.array_sort(F.collect_list(F.struct("size", "doc_id", "p"))))
        items = F.transform(items, lambda x: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["p"].alias("p")))
        start = F.struct(F.lit(None).cast(UNIT).alias("held"), F.array().cast(f"array<{UNIT}>").alias("done"))
        traded = save(grouped.agg(items.alias("items")).select("source", F.aggregate("items", start, _trade).alias("x")), "traded")
        done = traded.select("source", F.explode("x.done").alias("u"))
        settled = done if settled is None else settled.unionByName(done)
        rest, level = traded.select("source", "x.held.*"), level + 1
        if groups <= 1:
            last = rest.select("source", F.struct("doc_id", "size", F.round("p").alias("p")).alias("u"))
            return settled.unionByName(last).select("source", "u.doc_id", F.col("u.p").cast("int").alias("extra"))


def copies_for_mix(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``documents`` (doc_id, source, text).

    The mix holds ``share`` times the words of all documents, dealt to the
    sources by ``weights`` (source, weight) with no source above ``most`` times
    its size. ``copies`` is how often the mix takes the document: the whole
    part of its source's ratio, or one more. Words of a source in the mix are
    within half a document of its target. The same table gives the same mix.

    A null source is a source; a null or empty text has size 0 and is taken as
    its source's ratio rounds. Rows that repeat an id within a source are taken
    alike. An empty table gives no rows.
    """
    sizes = save(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = save(source_targets(sizes, weights, share, most), "targets")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    ratios = targets.select(F.col("source").alias("of"), "source_size", "target", F.floor(ratio + 1e-12).alias("whole"), F.greatest(ratio - F.floor(ratio + 1e-12), F.lit(0.0)).alias("p"))
    units = sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")).join(ratios, F.expr("source <=> of"))
    extra = pivotal_rounding(units.where("size > 0 and p > 0").select("source", "doc_id", "size", "p"))
    extra = extra.select(F.col("source").alias("s"), F.col("doc_id").alias("d"), "extra")
    joined = sizes.join(extra, F.expr("source <=> s and doc_id <=> d"), "left").join(ratios, F.expr("source <=> of"))
    copies = F.col("whole") + F.coalesce("extra", F.when(F.col("size") == 0, F.round("p")), F.lit(0))
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as ``copies_for_mix`` takes it, with all its columns."""
    taken = copies_for_mix(documents, weights, share, most).where("copies > 0")
    taken = taken.groupBy(F.col("doc_id").alias("d"), F.col("source").alias("s")).agg(F.max("copies").alias("copies"))
    rows = documents.select(F.struct("*").alias("row")).alias("r")
    joined = rows.join(taken.alias("t"), F.expr("r.row.doc_id <=> t.d and r.row.source <=> t.s"))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
