"""Series and price indexes from dated orders and their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.periods import period_in
from ..operators import fill_time_series
from ..operators.order_stats import null_safe_join
from ..roles import set_roles
from .tables import load


def order_series(spark: SparkSession, base: str) -> DataFrame:
    """Order values per status as daily, weekly, monthly, quarterly and yearly series without gaps.

    Orders are summed to days before anything else, so the other frequencies
    and the windows only see one row per status and day.
    """
    orders = load(spark, base, "orders").where("o_orderdate is not null")
    days = orders.groupBy("o_orderstatus", F.to_date("o_orderdate").cast("string").alias("day")).agg(F.sum("o_totalprice").alias("value"))
    periods = F.array(*[F.struct(F.lit(f).alias("freq"), period_in("day", f).alias("time_period")) for f in "DWMQA"])
    rows = days.select("o_orderstatus", "value", F.inline(periods))
    keys = ["o_orderstatus", "freq", "time_period"]
    series = set_roles(rows.groupBy(*keys).agg(F.sum("value").alias("value")), identifiers=keys)
    filled = fill_time_series(series, "time_period", "single")
    # periods of one frequency are in order as text
    whole = Window.partitionBy("o_orderstatus", "freq").orderBy("time_period")
    year = Window.partitionBy("o_orderstatus", "freq", F.substring("time_period", 1, 4)).orderBy("time_period")
    return filled.select(*keys, "value", F.lag("value").over(whole).alias("previous"), F.sum("value").over(year).alias("year_to_date"))


def part_prices(spark: SparkSession, base: str) -> DataFrame:
    """(p_partkey, p_brand, period, value, price) of every part and quarter with sales."""
    value = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    lines = load(spark, base, "lineitem").select("l_orderkey", "l_partkey", "l_quantity", value.alias("value")).where("l_quantity > 0 and value > 0")
    date = F.col("o_orderdate")
    period = F.concat(F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string"))
    orders = load(spark, base, "orders").where(date.isNotNull()).select("o_orderkey", period.alias("period"))
    sold = lines.join(orders, F.expr("l_orderkey = o_orderkey")).groupBy("l_partkey", "period").agg(F.sum("value").alias("value"), F.sum("l_quantity").alias("quantity"))
    parts = load(spark, base, "part").select("p_partkey", "p_brand")
    return sold.join(parts, F.expr("l_partkey = p_partkey")).select("p_partkey", "p_brand", "period", "value", (F.col("value") / F.col("quantity")).alias("price"))


def brand_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly price index per brand (its first quarter = 100) that compares every quarter with every other.

    Two quarters are linked by the parts sold in both: the mean change of their
    logarithmic prices, weighted by their shares in value. The index goes from
    the first quarter to each other one through every quarter, and takes the mean
    of these ways, so it doesn't drift. Pairs of quarters are made within a part,
    which has at most one row a quarter, and are summed per brand at once.
    """
    prices = part_prices(spark, base)
    rows = prices.groupBy("p_partkey", "p_brand").agg(F.collect_list(F.struct("period", "value", "price")).alias("sold"))

    def with_later(a: Column) -> Column:
        later = F.filter("sold", lambda b: b["period"] > a["period"])
        change = lambda b: F.ln(b["price"]) - F.ln(a["price"])
        return F.transform(later, lambda b: F.struct(
            a["period"].alias("a"), b["period"].alias("b"), a["value"].alias("value_a"), b["value"].alias("value_b"), change(b).alias("change")))

    pairs = rows.select("p_brand", F.inline(F.flatten(F.transform("sold", with_later))))
    weighted = lambda v: F.sum(F.col(v) * F.col("change")) / F.sum(v)
    forth = pairs.groupBy("p_brand", "a", "b").agg(((weighted("value_a") + weighted("value_b")) / 2).alias("link"))
    quarters = prices.select("p_brand", "period").distinct()
    same = quarters.select("p_brand", F.col("period").alias("a"), F.col("period").alias("b"), F.lit(0.0).alias("link"))
    back = forth.select("p_brand", F.col("b").alias("a"), F.col("a").alias("b"), (-F.col("link")).alias("link"))
    links = forth.unionByName(back).unionByName(same)
    first = quarters.groupBy("p_brand").agg(F.min("period").alias("a"))
    starts = null_safe_join(links, first, ["p_brand", "a"]).select("p_brand", F.col("b").alias("a"), F.col("link").alias("start"))
    ways = null_safe_join(links, starts, ["p_brand", "a"]).groupBy("p_brand", F.col("b").alias("period")).agg(F.avg(F.col("start") + F.col("link")).alias("way"))
    return null_safe_join(quarters, ways, ["p_brand", "period"], "left").select("p_brand", "period", (100 * F.exp("way")).alias("price_index"))
