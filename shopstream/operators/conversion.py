"""Click-to-cart conversion: does an add-to-cart follow a click within a time bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def click_to_cart(events: DataFrame, within_ms: int = 30 * 60_000) -> DataFrame:
    """Per day, share of (device, item) clicks followed by an add-to-cart within 30 minutes.

    Add-to-cart events are first reduced to the earliest and latest time per
    (device, item, slot of ``within_ms``).  A first click at ``f`` converts
    exactly when its own slot has a cart at or after ``f`` or the next slot
    has one at or before ``f + within_ms``; no other slot can hold a cart of
    that interval.  So each click pair meets at most two summary rows, and a
    device and item with a great many carts never sends them to one task.
    """
    events = events.where(F.col("itemid").isNotNull())
    pairs = (events.where(F.col("evid") == "clickItem")
             .groupBy("mid", "itemid", "logDate").agg(F.min("ts").alias("first_click")))
    def slot(ts):
        return F.floor(ts / F.lit(within_ms))
    carts = (events.where(F.col("evid") == "addCart")
             .groupBy("mid", "itemid", slot(F.col("ts")).alias("slot"))
             .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")))
    probes = pairs.select("mid", "itemid", "logDate", "first_click",
                          F.explode(F.array(F.struct(slot(F.col("first_click")).alias("slot"), F.lit(0).alias("later")),
                                            F.struct((slot(F.col("first_click")) + 1).alias("slot"),
                                                     F.lit(1).alias("later")))).alias("p"))
    probes = probes.select("mid", "itemid", "logDate", "first_click", "p.slot", "p.later")
    hit = ((F.col("later") == 0) & (F.col("hi") >= F.col("first_click"))) | \
          ((F.col("later") == 1) & (F.col("lo") <= F.col("first_click") + F.lit(within_ms)))
    converted = (probes.join(carts, on=["mid", "itemid", "slot"]).where(hit)
                 .select("mid", "itemid", "logDate").distinct()
                 .groupBy("logDate").agg(F.count(F.lit(1)).alias("converted")))
    totals = pairs.groupBy("logDate").agg(F.count(F.lit(1)).alias("click_pairs"))
    out = totals.join(converted, on="logDate", how="left")
    conv = F.coalesce("converted", F.lit(0)).cast("long")
    return out.select("logDate", "click_pairs", conv.alias("converted"),
                      (conv / F.col("click_pairs")).alias("rate"))
