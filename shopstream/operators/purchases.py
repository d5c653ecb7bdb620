"""What orders and their lines tell over time: lead times and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import order_date
from shopstream.operators.changes import changed_rows

#: Order status codes that end a step.
PAID, SHIPPED = "1002", "1004"


def lead_times(entries: DataFrame) -> DataFrame:
    """Per creation day: orders, how many were ever paid and shipped, and the median seconds to each.

    An order starts with its first complete insert.  Medians are exact: orders are counted
    by minutes first, and only the times within the minutes that hold a median are sorted.
    """
    rows = changed_rows(entries, "order_info", ("INSERT", "UPDATE"), ["id", "order_status", "create_time"])
    stored = (F.col("event_type") == "INSERT") & F.col("create_time").isNotNull()
    first = lambda which: F.min(F.when(which, F.col("executed_ms")))
    orders = (rows.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.when(stored, F.struct("seq", "pos", "create_time"))).alias("latest"),
                   first(stored).alias("start"), first(F.col("order_status") == PAID).alias("paid"),
                   first(F.col("order_status") == SHIPPED).alias("shipped"))
              .where(F.col("latest").isNotNull()))
    step = lambda name, ms: F.struct(F.lit(name).alias("step"), ms.alias("ms"))
    steps = F.filter(F.array(step("order", F.lit(0).cast("long")), step("pay", F.col("paid") - F.col("start")),
                             step("ship", F.col("shipped") - F.col("start"))), lambda s: s["ms"].isNotNull())
    times = (orders.select(order_date(F.col("latest.create_time")).alias("create_date"), F.explode(steps).alias("s"))
             .groupBy("create_date", "s.step", "s.ms").agg(F.count(F.lit(1)).alias("n")))
    times = times.withColumn("minute", F.floor(F.col("ms") / 60_000))
    one_step = Window.partitionBy("create_date", "step")
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = (times.groupBy("create_date", "step", "minute").agg(F.sum("n").alias("held"))
              .withColumn("before", F.sum("held").over(one_step.orderBy("minute")) - F.col("held"))
              .withColumn("total", F.sum("held").over(one_step))
              .where((F.col("before") < upper) & (F.col("before") + F.col("held") >= lower)).drop("held"))
    one_minute = Window.partitionBy("create_date", "step", "minute").orderBy("ms")
    # A day without a creation date is a day like any other.
    named = middle.select(*[F.col(c).alias(f"_{c}") for c in middle.columns])
    found = (times.join(named, F.col("create_date").eqNullSafe(F.col("_create_date")) & (F.col("step") == F.col("_step"))
                        & (F.col("minute") == F.col("_minute")))
             .withColumn("total", F.col("_total")).withColumn("upto", F.col("_before") + F.sum("n").over(one_minute)))

    def median_s(name: str) -> Column:
        at = lambda place: F.min(F.when((F.col("step") == name) & (F.col("upto") >= place), F.col("ms")))
        return (at(lower) + at(upper)) / 2000

    count = lambda name: F.coalesce(F.max(F.when(F.col("step") == name, F.col("total"))), F.lit(0))
    return found.groupBy("create_date").agg(
        count("order").alias("orders"), count("pay").alias("paid"), count("ship").alias("shipped"),
        median_s("pay").alias("median_pay_s"), median_s("ship").alias("median_ship_s"))


def bought_together(baskets: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that share most orders with it, ties by ``sku_id``.

    ``baskets`` has distinct ``order_id`` and ``sku_id``; it is read three times, so pass a
    stored table.  Each pair of an order is counted in one direction and turned round after.
    """
    other = baskets.select("order_id", F.col("sku_id").alias("other_sku_id"))
    counted = (baskets.join(other, "order_id").where("sku_id < other_sku_id")
               .groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders_together")))
    turn = F.explode(F.array(F.struct("sku_id", "other_sku_id"),
                             F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"))))
    both = counted.select(turn.alias("p"), "orders_together").select("p.*", "orders_together")
    rank = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("orders_together"), "other_sku_id"))
    sold = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    return (both.withColumn("rank", rank).where(F.col("rank") <= k).join(sold, "sku_id")
            .select("sku_id", "rank", "other_sku_id", "orders_together",
                    (F.col("orders_together") / F.col("orders")).alias("share")))
