"""Daily-active devices: first startup per device and day, and the seen set.

The first startup of a (device, day) is found with a grouped ``min`` over a
struct that orders by ``ts`` and then by the tie-breaking fields (NULLs
last).  Being an aggregate it is combined partially on the map side, so a
device that sends a large share of all logs still ships one candidate per
day and map task through the shuffle instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import hour_start
from shopstream.schemas import DAILY_ACTIVE_COLUMNS, STARTUP_TIE_BREAK

KEY = ["mid", "logDate"]


def startup_order(*leading: str) -> list[Column]:
    """Ordering struct fields: ``leading`` columns, ``ts``, then ties NULLs last."""
    parts: list[Column] = [F.col(c) for c in leading] + [F.col("ts")]
    for name in STARTUP_TIE_BREAK:
        parts += [F.col(name).isNull(), F.col(name)]
    return parts


def _winner(df: DataFrame, leading: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    carried = [c for c in DAILY_ACTIVE_COLUMNS if c not in KEY] + list(carry)
    order = startup_order(*leading)
    names = [f"o{i}" for i in range(len(order))]
    best = F.min(F.struct(*[c.alias(n) for c, n in zip(order, names)],
                          *[F.col(c) for c in carried])).alias("best")
    return (df.groupBy(*KEY).agg(best)
            .select(*KEY, *[F.col(f"best.{c}").alias(c) for c in carried]))


def first_per_device_day(startups: DataFrame) -> DataFrame:
    """One row per (mid, logDate): the startup with the smallest ``ts`` and ties."""
    return _winner(startups).select(*DAILY_ACTIVE_COLUMNS)


def seen_keys(seen: DataFrame) -> DataFrame:
    """Seen pairs renamed to the daily-active key columns."""
    return seen.select(F.col("log_date").alias("logDate"), "mid")


def filter_unseen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups whose (logDate, mid) is not in the seen set (exact match).

    A left anti join: repeated seen pairs do not matter, and adaptive
    execution picks broadcast or sort-merge from the runtime sizes and splits
    skewed partitions of the startup side.
    """
    return startups.join(seen_keys(seen), on=["logDate", "mid"], how="left_anti")


def filter_unseen_broadcast(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """The seen-set filter with the seen set restricted to the startups' days.

    Adaptive execution measures the restricted set while the query runs and ships
    it whole to every task if it is below the session's broadcast threshold.
    """
    days = startups.select("logDate").distinct()
    restricted = seen_keys(seen).join(days, on="logDate", how="left_semi").distinct()
    return startups.join(restricted, on=["logDate", "mid"], how="left_anti")


def batch_hour(landed_at: Column) -> Column:
    """The micro-batch a landed row belongs to: the UTC hour of ``landed_at``.

    Computed from epoch milliseconds, so it does not depend on the session
    time zone (``date_trunc`` would truncate in that zone).
    """
    return hour_start(F.unix_millis(landed_at))


def count_unseen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Per batch hour, startups that pass the seen filter of that batch.

    A startup passes when its key is not in the seen set and no startup of
    the key landed in an earlier hour (earlier batches mark their keys
    seen).  Every hour holding a startup gets a row, zero included.

    Only aggregations: startups are counted per (key, hour), each key keeps
    the count of its earliest hour, and those counts are summed per hour, so
    a device with a large share of all startups ships partial counts through
    the shuffles, never its rows.
    """
    unseen = filter_unseen(startups, seen)
    per_hour = unseen.groupBy(*KEY, "batch_hour").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_hour.groupBy(*KEY).agg(F.min("batch_hour").alias("first_hour"),
                                         F.min_by("n", "batch_hour").alias("n"))
    passed = per_key.groupBy(F.col("first_hour").alias("batch_hour")).agg(F.sum("n").alias("unseen_startups"))
    hours = startups.select("batch_hour").distinct()
    return (hours.join(passed, on="batch_hour", how="left")
            .select("batch_hour", F.coalesce("unseen_startups", F.lit(0)).cast("long").alias("unseen_startups")))


def first_arrival(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Daily-active rows under the first-batch rule.

    A key's row comes from the earliest batch hour holding it, and within
    that hour from the startup with the smallest ``ts`` and ties; keys in the
    seen set give no row.  Ordering by ``batch_hour`` first makes the result
    the same whether the hours are processed one by one or several at once.
    """
    unseen = filter_unseen(startups, seen)
    return _winner(unseen, leading=("batch_hour",), carry=("batch_hour",))


def merge_daily_active(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The table after an upsert: new rows win, existing rows of other keys stay."""
    kept = existing.join(new_rows.select(*KEY), on=KEY, how="left_anti")
    return kept.select(*DAILY_ACTIVE_COLUMNS).unionByName(new_rows.select(*DAILY_ACTIVE_COLUMNS))


def seen_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs of daily-active or startup rows."""
    return rows.select(F.col("logDate").alias("log_date"), "mid").distinct()


def reconcile_seen(seen: DataFrame, table: DataFrame) -> DataFrame:
    """Pairs present on one side only: marked seen but not stored, or the reverse."""
    s = seen.select("log_date", "mid").distinct().withColumn("in_seen", F.lit(True))
    t = seen_pairs(table).withColumn("in_table", F.lit(True))
    both = s.join(t, on=["log_date", "mid"], how="full_outer")
    return (both.where(F.col("in_seen").isNull() | F.col("in_table").isNull())
            .select("log_date", "mid",
                    F.when(F.col("in_table").isNull(), "seen_not_stored")
                    .otherwise("stored_not_seen").alias("problem")))
