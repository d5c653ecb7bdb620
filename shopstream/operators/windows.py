"""Sliding event-time windows per device and the coupon-abuse rule.

Windows are ``window`` long and start every ``slide`` at whole multiples of
the slide since the epoch; an event belongs to every window whose
``[start, start + window)`` holds its receive time.

The rule needs only two small facts per (device, window): the set of
accounts that claimed a coupon and whether any item was clicked.  Those are
first combined per *pane* (a slot of ``gcd(window, slide)``), and the pane
summaries, not the events, are fanned out to the windows.  The full evidence
(items and the ordered action list) is then gathered only for the windows
that alert.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import floor_millis

CLAIM = "coupon"
BLOCK = "clickItem"


def _ms(seconds: float) -> int:
    return int(round(seconds * 1000))


def window_starts(ts: Column, window_ms: int, slide_ms: int) -> Column:
    """Starts (epoch ms) of all windows holding ``ts``, as an array."""
    last = floor_millis(ts, slide_ms)
    first = last - F.lit(((window_ms - 1) // slide_ms) * slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms).cast("long"))
    return F.filter(starts, lambda s: s + F.lit(window_ms) > ts)


def with_windows(df: DataFrame, window_ms: int, slide_ms: int, ts: str = "ts") -> DataFrame:
    """One row per (row, window) with ``window_start_ms``."""
    return df.withColumn("window_start_ms", F.explode(window_starts(F.col(ts), window_ms, slide_ms)))


def _window_columns(window_ms: int) -> list[Column]:
    start = F.col("window_start_ms")
    return [F.timestamp_millis(start).alias("window_start"),
            F.timestamp_millis(start + F.lit(window_ms)).alias("window_end")]


def sliding_window(events: DataFrame, window_s: float = 30, slide_s: float = 5) -> DataFrame:
    """Each event with non-NULL action, once per window that contains it."""
    w, s = _ms(window_s), _ms(slide_s)
    rows = with_windows(events.where(F.col("evid").isNotNull()), w, s)
    return rows.select("payload_id", "mid", "evid", "ts", *_window_columns(w))


def _evidence(claim: str, block: str) -> list[Column]:
    is_claim = F.col("evid") == F.lit(claim)
    return [
        F.array_sort(F.collect_set(F.when(is_claim, F.col("uid")))).alias("uids"),
        F.array_sort(F.collect_set(F.when(is_claim, F.col("itemid")))).alias("itemIds"),
        F.transform(F.array_sort(F.collect_list(F.struct("ts", "evid"))), lambda e: e["evid"]).alias("events"),
        F.max("ts").alias("ts"),
        F.coalesce(F.max(F.col("evid") == F.lit(block)), F.lit(False)).alias("has_click"),
    ]


def _stretches(events: DataFrame, window_ms: int, slide_ms: int) -> DataFrame:
    """Per device and stretch of window starts, the events of these windows in order, copies left out.

    A stretch is at least two windows long, so most events lie in one or two of them
    and few rows are moved, however many windows hold an event.
    """
    length = -(-2 * window_ms // slide_ms) * slide_ms
    # A stretch's windows begin at its start, so they reach one window past its last start.
    placed = events.withColumn("stretch_ms", F.explode(window_starts(F.col("ts"), length + window_ms - slide_ms, length)))
    event = F.struct("ts", "evid", "payload_id", "uid", "itemid")
    ordered = placed.groupBy("mid", "stretch_ms").agg(F.array_sort(F.collect_list(event)).alias("all"))
    copy = lambda e, i: F.coalesce((i > 0) & (e["payload_id"] == F.get("all", i - 1)["payload_id"]), F.lit(False))
    return ordered.select("mid", "stretch_ms", F.lit(length).alias("length"),
                          F.filter("all", lambda e, i: ~copy(e, i)).alias("all"))


def device_window_activity(events: DataFrame, window_s: float = 30, slide_s: float = 5,
                           claim: str = CLAIM, block: str = BLOCK) -> DataFrame:
    """Per (device, window) with events: claim accounts and items, actions in order.

    Copies of an event (equal ``payload_id``) count once.
    """
    w, s = _ms(window_s), _ms(slide_s)
    found = _stretches(events.where(F.col("evid").isNotNull()), w, s)
    first = F.greatest("stretch_ms", floor_millis(F.get("all", F.lit(0))["ts"] - w, s) + s)
    last = F.least(F.col("stretch_ms") + F.col("length") - s, floor_millis(F.element_at("all", -1)["ts"], s))
    held = lambda at: F.filter("all", lambda e: (e["ts"] >= at) & (e["ts"] < at + w))
    # All events may lie in a gap between short windows; then last comes before first.
    windows = F.transform(F.sequence(first, F.greatest(first, last), F.lit(s).cast("long")),
                          lambda at: F.struct(at.alias("window_start_ms"), held(at).alias("evs")))
    rows = found.select("mid", F.inline(windows)).where(F.size("evs") > 0)
    claims = F.filter("evs", lambda e: e["evid"] == F.lit(claim))
    texts = lambda name: F.array_sort(F.array_distinct(F.array_compact(F.transform("claims", lambda e: e[name]))))
    rows = rows.withColumn("claims", claims).withColumn("uids", texts("uid"))
    return rows.select("mid", *_window_columns(w), "uids", texts("itemid").alias("itemIds"),
                       F.transform("evs", lambda e: e["evid"]).alias("events"), F.element_at("evs", -1)["ts"].alias("ts"),
                       F.size("uids").alias("coupon_accounts"),
                       F.exists("evs", lambda e: e["evid"] == F.lit(block)).alias("has_click"))


def alerting_windows(events: DataFrame, window_ms: int, slide_ms: int, min_accounts: int,
                     claim: str, block: str) -> DataFrame:
    """Keys (mid, window_start_ms) of the windows that satisfy the rule."""
    pane = gcd(window_ms, slide_ms)
    is_claim = F.col("evid") == F.lit(claim)
    panes = (events.withColumn("pane_ms", floor_millis(F.col("ts"), pane))
             .groupBy("mid", "pane_ms")
             .agg(F.collect_set(F.when(is_claim, F.col("uid"))).alias("claimers"),
                  F.max(F.col("evid") == F.lit(block)).alias("blocked")))
    fanned = with_windows(panes, window_ms, slide_ms, ts="pane_ms")
    per_window = (fanned.groupBy("mid", "window_start_ms")
                  .agg(F.size(F.array_distinct(F.flatten(F.collect_list("claimers")))).alias("accounts"),
                       F.max("blocked").alias("blocked")))
    return (per_window.where((F.col("accounts") >= min_accounts) & ~F.coalesce(F.col("blocked"), F.lit(False)))
            .select("mid", "window_start_ms"))


def flag_coupon_abuse(events: DataFrame, window_s: float = 30, slide_s: float = 5,
                      min_accounts: int = 3, claim: str = CLAIM, block: str = BLOCK) -> DataFrame:
    """Alert rows: windows where ``min_accounts`` accounts claim and nothing blocks.

    The evidence is gathered only for events in panes of alerting windows
    (a semi join on device and pane), which are then fanned out to windows
    and kept for the alerting ones.
    """
    w, s = _ms(window_s), _ms(slide_s)
    evs = events.where(F.col("evid").isNotNull())
    pane = gcd(w, s)
    hits = alerting_windows(evs, w, s, min_accounts, claim, block)
    hit_panes = hits.select("mid", F.explode(F.sequence(
        F.col("window_start_ms"), F.col("window_start_ms") + F.lit(w - pane), F.lit(pane).cast("long")))
        .alias("pane_ms")).distinct()
    near = (evs.withColumn("pane_ms", floor_millis(F.col("ts"), pane))
            .join(hit_panes, on=["mid", "pane_ms"], how="left_semi"))
    rows = with_windows(near, w, s).join(hits, on=["mid", "window_start_ms"], how="left_semi")
    agg = rows.groupBy("mid", "window_start_ms").agg(*_evidence(claim, block))
    return agg.select("mid", "uids", "itemIds", "events", "ts", *_window_columns(w))
