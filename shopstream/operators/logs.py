"""Operators over landed app logs: accept, stamp, route and decode.

Every operator takes the raw ``log_payloads`` rows (possibly with landed
copies) and returns one row per payload.  Copies are removed *after* the
bodies are parsed and narrowed to the needed columns, so the shuffle that
removes them carries a few short text columns instead of the raw bodies.
Copies of a payload are identical, so every derived column is equal across
copies and a plain ``distinct`` (a hash aggregate) removes them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions import json as J
from shopstream.functions.time import log_date, log_hour
from shopstream.schemas import EVENT_FIELDS, STARTUP_FIELDS

STARTUP = "startup"


def parse_logs(payloads: DataFrame, schema: T.StructType = J.LOG_BODY) -> DataFrame:
    """Add ``log`` (parsed text fields) and ``accepted`` (body is one JSON object).

    The parse is evaluated once per row, as a one-row lateral view, so that
    filters on its result stay above it: they can be neither pushed below a
    preceding repartition (which spreads the parsing over all cores) nor
    duplicated into several parses of the same body.
    """
    body = F.col("body")
    parsed = F.struct(J.parse_body(body, schema).alias("log"), J.single_value(body).alias("single"))
    return (payloads.select("*", F.inline(F.array(parsed)))
            .withColumn("accepted", J.accepted(F.col("log"), F.col("single"))))


def is_startup(log: Column) -> Column:
    """The routing rule: ``type`` exactly ``startup``; anything else is an event."""
    return F.coalesce(log["type"] == F.lit(STARTUP), F.lit(False))


def read_raw_logs(payloads: DataFrame) -> DataFrame:
    """One row per payload with ``status`` ok/rejected and a reject ``reason``."""
    parsed = parse_logs(payloads)
    reason = J.reject_reason(F.col("body"), F.col("accepted"))
    return (parsed
            .select("payload_id", "received_ms", "body", reason.alias("reason"))
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected"))
            .distinct()
            .select("payload_id", "received_ms", "body", "status", "reason"))


def log_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads a log job cannot use, with the first reason that applies.

    ``null_body``, ``bad_json``, ``not_object`` come from the body;
    ``missing_mid`` marks objects without a device id.
    """
    parsed = parse_logs(payloads)
    reason = (F.when(F.col("accepted") & F.col("log.mid").isNull(), F.lit("missing_mid"))
              .otherwise(J.reject_reason(F.col("body"), F.col("accepted"))))
    return (parsed
            .select("payload_id", "received_ms", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def startups_and_rejects(payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """One parse, two results: decoded startups (``reason`` NULL) and rejects.

    Rejects are payloads that are not JSON objects or lack ``mid``, with
    ``received_ms`` and the reason; startup rows carry the startup fields.
    """
    parsed = parse_logs(payloads)
    missing_mid = F.col("accepted") & F.col("log.mid").isNull()
    reason = F.when(missing_mid, F.lit("missing_mid")).otherwise(J.reject_reason(F.col("body"), F.col("accepted")))
    keep = reason.isNotNull() | is_startup(F.col("log"))
    ts = F.col("received_ms")
    return (parsed.where(keep)
            .select("payload_id", "received_ms", reason.alias("reason"),
                    *[F.col(f"log.{name}").alias(name) for name in STARTUP_FIELDS],
                    log_date(ts, tz).alias("logDate"), log_hour(ts, tz).alias("logHour"), ts.alias("ts"))
            .distinct())


def stamp_and_reject(payloads: DataFrame, clock: str = "received_ms", extra: tuple[str, ...] = ()) -> DataFrame:
    """One parse for ingest: stamped accepted logs and rejects with their reason.

    Accepted rows have ``topic`` and ``value`` and a NULL ``reason``.
    """
    parsed = parse_logs(payloads)
    reason = J.reject_reason(F.col("body"), F.col("accepted"))
    ok = F.col("accepted")
    return (parsed
            .select("payload_id", F.col(clock).alias("ts"), *extra, reason.alias("reason"),
                    F.when(ok, F.when(is_startup(F.col("log")), F.lit(STARTUP)).otherwise(F.lit("event")))
                    .alias("topic"),
                    F.when(ok, J.stamp(F.col("body"), F.col(clock))).alias("value"))
            .dropDuplicates(["payload_id"]))


def stamp_logs(payloads: DataFrame, clock: str = "received_ms", extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted payloads with ``value``: the body object with ``ts`` set to the clock.

    ``topic`` says which stream the log belongs to (``startup`` or ``event``).
    """
    parsed = parse_logs(payloads).where(F.col("accepted"))
    return (parsed
            .select("payload_id", F.col(clock).alias("ts"), *extra,
                    F.when(is_startup(F.col("log")), F.lit(STARTUP)).otherwise(F.lit("event")).alias("topic"),
                    J.stamp(F.col("body"), F.col(clock)).alias("value"))
            .distinct())


def route_logs(payloads: DataFrame) -> DataFrame:
    """``(payload_id, topic)`` for every accepted payload."""
    parsed = parse_logs(payloads).where(F.col("accepted"))
    topic = F.when(is_startup(F.col("log")), F.lit(STARTUP)).otherwise(F.lit("event"))
    return parsed.select("payload_id", topic.alias("topic")).distinct()


def decode_or_reject(payloads: DataFrame, startups: bool, tz: str = "UTC") -> DataFrame:
    """Decoded startups or events from one parse, those without a device marked by a ``reason``."""
    parsed = parse_logs(payloads)
    kind, ts = is_startup(F.col("log")), F.col("received_ms")
    return (parsed.where(F.col("accepted") & (kind if startups else ~kind))
            .select("payload_id", *[F.col(f"log.{name}").alias(name) for name in (STARTUP_FIELDS if startups else EVENT_FIELDS)],
                    log_date(ts, tz).alias("logDate"), log_hour(ts, tz).alias("logHour"), ts.alias("ts"),
                    F.when(F.col("log.mid").isNull(), "missing_mid").alias("reason"))
            .dropDuplicates(["payload_id"]))


def _decode(payloads: DataFrame, fields: list[str], startups: bool, tz: str,
            extra: tuple[str, ...], dedup: bool) -> DataFrame:
    """Decoded rows; copies agree in all columns, so the id alone tells them apart."""
    parsed = parse_logs(payloads)
    kind = is_startup(F.col("log"))
    rows = parsed.where(F.col("accepted") & (kind if startups else ~kind) & F.col("log.mid").isNotNull())
    ts = F.col("received_ms")
    out = rows.select(
        "payload_id", *[F.col(f"log.{name}").alias(name) for name in fields],
        log_date(ts, tz).alias("logDate"), log_hour(ts, tz).alias("logHour"), ts.alias("ts"), *extra)
    return out.dropDuplicates(["payload_id"]) if dedup else out


def decode_startups(payloads: DataFrame, tz: str = "UTC", extra: tuple[str, ...] = (),
                    dedup: bool = True) -> DataFrame:
    """Typed startup records: fields as sent, ``ts`` the receive time, day and hour in ``tz``."""
    return _decode(payloads, STARTUP_FIELDS, True, tz, extra, dedup)


def decode_events(payloads: DataFrame, tz: str = "UTC", extra: tuple[str, ...] = (),
                  dedup: bool = True) -> DataFrame:
    """Typed event records: action, pages and item as text, ``ts`` the receive time."""
    return _decode(payloads, EVENT_FIELDS, False, tz, extra, dedup)


def decode_all(payloads: DataFrame, tz: str = "UTC", extra: tuple[str, ...] = ()) -> DataFrame:
    """Startups and events together, with ``is_startup``; one parse, one de-duplication."""
    parsed = parse_logs(payloads)
    rows = parsed.where(F.col("accepted") & F.col("log.mid").isNotNull())
    ts = F.col("received_ms")
    fields = list(dict.fromkeys(STARTUP_FIELDS + EVENT_FIELDS))
    return (rows
            .select("payload_id", *[F.col(f"log.{name}").alias(name) for name in fields],
                    is_startup(F.col("log")).alias("is_startup"),
                    log_date(ts, tz).alias("logDate"), log_hour(ts, tz).alias("logHour"),
                    ts.alias("ts"), *extra)
            .dropDuplicates(["payload_id"]))
