"""Batch readers of the input tables.

Each reader takes the folder that holds the tables and applies an explicit
schema, so nothing is inferred and only the columns a plan uses are read
from Parquet (Catalyst prunes the rest and pushes filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream import schemas

#: Session setting for feeds of a few large files that Spark can't split.  Without it
#: no feed is shuffled before it is parsed.
INPUT_TASKS = "spark.shopstream.inputTasks"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def input_tasks(spark: SparkSession) -> int | None:
    """Tasks to spread each raw feed over before parsing, if the session sets ``INPUT_TASKS``."""
    tasks = spark.conf.get(INPUT_TASKS, None)
    return int(tasks) if tasks else None


def read_feed(spark: SparkSession, path: str, schema) -> DataFrame:
    """A raw feed (landed logs or change log) at ``path``, parsed where it is read."""
    feed, tasks = spark.read.schema(schema).parquet(path), input_tasks(spark)
    return feed.repartition(tasks) if tasks else feed


def log_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Landed log requests, one row per landed copy (copies share payload_id)."""
    return read_feed(spark, table_path(base, "log_payloads"), schemas.LOG_PAYLOADS)


def change_entries(spark: SparkSession, base: str) -> DataFrame:
    """Entries of the shop database's change log (copies share seq)."""
    return read_feed(spark, table_path(base, "change_entries"), schemas.CHANGE_ENTRIES)


def provinces(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "provinces", schemas.PROVINCES)


def seen_devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "seen_devices", schemas.SEEN_DEVICES)


def active_device_days(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "active_device_days", schemas.DAILY_ACTIVE)
