"""Operators over the shop database's change log.

Entries arrive as ``(seq, database, table_name, entry_type, event_type,
executed_ms, after_rows)``; copies of an entry share ``seq``.  Filters on the
entry columns are applied before anything else so that Parquet skips what it
can; copies are removed on ``seq`` right after.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.pairs import pairs_json, pick_fields

SHOP = "shop"
ROWDATA = "ROWDATA"


def read_changes(entries: DataFrame, database: str = SHOP) -> DataFrame:
    """All entries of one source database, one row per ``seq``."""
    return (entries.where(F.col("database") == F.lit(database))
            .dropDuplicates(["seq"])
            .select("seq", "table_name", "entry_type", "event_type", "executed_ms", "after_rows"))


def _row_data(database: str):
    return ((F.col("database") == F.lit(database)) & (F.col("entry_type") == F.lit(ROWDATA))
            & F.col("after_rows").isNotNull())


def filter_row_changes(entries: DataFrame, database: str = SHOP) -> DataFrame:
    """Row-data entries with decodable rows; markers and NULL rows are dropped."""
    return entries.where(_row_data(database)).dropDuplicates(["seq"])


def filter_changes(entries: DataFrame, table: str, kinds: tuple[str, ...],
                   database: str = SHOP, dedup: bool = True) -> DataFrame:
    """Row-data entries of one table and the given change kinds.

    All conditions are applied before copies are removed, so they reach the
    Parquet scan as pushed filters.
    """
    rows = entries.where(_row_data(database) & (F.col("table_name") == F.lit(table))
                         & F.col("event_type").isin(*kinds))
    return rows.dropDuplicates(["seq"]) if dedup else rows


def filter_new_orders(entries: DataFrame, database: str = SHOP) -> DataFrame:
    """Order-creation entries only: INSERT on ``order_info``."""
    return filter_changes(entries, "order_info", ("INSERT",), database)


def flatten_changes(entries: DataFrame) -> DataFrame:
    """One row per changed row: ``pos`` (0-based) and its ``pairs``."""
    return entries.select("seq", "table_name", "event_type", "executed_ms",
                          F.posexplode("after_rows").alias("pos", "pairs"))


def changed_rows(entries: DataFrame, table: str, kinds: tuple[str, ...], fields: list[str],
                 database: str = SHOP) -> DataFrame:
    """Flattened rows of one table with the named fields read from the pairs.

    Copies of an entry are removed after flattening, on the short extracted
    columns (a hash aggregate), instead of on whole entries.
    """
    flat = flatten_changes(filter_changes(entries, table, kinds, database, dedup=False))
    return (flat.select("seq", "pos", "event_type", "executed_ms", *pick_fields(F.col("pairs"), fields))
            .distinct())


def after_image_json(flat: DataFrame) -> DataFrame:
    """Fold each row's pairs into a JSON object of text values (last name wins)."""
    return flat.select("seq", "pos", pairs_json(F.col("pairs")).alias("json"))


#: Routing rules of changed rows: (table, change kind) -> destination.
ROUTES = [
    ("order_info", "INSERT", "order"),
    ("user_info", "INSERT", "user"),
    ("user_info", "UPDATE", "user"),
]


def route_changes(entries: DataFrame, database: str = SHOP, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order inserts to ``order``, user inserts and updates to ``user``; the rest dropped."""
    matches = [((F.col("table_name") == table) & (F.col("event_type") == kind), topic) for table, kind, topic in ROUTES]
    # Filtered before copies are removed, so that other tables' rows are never read.
    kept = filter_row_changes(entries.where(reduce(or_, [match for match, _ in matches])), database)
    kept = kept.withColumn("topic", F.coalesce(*[F.when(match, topic) for match, topic in matches]))
    return (kept.select("seq", "topic", *extra, F.posexplode("after_rows").alias("pos", "pairs"))
            .select("seq", "pos", "topic", pairs_json(F.col("pairs")).alias("json"), *extra))


def latest_by(rows: DataFrame, key: str, columns: list[str], count_versions: bool = False) -> DataFrame:
    """One row per ``key``: the version with the highest (seq, pos).

    A grouped ``max`` over a (seq, pos, columns) struct, combined partially
    before the shuffle.
    """
    best = F.max(F.struct(F.col("seq").alias("_seq"), F.col("pos").alias("_pos"),
                          *[F.col(c) for c in columns if c != key])).alias("best")
    aggs = [best] + ([F.count(F.lit(1)).alias("versions")] if count_versions else [])
    out = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"best.{c}").alias(c) for c in columns if c != key]
    cols += [F.col("best._seq").alias("last_seq"), F.col("best._pos").alias("last_pos")]
    if count_versions:
        cols.append(F.col("versions"))
    return out.select(*cols)
