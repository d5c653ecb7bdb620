"""Partitioned Parquet tables with key-based upserts.

Without a transactional table format, an upsert is done the way a Spark user
does it on plain Parquet: compute the new content of the partitions the
change touches, stage it, and replace exactly those partitions with dynamic
partition overwrite.  Work is proportional to the touched partitions, not to
the table.  Partitions left without rows are cleared with a static partition
overwrite through a temporary catalog entry over the same location.

Tables are always read back with an explicit schema, so partition values
such as ``2026-03-02`` or ``09`` stay text.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shopstream.session import work_dir
from shopstream.sinks import membership


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _ordered(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The rebalance hint lets adaptive execution size the write tasks and
    split a partition value that holds too many rows, instead of writing
    one small file per task and partition value.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column (a short list: one per day)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of the listed partitions; a literal list lets Parquet prune the others."""
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str,
                    values: list) -> DataFrame:
    """Only the listed partitions of the table at ``path`` (empty if there is no table)."""
    return in_partitions(read_or_empty(spark, path, schema), column, values)


def create_table(df: DataFrame, path: str, partition_by: list[str], schema: T.StructType) -> None:
    """Create a new table at ``path``; fails rather than replace an existing one."""
    _balanced(_ordered(df, schema), partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str], schema: T.StructType) -> None:
    _balanced(_ordered(df, schema), partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


_SCOPES = threading.local()


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove the folders that ``stage`` creates inside this block when it ends.

    Used around each micro-batch of a long-running stream, whose staged
    intermediates are not needed once the batch's writes are done.  Only
    folders created by ``stage`` in the same block are removed.
    """
    stack = getattr(_SCOPES, "stack", None)
    if stack is None:
        stack = _SCOPES.stack = []
    made: list[str] = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        for path in made:
            _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in the same run."""
    _delete(spark, path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder at ``path`` unless it exists."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)


def remove_staged(staged: DataFrame) -> None:
    """Remove the folder of a frame that ``stage`` returned, once nothing reads it any more."""
    _delete(staged.sparkSession, staged.staged_path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage between reading a table and overwriting it, and makes a
    retried write start from stored rows rather than recomputing them.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"stage-{name}")
    stack = getattr(_SCOPES, "stack", None)
    if stack:
        stack[-1].append(path)
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    staged.staged_path = path
    return staged


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], schema: T.StructType) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (_balanced(_ordered(df, schema), partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str,
                     values: list[str], inner: list[str] | None = None) -> None:
    """Empty the ``column`` partitions with the given values, ``inner`` partitions included.

    A static partition overwrite with no rows, issued through a temporary,
    unmanaged catalog entry over ``path``; dropping the entry keeps the data.
    """
    if not values:
        return
    name = f"shopstream_tmp_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    inner = inner or []
    data_cols = sorted((f for f in schema.fields if f.name != column), key=lambda f: f.name in inner)
    more = "".join(f", `{name}`" for name in inner)
    select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{column}`{more}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for value in values:
            literal = value.replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = '{literal}'{more}) "
                      f"SELECT {select} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _key_filters(existing: DataFrame, filters: str, key: list[str], partition: str) -> DataFrame:
    """The bitmaps at ``filters``; those of a table that has none yet are made from its rows."""
    spark, schema = existing.sparkSession, membership.filter_schema(partition)
    if read_or_empty(spark, filters, schema).isEmpty():
        replace_partitions(membership.key_filters(existing, key, partition), filters, [partition], schema)
    return read_or_empty(spark, filters, schema)


def upsert_partitioned(new_rows: DataFrame, path: str, key: list[str], partition: str,
                       schema: T.StructType, version: list[str] | None = None,
                       staged: bool = False, filters: str | None = None) -> DataFrame:
    """Upsert ``new_rows`` into the table at ``path`` by ``key``.

    When the key holds the partition column a row cannot change partition,
    and only the partitions of the new rows are read.  Otherwise rows may
    move: the partitions touched are those of the new rows plus those that
    held earlier versions of their keys (found from the key and partition
    columns alone, which are read only where the bitmaps kept at ``filters``
    say that a partition may hold one).  With ``version`` columns the higher version wins, so
    replaying an older batch changes nothing; without, the new row wins.
    Returns the staged content of the touched partitions.
    """
    spark = new_rows.sparkSession
    existing = read_or_empty(spark, path, schema)
    incoming = _ordered(new_rows, schema) if staged else stage(_ordered(new_rows, schema), "upsert-new")
    touched = partition_values(incoming, partition)
    if partition not in key:
        searched = existing
        if filters:
            known = _key_filters(existing, filters, key, partition)
            searched = in_partitions(existing, partition, partition_values(
                membership.may_hold(known, incoming.select(*key).distinct(), key, partition), partition))
        earlier = searched.select(*key, partition).join(incoming.select(*key).distinct(), on=key, how="left_semi")
        touched = sorted(set(touched) | set(partition_values(earlier, partition)), key=lambda v: (v is None, v))
    in_touched = in_partitions(existing, partition, touched)
    if filters and partition not in key:
        # Written first and with the keys that are about to leave: a stop in between hides none.
        both = in_touched.select(*key, partition).union(incoming.select(*key, partition))
        schema_of_filters = membership.filter_schema(partition)
        replace_partitions(membership.key_filters(both, key, partition), filters, [partition], schema_of_filters)
    if version:
        both = in_touched.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
        order = [F.col(c) for c in version] + [F.col("_new")]
        row = F.struct(*[F.col(f.name) for f in schema.fields]).alias("row")
        best = both.groupBy(*key).agg(F.max(F.struct(*order, row)).alias("b"))
        merged = best.select("b.row.*")
    else:
        merged = in_touched.join(incoming.select(*key), on=key, how="left_anti").unionByName(incoming)
    merged = stage(_ordered(merged, schema), "upsert-merged")
    left = set(partition_values(merged, partition))
    emptied = [v for v in touched if v not in left and v is not None]
    replace_partitions(merged, path, [partition], schema)
    clear_partitions(spark, path, schema, partition, emptied)
    return merged


def add_missing(new_rows: DataFrame, path: str, key: list[str], partition: str,
                schema: T.StructType) -> DataFrame:
    """Append the rows of ``new_rows`` whose key is not in the table yet (set insertion).

    ``partition`` must be part of ``key``; only the partitions of the new
    rows are read.
    """
    spark = new_rows.sparkSession
    candidates = stage(_ordered(new_rows, schema).distinct(), "insert-candidates")
    existing = in_partitions(read_or_empty(spark, path, schema), partition,
                             partition_values(candidates, partition))
    fresh = candidates.join(existing.select(*key), on=key, how="left_anti")
    append_table(fresh, path, [partition], schema)
    return fresh
