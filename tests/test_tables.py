"""Partitioned table writes: upsert by key, moving rows, clearing and set insertion."""

import pytest
from pyspark.sql import functions as F

from shopstream.schemas import struct_of
from shopstream.session import work_dir
from shopstream.sinks import tables as T

SCHEMA = struct_of("id string, v bigint, seq bigint, day string")


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def read(spark, path):
    return sorted(map(tuple, spark.read.schema(SCHEMA).parquet(path).select("id", "v", "seq", "day").collect()))


@pytest.fixture
def table(spark):
    path = work_dir(spark, "test-table")
    T.create_table(rows(spark, [("a", 1, 1, "2024-01-01"), ("b", 2, 1, "2024-01-01"), ("c", 3, 1, "2024-01-02")]),
                      path, ["day"], SCHEMA)
    return path


def test_upsert_moves_rows_and_clears_emptied_partitions(spark, table):
    new = rows(spark, [("c", 30, 2, "2024-01-03"), ("a", 10, 2, "2024-01-01")])
    T.upsert_partitioned(new, table, ["id"], "day", SCHEMA, version=["seq"])
    assert read(spark, table) == [("a", 10, 2, "2024-01-01"), ("b", 2, 1, "2024-01-01"), ("c", 30, 2, "2024-01-03")]
    assert spark.read.schema(SCHEMA).parquet(table).where(F.col("day") == "2024-01-02").count() == 0


def test_upsert_is_idempotent_and_keeps_newer_versions(spark, table):
    new = rows(spark, [("b", 20, 5, "2024-01-02")])
    T.upsert_partitioned(new, table, ["id"], "day", SCHEMA, version=["seq"])
    once = read(spark, table)
    T.upsert_partitioned(new, table, ["id"], "day", SCHEMA, version=["seq"])
    assert read(spark, table) == once
    T.upsert_partitioned(rows(spark, [("b", 7, 3, "2024-01-05")]), table, ["id"], "day", SCHEMA, version=["seq"])
    assert read(spark, table) == once


@pytest.mark.parametrize("column", ["hour", "day"])
def test_partition_values_stay_text(spark, column):
    path = work_dir(spark, "test-text")
    schema = struct_of("id string, hour string, day string")
    T.create_table(spark.createDataFrame([("a", "09", "2024-01-01")], schema), path, [column], schema)
    back = spark.read.schema(schema).parquet(path).select("id", "hour", "day")
    assert [tuple(r) for r in back.collect()] == [("a", "09", "2024-01-01")]


def test_add_missing_is_set_insertion(spark):
    path = work_dir(spark, "test-set")
    schema = struct_of("mid string, log_date string")
    pairs = spark.createDataFrame([("a", "d1"), ("a", "d1"), ("b", "d2")], schema)
    T.add_missing(pairs, path, ["log_date", "mid"], "log_date", schema)
    T.add_missing(pairs, path, ["log_date", "mid"], "log_date", schema)
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).collect())) == [("a", "d1"), ("b", "d2")]


def test_scratch_scope_removes_only_its_stages(spark):
    import os
    kept = T.stage(spark.range(3), "outside")
    kept_path = kept.inputFiles()[0].split("/part-")[0].replace("file:", "")
    with T.scratch_scope(spark):
        inner = T.stage(spark.range(5), "inside")
        inner_path = inner.inputFiles()[0].split("/part-")[0].replace("file:", "")
        assert inner.count() == 5
    assert not os.path.exists(inner_path)
    assert os.path.exists(kept_path) and kept.count() == 3
