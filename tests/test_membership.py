"""Upserts that find earlier versions of a key by bitmaps instead of reading all keys."""

import pytest

from shopstream.schemas import struct_of
from shopstream.session import work_dir
from shopstream.sinks import tables as T

SCHEMA = struct_of("id string, seq bigint, day string")


def upsert(spark, path, rows, filters="ids"):
    T.upsert_partitioned(spark.createDataFrame(rows, SCHEMA), f"{path}/table", ["id"], "day", SCHEMA, version=["seq"],
                         filters=filters and f"{path}/{filters}")


def stored(spark, path):
    return sorted(tuple(r) for r in T.read_or_empty(spark, f"{path}/table", SCHEMA).select("id", "seq", "day").collect())


def test_keys_move_between_partitions(spark):
    path = work_dir(spark, "members")
    upsert(spark, path, [("a", 1, "d1"), ("b", 1, "d1"), ("c", 1, "d2"), ("d", 1, "d3")])
    upsert(spark, path, [("a", 2, "d2"), ("e", 2, "d4")])
    upsert(spark, path, [("a", 3, "d1"), ("c", 1, "d2"), ("b", 0, "d4")])
    assert stored(spark, path) == [("a", 3, "d1"), ("b", 1, "d1"), ("c", 1, "d2"), ("d", 1, "d3"), ("e", 2, "d4")]


def test_a_table_without_bitmaps_gets_them(spark):
    path = work_dir(spark, "members")
    upsert(spark, path, [("a", 1, "d1"), ("b", 1, "d2")], filters=None)
    upsert(spark, path, [("a", 2, "d3")])
    upsert(spark, path, [("b", 2, "d3")])
    assert stored(spark, path) == [("a", 2, "d3"), ("b", 2, "d3")]


def test_a_stop_before_the_table_is_written_hides_no_key(spark, monkeypatch):
    path, replace = work_dir(spark, "members"), T.replace_partitions
    upsert(spark, path, [("a", 1, "d1"), ("b", 1, "d1")])

    def stop(rows, target, *args):
        if target.endswith("/table"):
            raise RuntimeError("stopped")
        replace(rows, target, *args)

    with monkeypatch.context() as patch:
        patch.setattr(T, "replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert(spark, path, [("a", 2, "d2")])
    upsert(spark, path, [("a", 2, "d2")])
    assert stored(spark, path) == [("a", 2, "d2"), ("b", 1, "d1")]
