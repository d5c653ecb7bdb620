"""Compaction of the log archive: every line stays, also after a stop at any step."""

import glob
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shopstream.session import work_dir
from shopstream.streaming import  jobs

DAY_MS = 86_400_000


class Stop(Exception):
    pass


def land(spark, folder: str, ids: range) -> None:
    """Made-up logs of three days, equal bodies included, as one more landed file."""
    rows = [(i, "n1", 1_772_409_600_000 + i % 3 * DAY_MS + i // 9, f'{{"type":"event","mid":"m{i % 2}","x":"a\\rb é"}}') for i in ids]
    frame = spark.createDataFrame(rows, "payload_id long, node string, received_ms long, body string")
    (frame.selectExpr("payload_id", "node", "received_ms", "timestamp_millis(received_ms) AS landed_at", "body")
     .coalesce(1).write.mode("append").parquet(folder))


def lines(rows) -> Counter:
    return Counter((r.log_date, r.value) for r in rows.collect())


def test_a_large_landed_file_is_read_by_several_tasks(spark):
    # Made-up bodies that don't compress, about 8 MB.
    rows = spark.range(60_000).selectExpr("id AS payload_id", "'n1' AS node", "id AS received_ms", "timestamp_millis(id) AS landed_at",
                                          "sha2(string(id), 512) AS body")
    folder = work_dir(spark, "landing-large")
    jobs.land_in_order(rows, folder, 1)
    [file] = glob.glob(f"{folder.removeprefix('file:')}/*.parquet")
    assert pq.ParquetFile(file).metadata.num_row_groups >= 3
