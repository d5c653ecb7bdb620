"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["log_payloads", "change_entries", "provinces", "seen_devices", "active_device_days"]


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records, columns, json_columns=()):
    out = []
    for r in records:
        row = []
        for c, v in zip(columns, r):
            if c in json_columns and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def spark_rows(df, json_columns=()):
    cols = df.columns
    return cols, _rows([tuple(r) for r in df.collect()], cols, json_columns)


def duck_rows(con, sql, columns, json_columns=()):
    rel = con.sql(sql)
    got_cols = rel.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in columns], (got_cols, columns)
    return _rows(rel.fetchall(), columns, json_columns)


def assert_same(df, con, sql, json_columns=()):
    cols, left = spark_rows(df, json_columns)
    right = duck_rows(con, sql, cols, json_columns)
    lc, rc = Counter(left), Counter(right)
    if lc != rc:
        only_l = list((lc - rc).elements())[:5]
        only_r = list((rc - lc).elements())[:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} sql rows\nonly spark: {only_l}\nonly sql: {only_r}")
