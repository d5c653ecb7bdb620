"""Words of a text and bounded samples of labelled documents, for the small models."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Runs of letters of any script, in lower case."""
    return _LETTERS.findall((text or "").lower())


def sampled(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of their key; all if there are no more."""
    total = rows.count()
    share = min(1.0, most / max(total, 1))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def sampled_evenly(rows: DataFrame, key: Column, group: str, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of their key: small groups whole, the others alike in size."""
    sizes = sorted((r["count"], r[group]) for r in rows.groupBy(group).count().collect())
    shares, left = {}, most
    for i, (size, name) in enumerate(sizes):
        taken = min(size, max(1, left // (len(sizes) - i)))
        shares[name], left = taken / size, left - taken
    if all(share == 1.0 for share in shares.values()):
        return rows
    limits = F.create_map(*[F.lit(x) for name, share in shares.items() for x in (name, int(share * (1 << 30)))])
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < limits[F.col(group)])
