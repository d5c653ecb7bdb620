"""Access to change-log after-images: arrays of (name, value) pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_value(pairs: Column, name: str) -> Column:
    """Value of the last pair called ``name``; NULL when there is none."""
    matching = F.filter(pairs, lambda p: p["name"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"]


def last_pairs(pairs: Column) -> Column:
    """The pairs whose name does not occur again later in the array."""
    return F.filter(
        pairs,
        lambda p, i: p["name"].isNotNull()
        & ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))),
                    lambda q: q["name"] == p["name"]),
    )


def pairs_json(pairs: Column) -> Column:
    """One JSON object of text values; a repeated name keeps its last value."""
    return F.to_json(F.map_from_entries(last_pairs(pairs)))


def pick_fields(pairs: Column, names: list[str]) -> list[Column]:
    return [pair_value(pairs, name).alias(name) for name in names]
