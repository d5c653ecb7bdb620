"""Attach an operator's results to the rows it was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """``rows`` with the given columns last; columns of ``rows`` that share a name make way."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in taken]
    return rows.select(*kept, *[value.alias(name) for name, value in results.items()])
