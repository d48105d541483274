"""Helpers that shape how per-row expressions are planned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields_once(df: DataFrame, **fields: Column) -> DataFrame:
    """Add ``fields`` to ``df``, evaluating each of them exactly once per row.

    The optimizer inlines projected expressions into later filters, so a
    parse whose result is both kept and filtered on would run several
    times per row, and the filter would be moved below an earlier
    repartition into the scan's own tasks. Computing the fields inside a
    one-row generator keeps a single evaluation, placed after any
    repartition, and leaves filters on the fields above it.
    """
    parsed = F.struct(*[col.alias(name) for name, col in fields.items()])
    return df.select("*", F.inline(F.array(parsed)))
