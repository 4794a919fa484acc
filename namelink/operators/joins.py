"""Joins of expanded tables, and salts for joins in streams, where adaptive skew handling does not apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salt_of(*cols: Column, salts: int) -> Column:
    """Deterministic salt in ``[0, salts)`` from row columns (stable across retries)."""
    return F.pmod(F.xxhash64(*cols), F.lit(salts)).cast("int")


def join_expanded(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """Join of tables with many rows for each row of their source, such as one per token.

    Spark takes such a table to be as small as its source and would broadcast it,
    through the driver's memory.  Here both sides are shuffled and sorted.
    """
    return left.join(right.hint("merge"), on, how)
