"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
"""Largest key set (rows of a few short columns) shipped to every executor."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it small; otherwise unchanged, so
    the join falls back to a shuffle (sort-merge) join. Meant for key sets derived from
    small dimensions (catalogue symbols, token lists), counted before planning the join."""
    return F.broadcast(df) if df.count() <= max_rows else df
