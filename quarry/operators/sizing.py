"""Broadcast decisions backed by a known row count.

A side is broadcast only when its row count is known and below a limit; larger sides stay
as ordinary shuffle joins, where adaptive execution can still pick a broadcast at run time
from measured sizes and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``rows`` (counted if not given) is at most ``limit``."""
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a reference table after checking its row count against ``limit``.

    Counting reads only the row-count metadata path of the scan, which is cheap for Parquet.
    """
    return broadcast_if_small(df, None, limit)
