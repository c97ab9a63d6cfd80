"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule and dictionary tables above this many rows are joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows; otherwise leave the join to a shuffle.

    The check reads at most ``limit + 1`` rows, so it stays cheap on a large table.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
