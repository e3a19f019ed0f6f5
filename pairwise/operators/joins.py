"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Counting runs the small side once. Above the bound the join stays a
    shuffle join, which adaptive execution may still split or convert.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
