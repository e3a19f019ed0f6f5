"""What users do next: moves from one item to another in the order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairwise.functions.time import utc_day


def moves(events: DataFrame, at: str, key: str) -> DataFrame:
    """``(user_id, item, next_item)`` for every two successive events of a user at different items.

    ``events`` has ``user_id``, ``item``, the time column ``at`` and ``key``,
    which orders events of one time. Each user's events are put in order day
    by day, and the days are linked through the first and last event of each.
    A user with very many events therefore spreads over tasks: none of them
    sorts more than one user's day, or one row per day.
    """
    day = utc_day(at)
    in_order = Window.partitionBy("user_id", "_day").orderBy(at, key)
    within = events.withColumn("_day", day).select(
        "user_id", F.lag("item").over(in_order).alias("item"), F.col("item").alias("next_item")
    )
    event = F.struct(at, key, "item")
    days = events.groupBy("user_id", day.alias("_day")).agg(F.min(event).alias("_first"), F.max(event).alias("_last"))
    between = days.select(
        "user_id",
        F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day"))["item"].alias("item"),
        F.col("_first.item").alias("next_item"),
    )
    return within.unionByName(between).where(F.col("item") != F.col("next_item"))
