"""Current ratings kept in a stored table keyed by (user, item).

Each merge adds the batch's own current ratings to the store and rewrites
nothing. Reading folds the batches together: per key the row with the latest
time wins (ties: the larger rating) and ``n_rows`` counts every row ever
merged for the key. After ``most_changes`` merges the batches are compacted
into one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.operators.ratings import latest_ratings
from pairwise.sources.store import VersionedStore


def fold_current(batches: DataFrame, time_col: str = "rated_at") -> DataFrame:
    """One row per (user, item) from the current ratings of several batches."""
    latest = F.max(F.struct(F.col(time_col).alias("t"), F.col("rating").alias("r")))
    return (
        batches.groupBy("user_id", "item")
        .agg(latest.alias("_latest"), F.sum("n_rows").alias("n_rows"))
        .select(
            "user_id",
            "item",
            F.col("_latest.r").alias("rating"),
            F.col("_latest.t").alias(time_col),
            F.col("n_rows").cast("long").alias("n_rows"),
        )
    )


class CurrentRatingsStore:
    """The stored current-ratings table."""

    PART = "current"

    def __init__(self, path: str, time_col: str = "rated_at", most_changes: int = 30):
        self.store = VersionedStore(path)
        self.time_col = time_col
        self.most_changes = most_changes

    def read(self, spark: SparkSession) -> DataFrame | None:
        stored = self.store.read(spark, self.PART)
        return None if stored is None else fold_current(stored, self.time_col)

    def merge(self, spark: SparkSession, ratings: DataFrame) -> int:
        """Fold a batch of valid rating rows into the table; returns the new version."""
        version = self.store.commit(spark, add={self.PART: latest_ratings(ratings, self.time_col)})
        if len(self.store.folders(spark, self.PART)) > self.most_changes:
            version = self.store.commit(spark, replace={self.PART: self.read(spark)})
        return version
