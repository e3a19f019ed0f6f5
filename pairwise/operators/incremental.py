"""Pair statistics maintained by adding the changes of each batch of new ratings.

The store keeps three tables of changes:

* ``totals``  per (user, item) and day of rating: rows ``n``, ``s`` = sum, ``ss`` = sum of squares
* ``counts``  per item and day: ``num_raters`` (rating rows)
* ``pairs``   per (item, item2): size and the five sums, without rater counts

Pair sums are bilinear in the per-(user, item) totals, so a batch only needs
the co-ratings that involve at least one new row: the batch's own pairs plus
its pairs with the same users' stored rows. A merge writes these changes and
nothing else. What one day changed follows from the dated totals, so many days
can be merged by one job without a row per pair and day.

Pairs outnumber ratings by far, and a daily merge touches few of them. The first
merge and every compaction leave one row per pair, which is read where it lies;
only pairs that a later merge may have changed are moved and added up. After
``most_changes`` merges the changes are compacted. Rater counts are kept apart
and attached when the statistics are read, because every new rating of an item
changes the count of all of its pairs.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.operators.joins import broadcast_if_small
from pairwise.operators.pairs import (
    DEFAULT_BLOCK_ROWS,
    PAIR_STAT_COLUMNS,
    pair_statistics_from_totals,
    self_pairs,
    user_item_totals,
)
from pairwise.sources.store import VersionedStore
from pairwise.sources.workspace import saved_table

#: The tables of changes: their keys and the columns that add up.
PARTS = {
    "totals": (("user_id", "item"), ("n", "s", "ss")),
    "counts": (("item",), ("num_raters",)),
    "pairs": (
        ("item", "item2"),
        ("size", "dot_product", "rating_sum", "rating2_sum", "rating_norm_sq", "rating2_norm_sq"),
    ),
}
#: A table of rater counts is broadcast only up to this many rows.
COUNTS_BROADCAST_ROWS = 2_000_000
#: Bounds of the bits that mark changed pairs (128 MB at most), and bits per pair between them.
_LEAST_BITS, _MOST_BITS, _BITS_PER_PAIR = 1 << 20, 1 << 30, 16
#: Bits in one of Spark's bitmaps.
_BITMAP = 1 << 15


def delta_pair_sums(
    old_totals: DataFrame | None, new_totals: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Pair sums of the co-ratings with at least one row from ``new_totals``, one row per pair."""
    new = _added_up(new_totals, "totals")
    if old_totals is None:
        keys, sums = PARTS["pairs"]
        counted = new.withColumn("num_raters", F.lit(0).cast("long"))
        return pair_statistics_from_totals(counted, block_rows).select(*keys, *sums)
    active = old_totals.join(new_totals.select("user_id").distinct(), "user_id", "left_semi")
    old = _added_up(active, "totals").withColumn("is_new", F.lit(False))
    rows = new.withColumn("is_new", F.lit(True)).unionByName(old)
    payload = {"n": "n2", "s": "s2", "ss": "ss2", "is_new": "is_new2"}
    pairs = self_pairs(rows, payload, block_rows).where(F.col("is_new") | F.col("is_new2"))
    n, n2 = F.col("n"), F.col("n2")
    return pairs.groupBy("item", "item2").agg(
        F.sum(n * n2).alias("size"),
        F.sum(F.col("s") * F.col("s2")).alias("dot_product"),
        F.sum(F.col("s") * n2).alias("rating_sum"),
        F.sum(F.col("s2") * n).alias("rating2_sum"),
        F.sum(F.col("ss") * n2).alias("rating_norm_sq"),
        F.sum(F.col("ss2") * n).alias("rating2_norm_sq"),
    )


def may_be_among(pairs: DataFrame) -> Column:
    """False for pairs that are certainly not in ``pairs``: a condition for any table of pairs.

    Every pair marks one bit, by its hash, of a table of bits that all tasks get.
    """
    wanted = min(max(_BITS_PER_PAIR * pairs.count(), _LEAST_BITS), _MOST_BITS)
    n_bits = 1 << (wanted - 1).bit_length()
    place = F.pmod(F.xxhash64("item", "item2"), F.lit(n_bits)) + 1
    marks = pairs.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bitmaps = marks.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((n_bits // _BITMAP, _BITMAP // 8), np.uint8)
    for row in bitmaps.toLocalIterator():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = pairs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.pandas_udf("boolean")
    def marked(place: pd.Series) -> pd.Series:
        bit = place.to_numpy() - 1
        return pd.Series((shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1)

    return marked(place)


def _added_up(changes: DataFrame, part: str, *more: str) -> DataFrame:
    keys, sums = PARTS[part]
    return changes.groupBy(*keys, *more).agg(*[F.sum(c).alias(c) for c in sums])


class PairStatsStore:
    """Stored pair statistics that grow by merges."""

    def __init__(self, path: str, block_rows: int = DEFAULT_BLOCK_ROWS, most_changes: int = 30):
        self.store = VersionedStore(path)
        self.block_rows = block_rows
        self.most_changes = most_changes

    def meta(self, spark: SparkSession) -> dict:
        return self.store.meta(spark)

    def merge(self, spark: SparkSession, ratings: DataFrame, meta: dict) -> int:
        """Add the changes that valid ``(user_id, item, rating)`` rows make.

        A ``day`` column, if there is one, tells to which day each change
        belongs. ``meta`` is recorded with the new version.
        """
        if "day" not in ratings.columns:
            ratings = ratings.withColumn("day", F.lit(None).cast("date"))
        # Read for all three tables, and by several steps of the pairing.
        new_totals = saved_table(user_item_totals(ratings, payload=(), by=("day",)), "new_totals")
        changes = {
            "totals": new_totals,
            "counts": new_totals.groupBy("item", "day").agg(F.sum("n").alias("num_raters")),
            "pairs": delta_pair_sums(self.store.read(spark, "totals"), new_totals, self.block_rows),
        }
        version = self.store.commit(spark, add=changes, meta=meta)
        if len(self.store.folders(spark, "pairs")) > self.most_changes:
            version = self.compact(spark)
        return version

    def compact(self, spark: SparkSession) -> int:
        """Replace all changes by one row per key; totals and counts keep the day of their last change."""
        compacted = {"pairs": self._pair_sums(spark)}
        for part in ("totals", "counts"):
            keys, sums = PARTS[part]
            changes = self.store.read(spark, part)
            compacted[part] = changes.groupBy(*keys).agg(F.max("day").alias("day"), *[F.sum(c).alias(c) for c in sums])
        return self.store.commit(spark, replace=compacted)

    def changes(self, spark: SparkSession, day: dt.date) -> DataFrame | None:
        """What the ratings of one day added to the pair sums, until they are compacted.

        A co-rating belongs to the later of its two days.
        """
        totals = self.store.read(spark, "totals")
        if totals is None:
            return None
        earlier = totals.where(F.col("day").isNull() | (F.col("day") < F.lit(day)))
        return delta_pair_sums(earlier, totals.where(F.col("day") == F.lit(day)), self.block_rows)

    def _pair_sums(self, spark: SparkSession) -> DataFrame | None:
        """One row of sums per pair, after all merges."""
        folders = self.store.folders(spark, "pairs")
        if not folders:
            return None
        keys, sums = PARTS["pairs"]
        first = spark.read.parquet(folders[0])
        if "day" in first.columns:  # an older store, with a row per pair and day
            return _added_up(self.store.read(spark, "pairs"), "pairs")
        first = first.select(*keys, *sums)
        if len(folders) == 1:
            return first
        later = spark.read.parquet(*folders[1:]).select(*keys, *sums)
        changed = may_be_among(later)
        return first.where(~changed).unionByName(_added_up(first.where(changed).unionByName(later), "pairs"))

    def statistics(self, spark: SparkSession) -> DataFrame | None:
        """The pair statistics after all merges, with both rater counts."""
        pairs = self._pair_sums(spark)
        if pairs is None:
            return None
        counts = _added_up(self.store.read(spark, "counts"), "counts")
        counts2 = counts.select(F.col("item").alias("item2"), F.col("num_raters").alias("num_raters2"))
        counts, counts2 = (broadcast_if_small(c, COUNTS_BROADCAST_ROWS) for c in (counts, counts2))
        return pairs.join(counts, "item").join(counts2, "item2").select(*PAIR_STAT_COLUMNS)
