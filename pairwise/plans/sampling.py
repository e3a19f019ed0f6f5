"""Approximate cosine similarities of all movie pairs by sampling co-ratings.

The expensive part of the similarity job is shuffling one row per
co-rating to its pair. Following the DIMSUM idea (Zadeh and Goel, 2012),
the co-ratings of a pair of popular items are sampled with probability
``min(1, oversampling / sqrt(num_raters * num_raters2))`` right after the
self-join, in the same task, and kept ones are weighted by ``1 / p``. Pairs
of rarely rated items keep every co-rating, so their estimates are exact;
popular pairs, whose estimates rest on many co-ratings, shuffle a bounded
number of rows. Sampling is a hash of (user, item, item2), so a rerun or a
recomputed task keeps exactly the same co-ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.operators.pairs import banded_totals, self_pairs
from pairwise.plans.movies import load_movie_ratings

OVERSAMPLING = 40.0
_HASH_BUCKETS = 1 << 30


def sampled_cosine(ratings: DataFrame, oversampling: float = OVERSAMPLING) -> DataFrame:
    """``(item, item2, cosine_estimate, sampled_co_ratings, size_estimate)``."""
    totals = banded_totals(ratings.select("user_id", "item", "rating"))
    payload = {"n": "n2", "s": "s2", "ss": "ss2", "num_raters": "num_raters2"}
    rows = self_pairs(totals.select("user_id", "item", "n", "s", "ss", "num_raters"), payload, keep_user=True)
    p = F.least(
        F.lit(1.0),
        F.lit(oversampling) / F.sqrt(F.col("num_raters").cast("double") * F.col("num_raters2")),
    )
    u = F.pmod(F.xxhash64("user_id", "item", "item2"), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))
    kept = rows.withColumn("p", p).where(u < F.col("p")).withColumn("w", 1.0 / F.col("p"))
    n, n2, w = F.col("n"), F.col("n2"), F.col("w")
    sums = kept.groupBy("item", "item2").agg(
        F.sum(w * F.col("s") * F.col("s2")).alias("dot"),
        F.sum(w * F.col("ss") * n2).alias("xx"),
        F.sum(w * F.col("ss2") * n).alias("yy"),
        F.count(F.lit(1)).alias("sampled_co_ratings"),
        F.sum(w * n * n2).alias("size_estimate"),
    )
    return sums.select(
        "item",
        "item2",
        F.try_divide(F.col("dot"), F.sqrt("xx") * F.sqrt("yy")).alias("cosine_estimate"),
        "sampled_co_ratings",
        "size_estimate",
    )


def sampled_movie_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled cosine estimates for all movie pairs sharing a rater."""
    return sampled_cosine(load_movie_ratings(spark, tables_dir))
