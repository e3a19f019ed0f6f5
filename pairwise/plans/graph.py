"""Graph jobs over movie similarities: clusters and similarity distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.operators.graph import connected_components, shortest_distances
from pairwise.operators.ratings import rater_counts
from pairwise.operators.similarity import item_similarities
from pairwise.plans.movies import load_movie_ratings

# Regularized correlation at or above which two movies are linked.
COMPONENT_EDGE_MIN = 0.2


def movie_similarity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of movies linked by chains of strong similarity (2 / 1000 / 3)."""
    sims = item_similarities(load_movie_ratings(spark, tables_dir), 2, 1000, 3)
    edges = sims.where(F.col("regularized_correlation") >= F.lit(COMPONENT_EDGE_MIN)).select(
        "item", "item2"
    )
    return connected_components(edges)


def similarity_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-plus distances from the most rated movie, weight 1 - cosine (2 / no cap / 2)."""
    ratings = load_movie_ratings(spark, tables_dir)
    sims = item_similarities(ratings, 2, None, 2)
    edges = sims.where(F.col("cosine_similarity").isNotNull()).select(
        "item", "item2", F.greatest(F.lit(0.0), 1.0 - F.col("cosine_similarity")).alias("weight")
    )
    source = (
        rater_counts(ratings)
        .orderBy(F.col("num_raters").desc(), F.col("item").asc())
        .limit(1)
        .select("item")
    )
    return shortest_distances(edges, source)
