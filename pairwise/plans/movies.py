"""Jobs over the ``movie_ratings`` table (user_id, movie, rating, rated_at).

Every function here takes ``(spark, tables_dir)``, reads the table from that
folder and returns a lazy DataFrame. Rows with a null user, movie or rating,
or a NaN or infinite rating, are dropped before anything is counted;
repeated rows and re-ratings count. Movie titles are compared as binary
strings, so case and trailing spaces make different movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairwise.functions.measures import pearson_correlation, rank_key
from pairwise.functions.time import utc_instant, utc_quarter
from pairwise.operators import pairs as P
from pairwise.operators.current import CurrentRatingsStore
from pairwise.operators.ranking import (
    item_neighbors,
    neighbors_of,
    recommendation_reasons,
    top_pairs,
    user_recommendations,
)
from pairwise.operators.ratings import (
    as_ratings,
    latest_ratings,
    rater_counts,
    support_band,
    title_variants,
    valid_rating,
    with_rater_counts,
)
from pairwise.operators.similarity import (
    item_pair_statistics,
    item_similarities,
    score_pairs,
    target_pair_statistics,
)
from pairwise.sources.published import publish_similarities
from pairwise.sources.tables import load_table
from pairwise.sources.workspace import fresh_path, published_place, saved_table


def load_movie_ratings(
    spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid movie ratings as ``(user_id, item, rating, *keep)``."""
    return as_ratings(load_table(spark, tables_dir, "movie_ratings"), "user_id", "movie", "rating", keep)


# ---------------------------------------------------------------- inputs


def clean_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating rows in the canonical schema, with their rating time."""
    return load_movie_ratings(spark, tables_dir, keep=("rated_at",))


def rejected_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: the rating rows dropped as invalid, with all their columns."""
    raw = load_table(spark, tables_dir, "movie_ratings")
    usable = (
        F.col("user_id").isNotNull() & F.col("movie").isNotNull() & valid_rating(F.col("rating"))
    )
    return raw.where(~usable)


def movie_rater_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per movie: the support the thresholds act on."""
    return rater_counts(load_movie_ratings(spark, tables_dir))


def movie_ratings_with_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating with its movie's rater count."""
    counted = with_rater_counts(load_movie_ratings(spark, tables_dir))
    return counted.select("user_id", "item", "rating", "num_raters")


def movie_support_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings of movies rated 2 to 1000 times, with the rater count."""
    counted = with_rater_counts(load_movie_ratings(spark, tables_dir))
    return support_band(counted, 2, 1000).select("user_id", "item", "rating", "num_raters")


# ---------------------------------------------------------------- pairs


def movie_co_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every co-rating (x, y) of two movies by one user, with both rater counts."""
    counted = with_rater_counts(load_movie_ratings(spark, tables_dir))
    return P.co_ratings(counted)


def movie_pair_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie pair: co-rating count, dot product, sums, squared norms, rater counts."""
    return item_pair_statistics(load_movie_ratings(spark, tables_dir)).select(*P.PAIR_STAT_COLUMNS)


def movie_pair_overlap_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie pair statistics of pairs with at least three co-ratings."""
    stats = item_pair_statistics(load_movie_ratings(spark, tables_dir), min_intersection=3)
    return stats.select(*P.PAIR_STAT_COLUMNS)


def _all_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_pairs(item_pair_statistics(load_movie_ratings(spark, tables_dir)))


def pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation over co-ratings for every pair sharing a rater."""
    return _all_pair_scores(spark, tables_dir).select("item", "item2", "correlation")


def pair_regularized_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation shrunk toward 0 by a prior count of 10, every pair sharing a rater."""
    return _all_pair_scores(spark, tables_dir).select("item", "item2", "regularized_correlation")


def pair_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity over co-ratings for every pair sharing a rater."""
    return _all_pair_scores(spark, tables_dir).select("item", "item2", "cosine_similarity")


def pair_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard similarity from rater counts for every pair sharing a rater."""
    return _all_pair_scores(spark, tables_dir).select("item", "item2", "jaccard_similarity")


# ---------------------------------------------------------------- scores


def movie_item_similarities(
    spark: SparkSession,
    tables_dir: str,
    min_raters: int | None = 3,
    max_raters: int | None = 10000,
    min_intersection: int | None = 50,
    plain_text_items: bool = False,
) -> DataFrame:
    """The generic similarity job on movie ratings (defaults 3 / 10000 / 50)."""
    ratings = load_movie_ratings(spark, tables_dir)
    return item_similarities(
        ratings, min_raters, max_raters, min_intersection, plain_text_items=plain_text_items
    )


def top_regularized_movie_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 movie pairs with the highest regularized correlation (2 / 1000 / 3)."""
    sims = movie_item_similarities(spark, tables_dir, 2, 1000, 3)
    return top_pairs(sims, "regularized_correlation", 100)


def _most_rated_movie(ratings: DataFrame) -> DataFrame:
    """One row, one column: the movie with the most valid rows (ties: smallest)."""
    return (
        rater_counts(ratings)
        .orderBy(F.col("num_raters").desc(), F.col("item").asc())
        .limit(1)
        .select("item")
    )


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most rated movie's ten best neighbours by cosine (2 / no cap / 2)."""
    ratings = load_movie_ratings(spark, tables_dir)
    target = _most_rated_movie(ratings)
    sims = score_pairs(target_pair_statistics(ratings, target, 2, None, 2))
    return neighbors_of(sims, target, "cosine_similarity", 10)


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every movie, its ten most similar movies by cosine (2 / 1000 / 2)."""
    sims = movie_item_similarities(spark, tables_dir, 2, 1000, 2)
    return item_neighbors(sims, "cosine_similarity", 10)


def item_similarities_job(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The generic job with its default thresholds, published as tab-separated text in ``place``."""
    sims = movie_item_similarities(spark, tables_dir, plain_text_items=True)
    return publish_similarities(spark, place or published_place(spark), "item", sims)


def movie_similarities(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Every movie pair sharing a rater, scored four ways, no thresholds; published as text in ``place``."""
    sims = movie_item_similarities(spark, tables_dir, None, None, None, plain_text_items=True)
    written = publish_similarities(spark, place or published_place(spark), "movie", sims)
    return written.withColumnsRenamed({"item": "movie", "item2": "movie2"})


def user_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four scores between users: users who rated the same movies alike (2 / 1000 / 5)."""
    ratings = load_movie_ratings(spark, tables_dir)
    swapped = ratings.select(
        F.col("item").alias("user_id"), F.col("user_id").alias("item"), "rating"
    )
    return item_similarities(swapped, 2, 1000, 5)


def latest_movie_ratings_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each movie, computed directly."""
    return latest_ratings(load_movie_ratings(spark, tables_dir, keep=("rated_at",)))


def latest_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings, merged into a stored table keyed by user and movie.

    The history goes into a new store as one batch; later batches are merged
    the same way as they arrive.
    """
    store = CurrentRatingsStore(fresh_path(spark, "latest_movie_ratings"))
    store.merge(spark, load_movie_ratings(spark, tables_dir, keep=("rated_at",)))
    return store.read(spark)


def movie_similarities_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarities on each user's current rating only (2 / 1000 / 3)."""
    current = latest_movie_ratings_view(spark, tables_dir)
    return item_similarities(current.select("user_id", "item", "rating"), 2, 1000, 3)


def quarterly_movie_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarities within each calendar quarter of rating time (2 / 1000 / 3)."""
    ratings = load_movie_ratings(spark, tables_dir, keep=("rated_at",)).select(
        utc_quarter("rated_at").alias("quarter"), "user_id", "item", "rating"
    )
    return item_similarities(ratings, 2, 1000, 3, by=("quarter",))


# Ratings before this UTC day form the "before" side of the drift report.
DRIFT_CUTOFF = (2025, 7, 1)


def similarity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 pairs whose correlation changed most between ratings before the
    cutoff and all ratings (2 / 1000 / 3 on both sides)."""
    ratings = load_movie_ratings(spark, tables_dir, keep=("rated_at",))
    before = ratings.where(F.col("rated_at") < utc_instant(*DRIFT_CUTOFF))
    a = item_similarities(before.drop("rated_at"), 2, 1000, 3).select(
        "item", "item2", F.col("correlation").alias("correlation_before")
    )
    b = item_similarities(ratings.drop("rated_at"), 2, 1000, 3).select(
        "item", "item2", F.col("correlation").alias("correlation_after")
    )
    both = (
        a.join(b, ["item", "item2"])
        .where(F.col("correlation_before").isNotNull() & F.col("correlation_after").isNotNull())
        .withColumn("change", F.col("correlation_after") - F.col("correlation_before"))
    )
    order = [rank_key(F.abs(F.col("change"))).desc(), F.col("item").asc(), F.col("item2").asc()]
    best = both.orderBy(*order).limit(100)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "item", "item2", "correlation_before", "correlation_after", "change",
    )


SWEEP_THRESHOLDS = (1, 2, 3, 5, 10, 20, 50)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs surviving each overlap threshold under the 2 / 1000 band, in one pass."""
    stats = item_pair_statistics(load_movie_ratings(spark, tables_dir), 2, 1000)
    scored = stats.select("size", pearson_correlation().isNotNull().alias("scored"))
    aggs = []
    for m in SWEEP_THRESHOLDS:
        keep = F.col("size") >= F.lit(m)
        aggs.append(F.count(F.when(keep, 1)).alias(f"p{m}"))
        aggs.append(F.count(F.when(keep & F.col("scored"), 1)).alias(f"s{m}"))
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).cast("long").alias("min_intersection"),
                F.col(f"p{m}").alias("pairs"),
                F.col(f"s{m}").alias("scored"),
            )
            for m in SWEEP_THRESHOLDS
        ]
    )
    return wide.select(F.inline(rows))


def pair_overlap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movie pairs have each number of co-ratings."""
    stats = item_pair_statistics(load_movie_ratings(spark, tables_dir))
    return stats.groupBy("size").agg(F.count(F.lit(1)).alias("pairs"))


def rater_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movies have each rater count."""
    counts = rater_counts(load_movie_ratings(spark, tables_dir))
    return counts.groupBy("num_raters").agg(F.count(F.lit(1)).alias("items"))


def user_pair_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, distinct movies and co-ratings added to the self-join."""
    load = P.user_pair_load(load_movie_ratings(spark, tables_dir))
    return load.select("user_id", "ratings", F.col("items").alias("movies"), "co_ratings")


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: valid rows, distinct raters and mean rating."""
    return load_movie_ratings(spark, tables_dir).groupBy("item").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.avg("rating").alias("mean_rating"),
    )


# log2 of the HLL sketch's buckets: relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie from an HLL sketch per movie.

    Each task keeps one sketch per movie and the sketches merge after the
    shuffle, so the cost does not grow with the number of raters. The
    sketch starts as a small exact list and only grows to its full size for
    movies with many raters, so a long tail of rarely rated movies stays
    cheap; sketches can also be stored and merged with later ones.
    """
    return load_movie_ratings(spark, tables_dir).groupBy("item").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("long").alias("approx_users")
    )


def user_movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, ten unrated movies scored by summed positive similarity to
    the movies the user rated (2 / 1000 / 3, regularized correlation)."""
    ratings = load_movie_ratings(spark, tables_dir)
    sims = item_similarities(ratings, 2, 1000, 3)
    return user_recommendations(ratings, sims, "regularized_correlation", 10, "movie")


def user_recommendation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of a user's ten recommendations, the three rated movies that speak most for it."""
    ratings = load_movie_ratings(spark, tables_dir)
    # Read for the recommendations and again for their reasons.
    sims = saved_table(item_similarities(ratings, 2, 1000, 3), "similarities")
    recommended = user_recommendations(ratings, sims, "regularized_correlation", 10, "movie")
    return recommendation_reasons(recommended, ratings, sims, "regularized_correlation", 3, "movie")


def movie_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a movie title with the title it stands for, so that copies in
    lower case or with stray spaces stop splitting a movie's ratings."""
    return title_variants(load_movie_ratings(spark, tables_dir)).withColumnRenamed("item", "movie")
