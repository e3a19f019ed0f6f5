"""All similarity jobs, published in one lasting place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.plans.books import book_similarity_scores
from pairwise.plans.movies import movie_item_similarities
from pairwise.plans.posts import checkin_similarity_scores, review_similarity_scores, song_similarity_scores
from pairwise.sources.published import publish_similarities
from pairwise.sources.workspace import published_place

SOURCES = {
    "movie": lambda spark, tables_dir: movie_item_similarities(spark, tables_dir, None, None, None, True),
    "book": lambda spark, tables_dir: book_similarity_scores(spark, tables_dir, True),
    "song": lambda spark, tables_dir: song_similarity_scores(spark, tables_dir, True),
    "review": lambda spark, tables_dir: review_similarity_scores(spark, tables_dir, True),
    "checkin": lambda spark, tables_dir: checkin_similarity_scores(spark, tables_dir, True),
}


def publish_all_similarities(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Run the movie, book, song, review and check-in jobs and publish their results in ``place``.

    The items of all jobs are checked before the first of them pairs anything:
    one that tab-separated text cannot hold stops the run with an error that
    names it, and all earlier results stay current. Returns what a reader finds
    in ``place`` afterwards, with the ``source`` of every pair.
    """
    place = place or published_place(spark)
    scores = {source: job(spark, tables_dir) for source, job in SOURCES.items()}
    found = [
        publish_similarities(spark, place, source, sims).select(F.lit(source).alias("source"), "*")
        for source, sims in scores.items()
    ]
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out
