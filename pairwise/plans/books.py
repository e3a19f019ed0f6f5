"""Jobs over ``book_rating_lines`` (line_id, line): a raw tab-separated export.

Lines are read by position (user, ISBN, rating; no header, no quoting);
unusable lines go to a quarantine table rather than being lost silently.
The book job scores book pairs with support 2 to 1000 raters and overlap
at least 2, and writes the result as tab-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.operators.ranking import item_neighbors
from pairwise.operators.similarity import item_similarities
from pairwise.sources.published import publish_similarities
from pairwise.sources.tables import load_table
from pairwise.sources.tsv import parse_rating_lines, rejected_rating_lines
from pairwise.sources.workspace import published_place, saved_table

BOOK_THRESHOLDS = (2, 1000, 2)


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "book_rating_lines")


def parse_book_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from the usable lines, keyed by line id."""
    return parse_rating_lines(load_lines(spark, tables_dir), "line", keep=("line_id",))


def rejected_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: the lines the book job cannot use, verbatim, saved as a table."""
    rejected = rejected_rating_lines(load_lines(spark, tables_dir), "line", keep=("line_id",))
    return saved_table(rejected, "rejected_book_lines")


def book_similarity_scores(spark: SparkSession, tables_dir: str, plain_text_items: bool = False) -> DataFrame:
    ratings = parse_book_rating_lines(spark, tables_dir).select("user_id", "item", "rating")
    return item_similarities(ratings, *BOOK_THRESHOLDS, plain_text_items=plain_text_items)


def book_similarities(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Book job: parse the lines, score book pairs and publish them as tab-separated text.

    A rerun replaces the whole earlier result in ``place``.
    """
    sims = book_similarity_scores(spark, tables_dir, plain_text_items=True)
    return publish_similarities(spark, place or published_place(spark), "book", sims)


def export_similarities_tsv(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The book job's result as an export of its own, read back by position."""
    sims = book_similarity_scores(spark, tables_dir, plain_text_items=True)
    return publish_similarities(spark, place or published_place(spark), "book-export", sims)


def book_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every book, the ten books with the highest cosine similarity."""
    return item_neighbors(book_similarity_scores(spark, tables_dir), "cosine_similarity", 10)


def book_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: usable lines, distinct raters, explicit (non-zero) ratings and their mean.

    A rating of 0 records an implicit interaction, so the mean covers only
    explicit ratings; it is NULL for a book with none.
    """
    ratings = parse_book_rating_lines(spark, tables_dir)
    explicit = F.col("rating") != 0
    return ratings.groupBy("item").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("raters"),
        F.count(F.when(explicit, 1)).alias("explicit_ratings"),
        F.avg(F.when(explicit, F.col("rating"))).alias("mean_explicit_rating"),
    )
