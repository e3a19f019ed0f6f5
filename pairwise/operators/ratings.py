"""Operators on a ratings table ``(user_id, item, rating)``.

Any table can feed the similarity jobs once :func:`as_ratings` has renamed,
projected and cast its columns. Rows without a user, an item or a finite
rating are dropped before anything is counted; zero is a real rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_rating(rating: Column) -> Column:
    """True for a non-null, finite rating (NaN and infinities are not)."""
    return rating.isNotNull() & ~F.isnan(rating) & (F.abs(rating) < F.lit(float("inf")))


def as_ratings(
    df: DataFrame,
    user: str = "user_id",
    item: str = "item",
    rating: str = "rating",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project any table to ``(user_id, item, rating, *keep)``, valid rows only.

    The user keeps its type (text or integer), the item becomes text and the
    rating a double. Repeated rows are kept; they count as separate ratings.
    """
    r = F.col(rating).try_cast("double")
    out = df.select(
        F.col(user).alias("user_id"),
        F.col(item).cast("string").alias("item"),
        r.alias("rating"),
        *keep,
    )
    return out.where(
        F.col("user_id").isNotNull() & F.col("item").isNotNull() & valid_rating(F.col("rating"))
    )


def rater_counts(ratings: DataFrame) -> DataFrame:
    """``(item, num_raters)``: the number of rating rows per item.

    Repeated rows and re-ratings each count; this is not a distinct-user
    count. Counted with a partial (map-side) aggregate, so a popular item
    costs one row per task before the shuffle.
    """
    return ratings.groupBy("item").agg(F.count(F.lit(1)).alias("num_raters"))


def with_rater_counts(ratings: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Attach each item's ``num_raters`` to every one of its ratings.

    The counts side has one row per item. Spark's adaptive execution turns
    the join into a broadcast when the counts turn out small at run time and
    splits the partition of a very popular item otherwise.
    """
    counts = rater_counts(ratings) if counts is None else counts
    return ratings.join(counts, "item", "inner")


def support_band(
    counted: DataFrame, min_raters: int | None = None, max_raters: int | None = None
) -> DataFrame:
    """Keep rows whose item has ``min_raters <= num_raters <= max_raters``.

    ``None`` disables a bound.
    """
    cond = F.lit(True)
    if min_raters is not None:
        cond = cond & (F.col("num_raters") >= F.lit(min_raters))
    if max_raters is not None:
        cond = cond & (F.col("num_raters") <= F.lit(max_raters))
    return counted.where(cond)


def spelling_key(title: Column) -> Column:
    """What all spellings of a title share: lower case, no white space at the ends.

    Letters are mapped by Unicode's default rules. The JVM's own lower-casing
    follows the machine's locale (in Turkish, "I" becomes a dotless i), so the
    two letters that it treats differently are replaced beforehand.
    """
    plain = F.replace(F.replace(title, F.lit("I"), F.lit("i")), F.lit("\u0130"), F.lit("i\u0307"))
    return F.lower(F.btrim(plain, F.lit(" \t\r\n")))


def title_variants(ratings: DataFrame) -> DataFrame:
    """``(item, title, ratings, title_ratings)``: every spelling and the title it stands for.

    Spellings that agree in :func:`spelling_key` are one title, named after the
    spelling with the most rating rows (ties: the smallest in binary order).
    """
    spellings = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("ratings")).withColumn(
        "_key", spelling_key(F.col("item"))
    )
    most_used = F.min(F.struct((-F.col("ratings")).alias("n"), "item"))
    titles = spellings.groupBy("_key").agg(
        most_used["item"].alias("title"), F.sum("ratings").alias("title_ratings")
    )
    return spellings.join(titles, "_key").select("item", "title", "ratings", "title_ratings")


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item, rating)`` triples; other columns go.

    A user's two different scores for one item both stay.
    """
    return ratings.select("user_id", "item", "rating").distinct()


def latest_ratings(ratings: DataFrame, time_col: str = "rated_at") -> DataFrame:
    """The current rating of each (user, item) after re-ratings and repeats.

    The rating of the row with the latest time wins; among rows tied on the
    time, the larger rating. Also returns that time and the number of rows
    that were folded into it. One aggregate with map-side partial results,
    so a user or item with many rows is not gathered into one task.
    """
    latest = F.max(F.struct(F.col(time_col).alias("t"), F.col("rating").alias("r")))
    return (
        ratings.groupBy("user_id", "item")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            "user_id",
            "item",
            F.col("_latest.r").alias("rating"),
            F.col("_latest.t").alias(time_col),
            "n_rows",
        )
    )
