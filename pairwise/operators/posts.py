"""Ratings extracted from short posts, and post-feed hygiene.

Each extraction keeps a post when the leftmost match of its pattern exists
anywhere in the text (a post yields zero ratings or one). A substring that
every match must contain is tested first, so the regular expression only
runs on candidate posts. Everything is a Spark column expression; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwise.functions.text import (
    DEFAULT_CITY,
    RATING_LIKE_SUBSTRINGS,
    REVIEW_PATTERN,
    SONG_PATTERN,
    SONG_TAG,
    checkin_pattern,
    utf16_length,
)

_REVIEW_PREFIX = "My review for '"
_CHECKIN_PREFIX = "I'm at "


def post_texts(posts: DataFrame, user: str = "user_id", text: str = "text") -> DataFrame:
    """``(user_id, text)`` of every post with a text, repeats included."""
    return posts.where(F.col(text).isNotNull()).select(
        F.col(user).cast("long").alias("user_id"), F.col(text).alias("text")
    )


def filter_posts(posts: DataFrame, needle: str, text: str = "text") -> DataFrame:
    """Posts whose text contains ``needle`` (case-sensitive)."""
    return posts.where(F.col(text).contains(needle))


def is_song_rating(text: Column) -> Column:
    return text.contains(SONG_TAG) & text.rlike(SONG_PATTERN)


def is_review_rating(text: Column) -> Column:
    return text.contains(_REVIEW_PREFIX) & text.rlike(REVIEW_PATTERN)


def is_checkin(text: Column, city: str = DEFAULT_CITY) -> Column:
    return text.contains(_CHECKIN_PREFIX) & text.contains(city) & text.rlike(checkin_pattern(city))


def song_item(text: Column) -> Column:
    """``song by artist`` of a song rating. A title that itself contains " by "
    splits early but rejoins to the same text."""
    return F.concat(F.regexp_extract(text, SONG_PATTERN, 1), F.lit(" by "), F.regexp_extract(text, SONG_PATTERN, 2))


def song_artist(item: Column) -> Column:
    """The artist in a :func:`song_item`: what follows the first " by " with a title before it."""
    return F.substr(item, F.locate(" by ", item, 2) + F.lit(4))


def review_film(text: Column) -> Column:
    return F.regexp_extract(text, REVIEW_PATTERN, 1)


def checkin_venue(text: Column, city: str = DEFAULT_CITY) -> Column:
    return F.regexp_extract(text, checkin_pattern(city), 1)


def looks_like_rating(text: Column) -> Column:
    cond = F.lit(False)
    for s in RATING_LIKE_SUBSTRINGS:
        cond = cond | text.contains(s)
    return cond


def extract_song_ratings(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, user_id, item, rating)`` from player posts; every match is kept."""
    t = F.col("text")
    return filter_posts(posts, SONG_TAG).where(t.rlike(SONG_PATTERN)).select(
        *keep,
        F.col("user_id").cast("long").alias("user_id"),
        song_item(t).alias("item"),
        F.regexp_extract(t, SONG_PATTERN, 3).cast("double").alias("rating"),
    )


def extract_review_ratings(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, user_id, item, rating)`` from review posts, before deduplication."""
    t = F.col("text")
    return posts.where(is_review_rating(t)).select(
        *keep,
        F.col("user_id").cast("long").alias("user_id"),
        review_film(t).alias("item"),
        F.regexp_extract(t, REVIEW_PATTERN, 2).cast("double").alias("rating"),
    )


def extract_checkins(
    posts: DataFrame, city: str = DEFAULT_CITY, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(*keep, user_id, item, rating=1)`` visits in ``city``, before deduplication.

    The city is matched literally anywhere after the opening parenthesis.
    """
    t = F.col("text")
    return posts.where(is_checkin(t, city)).select(
        *keep,
        F.col("user_id").cast("long").alias("user_id"),
        checkin_venue(t, city).alias("item"),
        F.lit(1.0).alias("rating"),
    )


KINDS = ("checkin", "review", "song")


def rated_items(posts: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Distinct ``(kind, item, user_id)`` of all three post formats, from one pass over the posts."""
    t = F.col("text")

    def found(kind: str, is_one: Column, item: Column) -> Column:
        return F.when(is_one, F.struct(F.lit(kind).alias("kind"), item.alias("item")))

    items = F.array_compact(
        F.array(
            found("checkin", is_checkin(t, city), checkin_venue(t, city)),
            found("review", is_review_rating(t), review_film(t)),
            found("song", is_song_rating(t), song_item(t)),
        )
    )
    return posts.select(F.inline(items), F.col("user_id").cast("long").alias("user_id")).distinct()


def length_histogram(df: DataFrame, text: str = "text") -> DataFrame:
    """``(length, size)``: how many non-null texts have each length in UTF-16 units."""
    return (
        df.where(F.col(text).isNotNull())
        .groupBy(utf16_length(text).alias("length"))
        .agg(F.count(F.lit(1)).alias("size"))
    )


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``; repeated deliveries of a post are identical.

    Whole rows are compared, which Spark plans as a hash aggregate with
    map-side partial results: a post delivered many times costs one row per
    task before the shuffle, and nothing is sorted.
    """
    return posts.distinct()
