"""Jobs over the ``posts`` feed (post_id, user_id, text, lang, posted_at, received_at).

Three kinds of posts carry ratings: songs rated in a music player, film
reviews and venue check-ins. The extraction jobs turn them into ratings
and feed the generic similarity job; the report jobs watch the feed's
quality (repeated deliveries, late rows, promotion accounts). Every
function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairwise.functions.measures import rank_key
from pairwise.functions.text import utf16_length
from pairwise.functions.time import utc_day
from pairwise.operators import posts as X
from pairwise.operators.approx import heavy_hitters, similar_sets
from pairwise.operators.pairs import pairs_between_kinds, user_pair_load
from pairwise.operators.ranking import group_neighbors, item_neighbors, top_k_per_group, user_recommendations
from pairwise.operators.ratings import distinct_ratings, rater_counts, support_band, with_rater_counts
from pairwise.operators.sequences import moves
from pairwise.operators.similarity import item_similarities
from pairwise.sources.published import publish_similarities
from pairwise.sources.tables import load_table
from pairwise.sources.tsv import read_ratings_back, write_ratings_tsv
from pairwise.sources.workspace import fresh_path, published_place, saved_table

# Thresholds (min_raters, max_raters, min_intersection) of the post jobs.
SONG_THRESHOLDS = (2, 1000, 5)
REVIEW_THRESHOLDS = (2, 1000, 2)
CHECKIN_THRESHOLDS = (2, 1000, 2)


def load_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "posts")


def song_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song rating in the feed, repeated deliveries included."""
    return X.extract_song_ratings(load_posts(spark, tables_dir))


def review_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, film, stars) triples from review posts."""
    return distinct_ratings(X.extract_review_ratings(load_posts(spark, tables_dir)))


def checkin_visits(spark: SparkSession, tables_dir: str, city: str = "New York") -> DataFrame:
    """Distinct (user, venue, 1) visits in ``city``."""
    return distinct_ratings(X.extract_checkins(load_posts(spark, tables_dir), city))


# ---------------------------------------------------------------- inputs


def post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author and text of every post with a text: the extraction jobs' input."""
    return X.post_texts(load_posts(spark, tables_dir))


def itunes_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning the player tag, all columns, before pattern matching."""
    return X.filter_posts(load_posts(spark, tables_dir), "#iTunes")


def song_ratings_from_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, song by artist, stars) from player posts, every match kept."""
    return song_ratings(spark, tables_dir)


def distinct_song_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song ratings collapsed to distinct (user, song, stars) triples."""
    return distinct_ratings(song_ratings(spark, tables_dir))


def review_ratings_from_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, film, stars) from review posts, distinct triples."""
    return review_ratings(spark, tables_dir)


def checkins_from_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New York venue visits as implicit ratings of 1, distinct."""
    return checkin_visits(spark, tables_dir)


def checkins_for_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check-in extraction for Boston, matched literally."""
    return checkin_visits(spark, tables_dir, "Boston")


def all_post_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings from all three post formats in one table, tagged by source."""
    parts = [
        ("song", song_ratings(spark, tables_dir)),
        ("review", review_ratings(spark, tables_dir)),
        ("checkin", checkin_visits(spark, tables_dir)),
    ]
    out = None
    for source, df in parts:
        tagged = df.select(F.lit(source).alias("source"), "user_id", "item", "rating")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def unparsed_rating_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: distinct posts that look like ratings but match no pattern, saved as a table."""
    t = F.col("text")
    unparsed = load_posts(spark, tables_dir).select("post_id", "user_id", "text").where(
        t.isNotNull()
        & X.looks_like_rating(t)
        & ~X.is_song_rating(t)
        & ~X.is_review_rating(t)
        & ~X.is_checkin(t)
    )
    return saved_table(X.distinct_posts(unparsed), "unparsed_rating_posts")


# ---------------------------------------------------------------- feed reports


def deduplicated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: the feed without its repeated deliveries."""
    return X.distinct_posts(load_posts(spark, tables_dir))


def top_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 authors with the most distinct posts and their share of all posts."""
    posts = X.distinct_posts(load_posts(spark, tables_dir).select("post_id", "user_id"))
    total = posts.select(F.count(F.lit(1))).scalar()
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("user_id").asc()]
    best = per_user.orderBy(*order).limit(20)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "user_id",
        "posts",
        (F.col("posts") / total).alias("share"),
    )


def extraction_yield_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting day: posts received and ratings extracted per format."""
    t = F.col("text")

    def yields(cond):
        return F.count(F.when(t.isNotNull() & cond, 1))

    return (
        load_posts(spark, tables_dir)
        .groupBy(utc_day("posted_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            yields(X.is_song_rating(t)).alias("songs"),
            yields(X.is_review_rating(t)).alias("reviews"),
            yields(X.is_checkin(t)).alias("checkins"),
        )
    )


LATE_AFTER_SECONDS = 3600


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting day: distinct posts, those more than an hour late, worst delay."""
    posts = X.distinct_posts(load_posts(spark, tables_dir).select("post_id", "posted_at", "received_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("posted_at")
    return posts.groupBy(utc_day("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(delay_us > F.lit(LATE_AFTER_SECONDS * 1_000_000), 1)).alias("late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def post_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts have each text length (UTF-16 code units)."""
    return X.length_histogram(load_posts(spark, tables_dir))


QUANTILES = (0.5, 0.9, 0.99)


def approx_post_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length.

    One pass with mergeable per-task quantile summaries; the rank error is
    at most 1/10000 of the row count.
    """
    texts = load_posts(spark, tables_dir).where(F.col("text").isNotNull())
    q = F.percentile_approx(utf16_length("text"), list(QUANTILES), 10000)
    rows = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), q.alias("approx_length"))
    return texts.agg(rows.alias("r")).select(F.inline("r")).select(
        F.col("quantile").cast("double"), F.col("approx_length").cast("long")
    )


def approx_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs holding at least 1% of all song ratings, found in one bounded-memory pass."""
    return heavy_hitters(song_ratings(spark, tables_dir), "item", 0.01).select(
        "item", F.col("count").alias("approx_ratings")
    )


def film_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film from review posts: triples, distinct reviewers and mean score."""
    return review_ratings(spark, tables_dir).groupBy("item").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("user_id").alias("reviewers"),
        F.avg("rating").alias("mean_score"),
    )


def song_user_pair_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: song rows inside the support band, distinct songs and co-ratings."""
    lo, hi, _ = SONG_THRESHOLDS
    banded = support_band(with_rater_counts(song_ratings(spark, tables_dir)), lo, hi)
    return user_pair_load(banded).select(
        "user_id", "ratings", F.col("items").alias("songs"), "co_ratings"
    )


# ---------------------------------------------------------------- similarity jobs


def song_similarity_scores(spark: SparkSession, tables_dir: str, plain_text_items: bool = False) -> DataFrame:
    return item_similarities(
        song_ratings(spark, tables_dir), *SONG_THRESHOLDS, plain_text_items=plain_text_items
    )


def review_similarity_scores(spark: SparkSession, tables_dir: str, plain_text_items: bool = False) -> DataFrame:
    return item_similarities(
        review_ratings(spark, tables_dir), *REVIEW_THRESHOLDS, plain_text_items=plain_text_items
    )


def checkin_similarity_scores(spark: SparkSession, tables_dir: str, plain_text_items: bool = False) -> DataFrame:
    return item_similarities(
        checkin_visits(spark, tables_dir), *CHECKIN_THRESHOLDS, plain_text_items=plain_text_items
    )


def song_similarities(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Song job: song pairs scored from player posts (2 / 1000 / 5), published as text in ``place``."""
    sims = song_similarity_scores(spark, tables_dir, plain_text_items=True)
    return publish_similarities(spark, place or published_place(spark), "song", sims)


def song_similarities_distinct_posts(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The song job on distinct (user, song, stars) triples, published as text in ``place``.

    Repeated deliveries, re-posts and an account that rates the same song over
    and over then add nothing to the co-ratings.
    """
    ratings = distinct_song_ratings(spark, tables_dir)
    sims = item_similarities(ratings, *SONG_THRESHOLDS, plain_text_items=True)
    return publish_similarities(spark, place or published_place(spark), "song-distinct", sims)


def review_similarities(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Review job: film pairs scored from distinct review triples (2 / 1000 / 2), published as text."""
    sims = review_similarity_scores(spark, tables_dir, plain_text_items=True)
    return publish_similarities(spark, place or published_place(spark), "review", sims)


def checkin_similarities(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Check-in job: saves the distinct visits as a side output, then scores
    venue pairs (2 / 1000 / 2) and publishes them as text."""
    visits_path = fresh_path(spark, "checkin_visits")
    write_ratings_tsv(checkin_visits(spark, tables_dir), visits_path)
    visits = read_ratings_back(spark, visits_path, "long")
    sims = item_similarities(visits, *CHECKIN_THRESHOLDS, plain_text_items=True)
    return publish_similarities(spark, place or published_place(spark), "checkin", sims)


def export_checkins_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct New York visits written as tab-separated text and read back."""
    path = fresh_path(spark, "export_checkins_tsv")
    write_ratings_tsv(checkin_visits(spark, tables_dir), path)
    return read_ratings_back(spark, path, "long")


def checkin_user_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users compared by the venues they visited (2 / 1000 / 2)."""
    visits = checkin_visits(spark, tables_dir).select(
        F.col("item").alias("user_id"), F.col("user_id").cast("string").alias("item"), "rating"
    )
    return item_similarities(visits, *CHECKIN_THRESHOLDS)


def song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every song, five songs by regularized correlation."""
    return item_neighbors(song_similarity_scores(spark, tables_dir), "regularized_correlation", 5)


def artist_song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every artist, the five songs by others most like any of the artist's own, by regularized correlation."""
    ranked = group_neighbors(song_similarity_scores(spark, tables_dir), X.song_artist, "regularized_correlation", 5)
    return ranked.select(F.col("group").alias("artist"), "rank", F.col("item").alias("song"), "score")


def user_song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, ten songs the user has not posted, scored by summed positive
    regularized correlation to the songs the user did post (2 / 1000 / 5)."""
    ratings = song_ratings(spark, tables_dir)
    sims = item_similarities(ratings, *SONG_THRESHOLDS)
    return user_recommendations(ratings, sims, "regularized_correlation", 10, "song")


def film_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reviewed film, five films by Pearson correlation."""
    return item_neighbors(review_similarity_scores(spark, tables_dir), "correlation", 5)


def venue_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every New York venue, five venues by Jaccard similarity of visitors."""
    return item_neighbors(checkin_similarity_scores(spark, tables_dir), "jaccard_similarity", 5)


def next_venue_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every New York venue, the five venues that most of its visitors check into next."""
    posts = load_posts(spark, tables_dir)
    visits = X.distinct_posts(X.extract_checkins(posts, keep=("post_id", "posted_at")).drop("rating"))
    # Read twice: within each day and between days.
    went = moves(saved_table(visits, "visits"), "posted_at", "post_id").distinct()
    users = went.groupBy("item", "next_item").agg(F.count(F.lit(1)).alias("users"))
    ranked = top_k_per_group(users, ["item"], [F.col("users").desc(), F.col("next_item").asc()], 5)
    return ranked.select("item", "rank", "next_item", "users")


def cross_media_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every song, film and New York venue, the five items of each other kind
    whose audience overlaps most with its own, by Jaccard similarity (2 / 1000 / 2)."""
    rated = saved_table(X.rated_items(load_posts(spark, tables_dir)), "rated_items")
    raters = rated.groupBy("kind", "item").agg(F.count(F.lit(1)).alias("raters"))
    audience = rated.join(raters.where(F.col("raters").between(2, 1000)), ["kind", "item"])
    pairs = (
        pairs_between_kinds(audience, X.KINDS, "raters")
        .groupBy("kind", "item", "raters", "kind2", "item2", "raters2")
        .agg(F.count(F.lit(1)).alias("size"))
        .where(F.col("size") >= 2)
    )
    score = F.col("size") / (F.col("raters") + F.col("raters2") - F.col("size"))

    def seen_from(kind: str, item: str, other_kind: str, other: str) -> Column:
        return F.struct(
            F.col(kind).alias("source"), F.col(item).alias("item"), F.col(other_kind).alias("neighbor_source"),
            F.col(other).alias("neighbor"), score.alias("score"), F.col("size").alias("size"),
        )

    both = pairs.select(
        F.inline(F.array(seen_from("kind", "item", "kind2", "item2"), seen_from("kind2", "item2", "kind", "item")))
    )
    order = [rank_key("score").desc(), F.col("neighbor").asc()]
    ranked = top_k_per_group(both, ["source", "item", "neighbor_source"], order, 5)
    return ranked.select("source", "item", "neighbor_source", "rank", "neighbor", "score", "size")


def similar_venues_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue pairs with high visitor overlap, found by MinHash banding."""
    visits = checkin_visits(spark, tables_dir)
    counts = support_band(rater_counts(visits), 2, 1000)
    members = visits.join(counts, "item", "left_semi").select(
        F.col("item").alias("set_id"), F.col("user_id").alias("member")
    )
    return similar_sets(members, min_jaccard=0.3).select(
        F.col("set_id").alias("item"), F.col("set_id2").alias("item2"), "jaccard_estimate"
    )
