"""Rating extraction from posts on hand-written texts (made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from pairwise.functions.text import utf16_length
from pairwise.operators.posts import extract_checkins, extract_review_ratings, extract_song_ratings
from pairwise.operators.ratings import distinct_ratings

SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("text", T.StringType())])

SONGS = [
    ("rated Blue Hour by Mara Vale 5 stars http://x.test/1 #iTunes", ("Blue Hour by Mara Vale", 5.0)),
    ("rated Stand by Me by The Tides 4 stars http://x.test/2 #iTunes", ("Stand by Me by The Tides", 4.0)),
    ("RT rated Low Sun by Oak 0 stars http://x.test/6 #iTunes", ("Low Sun by Oak", 0.0)),
    ("rated Blue Hour by Mara Vale 5 stars #iTunes", None),
    ("rated Blue Hour by Mara Vale 1 star http://x.test/3 #iTunes", None),
    ("rated Blue Hour by Mara Vale 4.5 stars http://x.test/4 #iTunes", None),
    ("rated Blue Hour by Mara Vale 5 stars http://x.test/5 #itunes", None),
    (None, None),
]

REVIEWS = [
    ("My review for 'Harbor' on Rotten Tomatoes: 1 star > http://x.test/7", ("Harbor", 1.0)),
    ("My review for 'Winter's End (Vinter)' on Rotten Tomatoes: 3 stars-Slow", ("Winter's End (Vinter)", 3.0)),
    ("My review for 'A' on Rotten Tomatoes: 2 stars. My review for 'B' on Rotten Tomatoes: 5 stars", ("A", 2.0)),
    ("My review for 'Harbor' on Rotten Tomatoes: 3.5 stars", None),
    ("My review for 'Harbor' on Rotten Tomatoes: 10 stars", None),
    ("My review for ‘Harbor’ on Rotten Tomatoes: 4 stars", None),
]

CHECKINS = [
    ("I'm at Pier Cafe (12 Dock St, New York) http://x.test/8", ("Pier Cafe", 1.0)),
    ("I'm at Deli (Uptown) (9 Elm St, New York)", ("Deli", 1.0)),
    ("I'm at Pier Cafe (12 Dock St, Boston) missing New York", ("Pier Cafe", 1.0)),
    ("I'm at Pier Cafe (New York)", None),
    ("I'm at Pier Cafe (12 Dock St, Boston)", None),
    ("I’m at Pier Cafe (12 Dock St, New York)", None),
]


@pytest.mark.parametrize(
    "extract,cases",
    [(extract_song_ratings, SONGS), (extract_review_ratings, REVIEWS), (extract_checkins, CHECKINS)],
    ids=["songs", "reviews", "checkins"],
)
def test_each_text(spark, extract, cases):
    for text, expected in cases:
        got = [(r.item, r.rating) for r in extract(spark.createDataFrame([(7, text)], SCHEMA)).collect()]
        assert got == ([] if expected is None else [expected]), text


def test_repeats_count_for_songs_but_not_after_dedup(spark):
    post = "rated Blue Hour by Mara Vale 5 stars http://x.test/1 #iTunes"
    df = spark.createDataFrame([(7, post), (7, post)], SCHEMA)
    assert extract_song_ratings(df).count() == 2
    assert distinct_ratings(extract_song_ratings(df)).count() == 1
    reviews = spark.createDataFrame(
        [(7, "My review for 'Harbor' on Rotten Tomatoes: 3 stars"),
         (7, "My review for 'Harbor' on Rotten Tomatoes: 4 stars"),
         (7, "My review for 'Harbor' on Rotten Tomatoes: 4 stars")], SCHEMA)
    assert distinct_ratings(extract_review_ratings(reviews)).count() == 2


def test_city_is_matched_literally(spark):
    df = spark.createDataFrame([(1, "I'm at Bar (1 St, St. Louis)"), (2, "I'm at Bar (1 St, StX Louis)")], SCHEMA)
    assert [r.user_id for r in extract_checkins(df, "St. Louis").collect()] == [1]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([(1, "abc"), (2, "é"), (3, "😀a"), (4, "")], SCHEMA)
    got = {r.user_id: r.n for r in df.select("user_id", utf16_length("text").alias("n")).collect()}
    assert got == {1: 3, 2: 1, 3: 3, 4: 0}
