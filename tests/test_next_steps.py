"""Moves between items, pairs between kinds of items and spellings of titles. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pairwise.operators.pairs import pairs_between_kinds
from pairwise.operators.ratings import title_variants
from pairwise.operators.sequences import moves
from pairwise.plans import posts
from pairwise.sources.tables import POSTS_SCHEMA

T0 = datetime(2026, 1, 1, 22, tzinfo=timezone.utc)


def visits(path):
    """Post id, user, venue and hours after the start, in order of delivery."""
    return [(k, u, f"I'm at {v} (1 Main St, New York) http://x.test/{k}", None, T0 + timedelta(hours=h), T0 + timedelta(days=9))
            for k, u, v, h in path]


def test_next_venues_ignore_redeliveries_and_the_order_of_arrival(spark, tmp_path):
    rows = visits([
        (5, 1, "Pier", 30), (1, 1, "Cafe", 0), (2, 1, "Cafe", 1), (3, 1, "Park", 1), (4, 1, "Cafe", 5),
        (6, 2, "Cafe", 0), (7, 2, "Park", 90), (8, 3, "Cafe", 0),
    ])
    spark.createDataFrame(rows + rows[:3], POSTS_SCHEMA).write.parquet(str(tmp_path / "posts.parquet"))
    got = posts.next_venue_recommendations(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("Cafe", 1, "Park", 2), ("Cafe", 2, "Pier", 1), ("Park", 1, "Cafe", 1)]


def test_moves_cross_days_without_events(spark):
    rows = [("u", i, T0 + timedelta(hours=h), k) for k, (i, h) in enumerate([("a", 0), ("b", 1), ("c", 3), ("c", 99), ("d", 300)])]
    events = spark.createDataFrame(rows, "user_id string, item string, at timestamp, k int")
    assert sorted((r["item"], r.next_item) for r in moves(events, "at", "k").collect()) == [("a", "b"), ("b", "c"), ("c", "d")]


def test_only_items_of_different_kinds_are_paired_also_for_heavy_users(spark):
    kinds = ("film", "song", "venue")
    counts = {"film": 900, "song": 700, "venue": 3}
    rows = [("u", k, f"{k}{n}", n) for k in kinds for n in range(counts[k])] + [("v", "film", "film1", 0), ("v", "song", "song1", 0)]
    pairs = pairs_between_kinds(spark.createDataFrame(rows, "user_id string, kind string, item string, n long"), kinds, "n")
    found = pairs.groupBy("kind", "kind2").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("item", "item2").alias("d")).collect()
    assert {(r.kind, r.kind2): (r.n, r.d) for r in found} == {
        ("film", "song"): (900 * 700 + 1, 900 * 700), ("film", "venue"): (2700, 2700), ("song", "venue"): (2100, 2100)
    }


def test_spellings_of_a_title(spark):
    spellings = ["Éclair (1999)", "éclair (1999)", " éclair (1999)\t", "Eclair (1999)", "İZ", "i̇z ", "IZ", "ΟΔΟΣ", "οδος"]
    rows = [("u", s, 1.0) for s in spellings + spellings[1:2]]
    got = {r["item"]: (r.title, r.ratings, r.title_ratings)
           for r in title_variants(spark.createDataFrame(rows, "user_id string, item string, rating double")).collect()}
    accented = "éclair (1999)"
    assert got == {
        "Éclair (1999)": (accented, 1, 4), accented: (accented, 2, 4), " éclair (1999)\t": (accented, 1, 4),
        "Eclair (1999)": ("Eclair (1999)", 1, 1), "İZ": ("i̇z ", 1, 2), "i̇z ": ("i̇z ", 1, 2), "IZ": ("IZ", 1, 1),
        "ΟΔΟΣ": ("ΟΔΟΣ", 1, 2), "οδος": ("ΟΔΟΣ", 1, 2),
    }
