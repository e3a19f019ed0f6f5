"""Merged pair statistics equal a full recomputation, and merges are idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pairwise.operators.incremental import PairStatsStore
from pairwise.operators.pairs import PAIR_STAT_COLUMNS
from pairwise.operators.current import CurrentRatingsStore
from pairwise.plans import incremental, movies
from tests.compare import assert_same_rows, duck
from pairwise.plans import movies_sql


def test_daily_merges_equal_full_statistics(spark, sf001, tmp_path):
    ratings = incremental.dated_movie_ratings(spark, sf001)
    store = PairStatsStore(str(tmp_path / "store"))
    first = incremental.merge_pending_days(spark, store, ratings, dt.date(2024, 12, 31), days_per_merge=200)
    assert first and first[-1] == dt.date(2024, 12, 31)
    before = store.store.latest_version(spark)
    # Rerunning days that were already merged changes nothing.
    assert incremental.merge_pending_days(spark, store, ratings, dt.date(2024, 12, 31)) == []
    assert store.store.latest_version(spark) == before
    incremental.merge_pending_days(spark, store, ratings, days_per_merge=400)
    assert_same_rows(store.statistics(spark).select(*PAIR_STAT_COLUMNS), duck(sf001), movies_sql.MOVIE_PAIR_STATISTICS)


def test_current_ratings_merge_in_any_split(spark, sf001, tmp_path):
    ratings = movies.load_movie_ratings(spark, sf001, keep=("rated_at",))
    store = CurrentRatingsStore(str(tmp_path / "current"))
    cut = F.lit(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))
    store.merge(spark, ratings.where(F.col("rated_at") >= cut))
    store.merge(spark, ratings.where(F.col("rated_at") < cut))
    assert_same_rows(store.read(spark), duck(sf001), movies_sql.LATEST_MOVIE_RATINGS)


def test_a_merge_keeps_each_days_changes_until_they_are_compacted(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    rows = [("u", "a", 4.0, 0), ("u", "b", 2.0, 0), ("v", "a", 1.0, 1), ("u", "c", 5.0, 2), ("v", "b", 3.0, 2)]
    ratings = spark.createDataFrame(
        [(u, i, r, day + dt.timedelta(days=d)) for u, i, r, d in rows], "user_id string, item string, rating double, day date"
    )
    store = PairStatsStore(str(tmp_path / "store"), most_changes=2)
    incremental.merge_pending_days(spark, store, ratings, day + dt.timedelta(days=1), days_per_merge=9)
    incremental.merge_pending_days(spark, store, ratings)

    def sizes(df):
        return {(r["item"], r["item2"]): r["size"] for r in df.collect()}

    assert sizes(store.changes(spark, day)) == {("a", "b"): 1}
    assert sizes(store.changes(spark, day + dt.timedelta(days=1))) == {}
    assert sizes(store.changes(spark, day + dt.timedelta(days=2))) == {("a", "b"): 1, ("a", "c"): 1, ("b", "c"): 1}
    before = sizes(store.statistics(spark))
    store.merge(spark, ratings.limit(0), {"last_day": "2025-01-04"})
    assert len(store.store.folders(spark, "pairs")) == 1
    assert sizes(store.statistics(spark)) == before == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_a_merge_of_many_days_keeps_one_row_per_pair(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    rows = [(f"u{u}", item, 1.0 + u, day + dt.timedelta(days=u)) for u in range(4) for item in "abc"]
    ratings = spark.createDataFrame(rows, "user_id string, item string, rating double, day date")
    store = PairStatsStore(str(tmp_path / "store"))
    incremental.merge_pending_days(spark, store, ratings, day + dt.timedelta(days=2), days_per_merge=9)
    assert store.store.read(spark, "pairs").count() == 3
    # The next day changes one of the pairs and adds another; the others are read as they are.
    more = [("u0", "d", 2.0, day + dt.timedelta(days=3)), ("u9", "a", 1.0, day + dt.timedelta(days=3)), ("u9", "b", 5.0, day + dt.timedelta(days=3))]
    store.merge(spark, spark.createDataFrame(more, ratings.schema), {"last_day": "2025-01-04"})
    found = {(r["item"], r["item2"]): (r["size"], r["dot_product"], r["num_raters"]) for r in store.statistics(spark).collect()}
    assert found == {
        ("a", "b"): (4, 19.0, 4), ("a", "c"): (3, 14.0, 4), ("b", "c"): (3, 14.0, 4),
        ("a", "d"): (1, 2.0, 4), ("b", "d"): (1, 2.0, 4), ("c", "d"): (1, 2.0, 3),
    }
