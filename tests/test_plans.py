"""Physical plans: no cross products, no per-row Python, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from pairwise.operators.pairs import user_item_totals
from pairwise.plans import books, movies, posts


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it (the final plan once run)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


JOBS = [
    movies.movie_pair_statistics,
    movies.top_regularized_movie_pairs,
    movies.movie_recommendations,
    movies.user_movie_recommendations,
    posts.user_song_recommendations,
    posts.song_similarity_scores,
    posts.checkin_similarity_scores,
    books.book_similarity_scores,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products_or_python_rows(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_movie_scan_reads_three_columns_with_pushed_filters(spark, sf001):
    text = plan_text(user_item_totals(movies.load_movie_ratings(spark, sf001)))
    assert "ReadSchema: struct<user_id:string,movie:string,rating:double>" in text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie), IsNotNull(rating)]" in text


def test_pairing_reads_the_saved_totals_not_the_ratings(spark, sf001):
    text = plan_text(movies.movie_pair_statistics(spark, sf001))
    assert "FileScan parquet [user_id" in text
    assert "movie_ratings.parquet" not in text and "rating:double" not in text


def test_pairing_join_is_partitioned_on_user_and_block(spark, sf001):
    df = movies.movie_pair_statistics(spark, sf001)
    df.collect()
    final = plan_text(df)
    assert "SortMergeJoin [user_id" in final
    assert "REPARTITION_BY_NUM" in final
    assert "ReusedExchange" in final


def test_top_k_per_item_limits_before_the_shuffle(spark, sf001):
    text = plan_text(movies.movie_recommendations(spark, sf001))
    assert "WindowGroupLimit" in text
