"""Rating models meet their quality bound; approximate operators meet their error bounds."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F
from pairwise.plans import movies, posts, posts_sql
from tests.compare import duck


def test_approx_distinct_raters_within_bound(spark, sf001):
    est = {r.item: r.approx_users for r in movies.approx_distinct_raters(spark, sf001).collect()}
    exact = {r.item: r.users for r in movies.movie_rating_summary(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for item, n in exact.items():
        assert abs(est[item] - n) <= (2 if n < 40 else 0.05 * n), item


def test_length_quantiles_within_rank_bound(spark, sf001):
    lengths = sorted(duck(sf001).sql(
        posts_sql.POST_LENGTH_HISTOGRAM.replace("count(*) AS size", "1 AS one").replace("GROUP BY 1", "")
    ).fetchall())
    values = [l for l, _ in lengths]
    n = len(values)
    for r in posts.approx_post_length_quantiles(spark, sf001).collect():
        lo = sum(1 for v in values if v < r.approx_length)
        hi = sum(1 for v in values if v <= r.approx_length)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_songs(spark, sf001):
    got = {r.item: r.approx_ratings for r in posts.approx_top_songs(spark, sf001).collect()}
    counts = dict(duck(sf001).sql(f"SELECT item, count(*) FROM ({posts_sql.SONG_RATINGS}) GROUP BY item").fetchall())
    total = sum(counts.values())
    assert {i for i, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[i] >= 0.005 * total and abs(c - counts[i]) <= 0.005 * total for i, c in got.items())


def test_similar_sets_recall_and_precision(spark):
    # Made-up visitor sets: pairs at known overlaps plus unrelated sets.
    rows = []
    for k in range(30):
        base = [f"u{k}_{i}" for i in range(20)]
        rows += [(f"a{k}", m) for m in base]
        rows += [(f"b{k}", m) for m in base[: 20 - k % 8]]  # Jaccard 1.0 .. 0.65
        rows += [(f"c{k}", m) for m in base[:6] + [f"x{k}_{i}" for i in range(14)]]  # Jaccard 6/34
    from pairwise.operators.approx import similar_sets

    members = spark.createDataFrame(rows, "set_id string, member string")
    got = {(r.set_id, r.set_id2): r.jaccard_estimate for r in similar_sets(members, 0.3).collect()}
    want = {(f"a{k}", f"b{k}") for k in range(30)}
    assert len(want & got.keys()) >= 0.9 * len(want)
    assert all(v >= 0.3 for v in got.values())


def test_sampled_cosine_is_exact_when_nothing_is_sampled_away(spark, sf001):
    from pairwise.plans import sampling

    ratings = movies.load_movie_ratings(spark, sf001)
    from pairwise.operators.similarity import item_similarities

    truth = item_similarities(ratings, None, None, None).select(
        "item", "item2", "cosine_similarity", "num_raters", "num_raters2", "size"
    )
    est = sampling.sampled_movie_similarities(spark, sf001)
    both = truth.join(est, ["item", "item2"])
    kept_all = both.where(F.col("num_raters") * F.col("num_raters2") <= sampling.OVERSAMPLING ** 2)
    assert kept_all.count() > 0
    assert kept_all.where(F.abs(F.col("cosine_similarity") - F.col("cosine_estimate")) > 1e-9).count() == 0
    sampled = both.where(
        (F.col("num_raters") * F.col("num_raters2") > sampling.OVERSAMPLING ** 2) & (F.col("size") >= 50)
    )
    err = sampled.select(F.percentile_approx(F.abs(F.col("cosine_similarity") - F.col("cosine_estimate")), 0.5)).first()[0]
    assert err is not None and err < 0.05
