"""Invariants of the similarity job on the test tables, and of the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pairwise.operators.similarity import item_similarities
from pairwise.plans.movies import latest_movie_ratings_view, load_movie_ratings
from pairwise.sources.store import VersionedStore


def test_scores_without_duplicates(spark, sf001):
    current = latest_movie_ratings_view(spark, sf001).select("user_id", "item", "rating")
    sims = item_similarities(current, None, None, None)
    bad = sims.where(
        (F.col("item") >= F.col("item2"))
        | (F.col("size") > F.least("num_raters", "num_raters2"))
        | (F.col("jaccard_similarity") <= 0)
        | (F.col("jaccard_similarity") > 1 + 1e-12)
        | (F.abs("cosine_similarity") > 1 + 1e-9)
    )
    assert sims.count() > 0 and bad.count() == 0


def test_prior_count_zero_gives_plain_correlation(spark, sf001):
    ratings = load_movie_ratings(spark, sf001)
    sims = item_similarities(ratings, 2, 1000, 3, prior_count=0)
    assert sims.where(
        F.col("correlation").isNotNull()
        & (F.abs(F.col("correlation") - F.col("regularized_correlation")) > 1e-12)
    ).count() == 0


def test_tighter_thresholds_only_remove_rows(spark, sf001):
    ratings = load_movie_ratings(spark, sf001)
    loose = item_similarities(ratings, 2, 1000, 2)
    tight = item_similarities(ratings, 5, 500, 4)
    assert tight.join(loose, ["item", "item2"], "left_anti").count() == 0
    same = tight.alias("t").join(loose.alias("l"), ["item", "item2"])
    assert same.where(F.col("t.cosine_similarity") != F.col("l.cosine_similarity")).count() == 0


def test_partitioning_and_row_order_do_not_matter(spark, sf001):
    ratings = load_movie_ratings(spark, sf001)
    a = item_similarities(ratings, 2, 1000, 3)
    b = item_similarities(ratings.repartition(13).orderBy(F.rand(5)), 2, 1000, 3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_reads_only_committed_versions(spark, tmp_path):
    store = VersionedStore(str(tmp_path / "t"))
    assert store.latest_version(spark) is None and store.meta(spark) == {}
    store.commit(spark, {"p": spark.range(3)}, meta={"note": "first"})
    store.commit(spark, {"p": spark.range(5)}, meta={"note": "second"})
    # A version folder without its marker (a merge that died) is ignored.
    spark.range(7).write.parquet(str(tmp_path / "t" / "v000003-dead" / "p"))
    assert store.latest_version(spark) == 2
    assert store.meta(spark)["note"] == "second"
    assert store.read(spark, "p").count() == 5
    store.commit(spark, {"p": spark.range(2)}, meta={"note": "third"})
    assert store.latest_version(spark) == 3 and store.read(spark, "p").count() == 2


def test_store_adds_to_one_part_and_replaces_another(spark, tmp_path):
    store = VersionedStore(str(tmp_path / "t"))
    store.commit(spark, replace={"a": spark.range(2)}, add={"b": spark.range(3)}, meta={"day": 1})
    store.commit(spark, add={"b": spark.range(4)})
    assert store.read(spark, "a").count() == 2 and store.read(spark, "b").count() == 7
    assert store.meta(spark) == {"day": 1} and store.read(spark, "c") is None
    store.commit(spark, replace={"b": spark.range(1)})
    assert store.read(spark, "a").count() == 2 and store.read(spark, "b").count() == 1
