"""Results in a lasting place: replaced whole, each source by itself, never half written."""

from __future__ import annotations

import os

import pytest

from pairwise.operators.similarity import item_similarities
from pairwise.plans.books_sql import BOOK_SIMILARITIES
from pairwise.plans.published import publish_all_similarities
from pairwise.sources.published import publish_similarities, published_folder, published_similarities
from tests.compare import assert_same_rows, duck


def ratings(spark, items, users=4):
    rows = [(u, i, float(1 + (u * 3 + k) % 5)) for u in range(users) for k, i in enumerate(items)]
    return spark.createDataFrame(rows, "user_id long, item string, rating double")


def test_a_rerun_replaces_one_source_and_no_other(spark, tmp_path):
    place = str(tmp_path / "scores")
    for source, items in (("book", "ab"), ("film", "xyz"), ("book", "cd")):
        publish_similarities(spark, place, source, item_similarities(ratings(spark, items), 2, 9, 2))
    assert [(r["item"], r["item2"]) for r in published_similarities(spark, place, "book").collect()] == [("c", "d")]
    assert published_similarities(spark, place, "film").count() == 3
    assert published_similarities(spark, place, "song") is None
    lines = spark.read.text(published_folder(spark, place, "book")).collect()
    files = [f for f in os.listdir(published_folder(spark, place, "book")) if f.startswith("part-")]
    assert files and all(f.endswith(".txt.gz") for f in files)
    assert len(lines) == 1 and lines[0].value.split("\t")[:2] == ["c", "d"]


def test_a_broken_item_stops_the_job_before_pairing(spark, tmp_path):
    place = str(tmp_path / "scores")
    publish_similarities(spark, place, "book", item_similarities(ratings(spark, "ab"), 2, 9, 2))
    with pytest.raises(ValueError, match="tab"):
        item_similarities(ratings(spark, ["a", "b\tc"]), 2, 9, 2, plain_text_items=True)
    # An item outside the support band is never written, so it does not matter.
    sims = item_similarities(ratings(spark, "ab").union(ratings(spark, ["b\tc"], 1)), 2, 9, 2, plain_text_items=True)
    assert publish_similarities(spark, place, "book", sims).count() == 1


def test_items_below_the_overlap_floor_are_left_out_with_equal_results(spark):
    from pairwise.operators.pairs import banded_totals

    # "a" and "b" share 3 * 2 + 1 co-ratings; "c" has as many rows as "a", but its raters rated nothing else.
    rows = [("u", "a", 1.0)] * 3 + [("u", "b", 5.0)] * 2 + [("v", "a", 2.0), ("v", "b", 3.0), ("v", "d", 3.0)]
    rows += [(f"w{k}", "c", 4.0) for k in range(9)]
    df = spark.createDataFrame(rows, "user_id string, item string, rating double")
    kept = {r["item"] for r in banded_totals(df, 1, None, min_intersection=7).select("item").distinct().collect()}
    assert kept == {"a", "b"}
    pruned = item_similarities(df, 1, None, 7).collect()
    assert pruned == [r for r in item_similarities(df, None, None, None).collect() if r["size"] >= 7]
    assert [(r["item"], r["item2"], r["size"], r["num_raters"]) for r in pruned] == [("a", "b", 7, 4)]


def test_all_jobs_publish_in_one_place_and_reruns_leave_each_row_once(spark, odd, tmp_path):
    place = str(tmp_path / "scores")
    first = sorted(map(str, publish_all_similarities(spark, odd, place).collect()))
    again = publish_all_similarities(spark, odd, place)
    assert sorted(map(str, again.collect())) == first
    assert again.select("source", "item", "item2").distinct().count() == len(first)
    assert {r.source for r in again.select("source").distinct().collect()} <= {"movie", "book", "song", "review", "checkin"}
    books_only = again.where("source = 'book'").drop("source")
    assert_same_rows(books_only, duck(odd), BOOK_SIMILARITIES)
