"""The similarity job on small hand-built rating tables with known scores."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from pairwise.operators.pairs import PAIR_STAT_COLUMNS, banded_totals, co_ratings, pair_statistics_from_totals
from pairwise.operators.ranking import item_neighbors, neighbors_of, top_pairs
from pairwise.operators.ratings import as_ratings, with_rater_counts
from pairwise.operators.similarity import SIMILARITY_COLUMNS, item_similarities

SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

# G1: five users, five items.
G1 = [
    ("u1", "A", 5.0), ("u1", "B", 4.0), ("u1", "C", 1.0), ("u1", "D", 3.0),
    ("u2", "A", 3.0), ("u2", "B", 3.0), ("u2", "C", 4.0), ("u2", "D", 3.0),
    ("u3", "A", 4.0), ("u3", "B", 5.0), ("u3", "C", 2.0),
    ("u4", "A", 1.0), ("u4", "E", 2.0),
    ("u5", "B", 2.0),
]

G1_EXPECTED = {
    ("A", "B"): (0.5, 0.115385, 0.98, 0.6, 3, 4, 4),
    ("A", "C"): (-0.981981, -0.226611, 0.771517, 0.75, 3, 4, 3),
    ("A", "D"): (None, None, 0.970143, 0.5, 2, 4, 2),
    ("A", "E"): (None, None, 1.0, 0.25, 1, 4, 1),
    ("B", "C"): (-0.654654, -0.151074, 0.802377, 0.75, 3, 4, 3),
    ("B", "D"): (None, None, 0.989949, 0.5, 2, 4, 2),
    ("C", "D"): (None, None, 0.857493, 0.666667, 2, 3, 2),
}


def ratings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def scores(df):
    out = {}
    for r in df.collect():
        vals = tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v) for v in r[2:])
        out[(r[0], r[1])] = vals
    return out


def test_golden_table_without_thresholds(spark):
    sims = item_similarities(ratings(spark, G1), None, None, None)
    assert tuple(sims.columns) == SIMILARITY_COLUMNS
    assert scores(sims) == G1_EXPECTED


@pytest.mark.parametrize(
    "bounds,pairs",
    [
        ((2, 1000, 2), set(G1_EXPECTED) - {("A", "E")}),
        ((2, 3, 2), {("C", "D")}),
        ((3, 4, 3), {("A", "B"), ("A", "C"), ("B", "C")}),
    ],
)
def test_thresholds_are_inclusive_and_keep_values(spark, bounds, pairs):
    got = scores(item_similarities(ratings(spark, G1), *bounds))
    assert got == {k: G1_EXPECTED[k] for k in pairs}


def test_neighbours_read_both_directions(spark):
    sims = item_similarities(ratings(spark, G1), None, None, None)
    by_cosine = [r.neighbor for r in neighbors_of(sims, "D", "cosine_similarity", 10).collect()]
    assert by_cosine == ["B", "A", "C"]
    assert neighbors_of(sims, "D", "correlation", 10).count() == 0
    every = item_neighbors(sims, "cosine_similarity", 2).where("item = 'D'").orderBy("rank").collect()
    assert [(r.rank, r.neighbor) for r in every] == [(1, "B"), (2, "A")]


def test_top_pairs_rank_by_rounded_score_then_keys(spark):
    sims = item_similarities(ratings(spark, G1), None, None, None)
    best = top_pairs(sims, "cosine_similarity", 3).collect()
    assert [(r.rank, r.item, r.item2) for r in best] == [(1, "A", "E"), (2, "B", "D"), (3, "A", "B")]


EDGE_CASES = [
    # G2: duplicates make the union zero.
    ([("u1", "A", 5.0), ("u1", "A", 3.0), ("u1", "B", 4.0), ("u1", "B", 2.0)],
     ("A", "B"), (0.0, 0.0, 0.920358, None, 4, 2, 2)),
    # G3: duplicates make Jaccard negative.
    ([("u1", "A", 5.0), ("u1", "A", 3.0), ("u1", "A", 1.0), ("u1", "B", 4.0), ("u1", "B", 2.0)],
     ("A", "B"), (0.0, 0.0, 0.833238, -6.0, 6, 3, 2)),
    # G4: a zero norm.
    ([("u1", "A", 0.0), ("u2", "A", 0.0), ("u1", "B", 4.0), ("u2", "B", 2.0)],
     ("A", "B"), (None, None, None, 1.0, 2, 2, 2)),
    # G5: implicit feedback.
    ([("u1", "A", 1.0), ("u2", "A", 1.0), ("u3", "A", 1.0), ("u1", "B", 1.0), ("u2", "B", 1.0), ("u4", "B", 1.0)],
     ("A", "B"), (None, None, 1.0, 0.5, 2, 3, 3)),
    # G6: items compare as text, so "10" < "9".
    ([("u1", "9", 1.0), ("u1", "10", 2.0), ("u2", "9", 2.0), ("u2", "10", 5.0), ("u3", "9", 3.0)],
     ("10", "9"), (1.0, 0.166667, 0.996546, 0.666667, 2, 2, 3)),
]


@pytest.mark.parametrize("rows,pair,expected", EDGE_CASES)
def test_edge_cases(spark, rows, pair, expected):
    assert scores(item_similarities(ratings(spark, rows), None, None, None)) == {pair: expected}


def test_empty_input_gives_empty_table(spark):
    sims = item_similarities(ratings(spark, []), None, None, None)
    assert tuple(sims.columns) == SIMILARITY_COLUMNS and sims.count() == 0


@pytest.mark.parametrize("n", [3, 5])
def test_constant_fractional_side_has_no_correlation(spark, n):
    rows = [(f"u{i}", "A", 0.7) for i in range(n)] + [(f"u{i}", "B", float(i)) for i in range(n)]
    got = scores(item_similarities(ratings(spark, rows), None, None, None))
    assert got[("A", "B")][0] is None


def test_invalid_rows_are_dropped_before_counting(spark):
    raw = spark.createDataFrame(
        [("u1", "A", 4.0), ("u1", "B", 3.0), (None, "A", 1.0), ("u2", None, 2.0), ("u2", "A", None),
         ("u3", "A", float("nan")), ("u3", "B", float("inf")), ("u2", "A", 0.0), ("u2", "B", 1.0)],
        SCHEMA,
    )
    clean = as_ratings(raw)
    assert clean.count() == 4
    counts = {r.item: r.num_raters for r in with_rater_counts(clean).select("item", "num_raters").distinct().collect()}
    assert counts == {"A": 2, "B": 2}


def brute_force(rows):
    """Pair statistics straight from the definition, in plain Python."""
    from collections import defaultdict

    by_user = defaultdict(list)
    counts = defaultdict(int)
    for u, i, r in rows:
        by_user[u].append((i, r))
        counts[i] += 1
    acc = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0, 0.0])
    for items in by_user.values():
        for i, x in items:
            for j, y in items:
                if i < j:
                    a = acc[(i, j)]
                    a[0] += 1; a[1] += x * y; a[2] += x; a[3] += y; a[4] += x * x; a[5] += y * y
    return {k: (v[0], v[1], v[2], v[3], v[4], v[5], counts[k[0]], counts[k[1]]) for k, v in acc.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_blocked_pairing_of_heavy_users_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    # One user rates most items several times over; the rest are light.
    for _ in range(400):
        rows.append(("heavy", f"i{rnd.randrange(60)}", float(rnd.randrange(0, 11)) / 2))
    for u in range(40):
        for _ in range(rnd.randrange(1, 8)):
            rows.append((f"u{u}", f"i{rnd.randrange(60)}", float(rnd.randrange(1, 6))))
    rows.append(("odd", "ü", 3.0))
    rows.append(("odd", "U", 2.0))
    df = ratings(spark, rows)
    expected = brute_force(rows)
    for block_rows in (3, 7, 1024):
        stats = pair_statistics_from_totals(banded_totals(df), block_rows)
        got = {(r.item, r.item2): (r.size, r.dot_product, r.rating_sum, r.rating2_sum,
                                   r.rating_norm_sq, r.rating2_norm_sq, r.num_raters, r.num_raters2)
               for r in stats.collect()}
        assert got.keys() == expected.keys()
        for k, v in expected.items():
            assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[k], v)), (k, got[k], v)


def test_many_pairs_are_added_up_without_moving_them(spark, monkeypatch):
    import pairwise.operators.pairs as pairs_module

    monkeypatch.setattr(pairs_module, "MOST_JOINED_PAIRS", 0)
    rnd = random.Random(4)
    rows = [(f"u{rnd.randrange(30)}", f"i{rnd.randrange(40)}", float(rnd.randrange(1, 6))) for _ in range(900)]
    stats = pair_statistics_from_totals(banded_totals(ratings(spark, rows)))
    got = {(r.item, r.item2): (r.size, r.dot_product, r.rating_sum, r.rating2_sum,
                               r.rating_norm_sq, r.rating2_norm_sq, r.num_raters, r.num_raters2)
           for r in stats.collect()}
    assert got == brute_force(rows)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    moved_by = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved_by and not any("id2" in line or "item2" in line for line in moved_by)


def test_tiles_leave_out_pairs_below_the_floor(spark, monkeypatch):
    import pairwise.operators.pairs as pairs_module

    rnd = random.Random(5)
    rows = [(f"u{rnd.randrange(30)}", f"i{rnd.randrange(40)}", float(rnd.randrange(1, 6))) for _ in range(700)]
    totals = banded_totals(ratings(spark, rows))
    few = {tuple(r) for r in pair_statistics_from_totals(totals, min_intersection=9).collect()}
    monkeypatch.setattr(pairs_module, "MOST_JOINED_PAIRS", 0)
    stats = pair_statistics_from_totals(totals, min_intersection=9)
    # The task that adds a tile up drops them, so no filter follows it.
    assert "Filter (size#" not in stats._jdf.queryExecution().optimizedPlan().toString()
    assert few and {tuple(r) for r in stats.select(*PAIR_STAT_COLUMNS).collect()} == few


def test_a_tile_is_added_up_in_small_rounds(monkeypatch):
    import pairwise.operators.tiles as tiles

    rng = np.random.default_rng(3)
    sizes = rng.integers(0, 9, 50)
    place = np.concatenate([np.sort(rng.choice(12, k, replace=False)) for k in sizes])
    n = rng.integers(1, 3, len(place))
    s = rng.integers(1, 9, len(place)).astype(float)
    part = (sizes, place, n, s, s * s)

    def sums(same):
        found = [(*x[:2], *x[2]) for x in tiles._pair_sums(part, part, same)]
        return len(found), [tuple(row) for x in found for row in zip(*x)]

    for same in (True, False):
        monkeypatch.setattr(tiles, "PAIRS_AT_ONCE", 1_000_000)
        rounds, whole = sums(same)
        monkeypatch.setattr(tiles, "PAIRS_AT_ONCE", 20)
        more, pieces = sums(same)
        assert rounds == 1 < more and pieces == whole == sorted(whole)


def test_co_ratings_are_expanded_where_they_are_joined(spark):
    rows = [("u1", "A", 5.0)] * 700 + [("u1", "B", 4.0)] * 2 + [("u2", "A", 1.0), ("u2", "B", 2.0)]
    pairs = co_ratings(with_rater_counts(ratings(spark, rows)))
    assert pairs.groupBy("rating").count().orderBy("rating").collect() == [(1.0, 1), (5.0, 1400)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "item2" not in "".join(line for line in plan.splitlines() if "Exchange" in line)


def test_co_ratings_expand_repeats(spark):
    rows = [("u1", "A", 5.0), ("u1", "A", 5.0), ("u1", "B", 4.0), ("u1", "B", 4.0), ("u1", "B", 2.0)]
    counted = with_rater_counts(ratings(spark, rows))
    got = sorted(tuple(r) for r in co_ratings(counted, block_rows=1).collect())
    assert got == sorted([("A", 5.0, 2, "B", 4.0, 3)] * 4 + [("A", 5.0, 2, "B", 2.0, 3)] * 2)


def test_large_expansions_are_split_into_chunks(spark, monkeypatch):
    import pairwise.operators.pairs as pairs_module

    monkeypatch.setattr(pairs_module, "EXPANSION_CHUNK", 4)
    rows = [("u1", "A", 5.0)] * 3 + [("u1", "B", 4.0)] * 5 + [("u2", "A", 1.0), ("u2", "B", 2.0)]
    counted = with_rater_counts(ratings(spark, rows))
    got = sorted(tuple(r) for r in pairs_module.co_ratings(counted).collect())
    assert got == sorted([("A", 5.0, 4, "B", 4.0, 6)] * 15 + [("A", 1.0, 4, "B", 2.0, 6)])


def test_target_pairs_equal_the_matching_rows_of_all_pairs(spark, sf001):
    from pyspark.sql import functions as F

    from pairwise.operators.similarity import item_pair_statistics, target_pair_statistics
    from pairwise.plans.movies import load_movie_ratings

    ratings = load_movie_ratings(spark, sf001)
    targets = ratings.groupBy("item").count().orderBy(F.desc("count"), "item").limit(3).select("item")
    names = [r.item for r in targets.collect()]
    every = item_pair_statistics(ratings, 2, None, 2).where(
        F.col("item").isin(names) | F.col("item2").isin(names)
    )
    some = target_pair_statistics(ratings, targets, 2, None, 2)
    assert some.count() == every.count() > 0
    assert some.exceptAll(every.select(*some.columns)).count() == 0


def test_heavy_user_work_per_join_key_is_bounded(spark):
    from pyspark.sql import functions as F

    from pairwise.operators.pairs import _with_blocks

    rows = [("heavy", f"i{i}", 1.0) for i in range(5000)] + [("light", f"i{i}", 2.0) for i in range(10)]
    blocked, expected_pairs = _with_blocks(ratings(spark, rows), 1024, F.col("item"), ["user_id"])
    assert expected_pairs == 5000 * 4999 // 2 + 10 * 9 // 2
    per_key = blocked.groupBy("user_id", "_lo", "_hi").count()
    heavy = per_key.where("user_id = 'heavy'")
    assert heavy.count() == 5 * 6 // 2  # five blocks, every block pair once
    # Hash blocks are balanced in expectation; allow slack over two full blocks.
    assert heavy.agg(F.max("count")).first()[0] <= 2 * 1024 * 1.25
    assert per_key.where("user_id = 'light'").collect()[0]["count"] == 10
