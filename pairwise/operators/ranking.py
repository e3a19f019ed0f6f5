"""Rankings over similarity results: best pairs, one item's neighbours, and
the neighbours of every item.

Each pair is stored once with ``item < item2``, so neighbour lookups read
both directions. NULL scores are dropped. Ties are broken by the score
rounded to six places (descending), then by the item keys in binary order.

Top-k per item uses ``row_number`` with a ``rank <= k`` filter; Spark plans
a partial window-group limit before the shuffle, so each map task forwards
at most k rows per item and a very popular item does not gather all of its
pairs into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwise.functions.measures import rank_key
from pairwise.operators.recommend import best_candidates


def both_directions(sims: DataFrame, score: str, keep: tuple[str, ...] = ("size",)) -> DataFrame:
    """``(item, neighbor, score, *keep)`` with each stored pair read both ways."""
    fields = [F.col(c).alias(c) for c in keep]
    forward = F.struct(
        F.col("item").alias("item"), F.col("item2").alias("neighbor"),
        F.col(score).alias("score"), *fields,
    )
    backward = F.struct(
        F.col("item2").alias("item"), F.col("item").alias("neighbor"),
        F.col(score).alias("score"), *fields,
    )
    return (
        sims.where(F.col(score).isNotNull())
        .select(F.inline(F.array(forward, backward)))
    )


def top_pairs(sims: DataFrame, score: str, k: int, keep: tuple[str, ...] = ("size",)) -> DataFrame:
    """``(rank, item, item2, score, *keep)``: the k best pairs overall.

    The ordered limit keeps the best k rows per partition before merging, so
    only k rows per partition meet in the final single-partition step.
    """
    best = (
        sims.where(F.col(score).isNotNull())
        .select("item", "item2", score, *keep)
        .orderBy(rank_key(score).desc(), F.col("item").asc(), F.col("item2").asc())
        .limit(k)
    )
    w = Window.orderBy(rank_key(score).desc(), F.col("item").asc(), F.col("item2").asc())
    return best.select(F.row_number().over(w).cast("long").alias("rank"), "item", "item2", score, *keep)


def neighbors_of(
    sims: DataFrame, target, score: str, k: int, keep: tuple[str, ...] = ("size",)
) -> DataFrame:
    """``(rank, neighbor, score, *keep)``: the k best neighbours of one item.

    ``target`` is an item key or a one-row, one-column DataFrame holding it.
    The item may sit on either side of a stored pair.
    """
    edges = both_directions(sims, score, keep)
    if isinstance(target, DataFrame):
        t = target.select(F.col(target.columns[0]).alias("item"))
        edges = edges.join(F.broadcast(t), "item", "left_semi")
    else:
        edges = edges.where(F.col("item") == F.lit(target))
    best = edges.orderBy(rank_key("score").desc(), F.col("neighbor").asc()).limit(k)
    w = Window.orderBy(rank_key("score").desc(), F.col("neighbor").asc())
    return best.select(F.row_number().over(w).cast("long").alias("rank"), "neighbor", "score", *keep)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties already broken)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(
        F.col(rank_col) <= F.lit(k)
    )


def item_neighbors(
    sims: DataFrame, score: str, k: int, keep: tuple[str, ...] = ("size",)
) -> DataFrame:
    """``(item, rank, neighbor, score, *keep)``: every item's k best neighbours."""
    edges = both_directions(sims, score, keep)
    ranked = top_k_per_group(
        edges, ["item"], [rank_key("score").desc(), F.col("neighbor").asc()], k
    )
    return ranked.select("item", "rank", "neighbor", "score", *keep)


def group_neighbors(sims: DataFrame, group_of: Callable[[Column], Column], score: str, k: int) -> DataFrame:
    """``(group, rank, item, score)``: for every group of items, the k best items of other groups.

    ``group_of`` gives the group of an item key, for example a song's artist.
    An item counts with its highest positive ``score`` to any item of the group.
    """
    edges = both_directions(sims, score, keep=()).where(F.col("score") > 0)
    across = edges.withColumn("group", group_of(F.col("item"))).where(F.col("group") != group_of(F.col("neighbor")))
    best = across.groupBy("group", F.col("neighbor").alias("item")).agg(F.max("score").alias("score"))
    ranked = top_k_per_group(best, ["group"], [rank_key("score").desc(), F.col("item").asc()], k)
    return ranked.select("group", "rank", "item", "score")


def recommendation_reasons(
    recommended: DataFrame, ratings: DataFrame, sims: DataFrame, score: str, k: int, item_name: str = "item"
) -> DataFrame:
    """``(user_id, rank, <item_name>, reason_rank, reason, similarity, share)``: why each item was recommended.

    ``recommended`` comes from :func:`user_recommendations` with the same
    ratings and similarities. Its score is a sum over the items that the user
    rated; the k largest terms are the reasons, with their share of the sum.
    """
    edges = both_directions(sims, score, keep=()).where(F.col("score") > 0).select(
        F.col("item").alias("reason"), F.col("neighbor").alias(item_name), F.col("score").alias("similarity")
    )
    rated = ratings.select("user_id", F.col("item").alias("reason")).distinct()
    # A user has fewer rated items than their recommendations have similar ones.
    terms = recommended.join(rated, "user_id").join(edges, [item_name, "reason"])
    order = [rank_key("similarity").desc(), F.col("reason").asc()]
    ranked = top_k_per_group(terms, ["user_id", "rank", item_name], order, k, "reason_rank")
    return ranked.select(
        "user_id", "rank", item_name, "reason_rank", "reason", "similarity",
        (F.col("similarity") / F.col("score")).alias("share"),
    )


def user_recommendations(
    ratings: DataFrame, sims: DataFrame, score: str, k: int, item_name: str = "item"
) -> DataFrame:
    """``(user_id, rank, <item_name>, score)``: per user, the k best items the
    user has not rated, each scored by the sum of its positive ``score``
    similarities to the items the user did rate.

    See :mod:`pairwise.operators.recommend` for how the sums are made.
    """
    rated = ratings.select("user_id", "item").distinct()
    scores = best_candidates(rated, sims, (score,), k).withColumnRenamed("item", item_name)
    ranked = top_k_per_group(
        scores, ["user_id"], [rank_key("score").desc(), F.col(item_name).asc()], k
    )
    return ranked.select("user_id", "rank", item_name, "score")
