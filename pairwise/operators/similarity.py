"""Scoring pairs and the generic similarity job.

The job, as one lazy plan:

    ratings -> rater counts -> support band, reachable overlap -> co-rating pairs
            -> pair statistics -> overlap floor -> four measures

Items are counted on all valid rows and filtered before pairing, those that
cannot reach the overlap floor included; pairs are filtered after aggregation. Bounds are inclusive and ``None`` disables one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwise.functions.measures import (
    cosine_similarity,
    jaccard_similarity,
    pearson_correlation,
    regularized_correlation,
)
from pairwise.operators.joins import broadcast_if_small
from pairwise.operators.pairs import (
    DEFAULT_BLOCK_ROWS,
    banded_totals,
    overlap_floor,
    pair_statistics_from_totals,
)

SIMILARITY_COLUMNS = (
    "item",
    "item2",
    "correlation",
    "regularized_correlation",
    "cosine_similarity",
    "jaccard_similarity",
    "size",
    "num_raters",
    "num_raters2",
)

# Settings of the generic job: support band, overlap floor and the prior
# that regularizes correlation.
DEFAULT_MIN_RATERS = 3
DEFAULT_MAX_RATERS = 10000
DEFAULT_MIN_INTERSECTION = 50
DEFAULT_PRIOR_COUNT = 10
DEFAULT_PRIOR_CORRELATION = 0.0


def with_correlation(stats: DataFrame) -> DataFrame:
    return stats.withColumn("correlation", pearson_correlation())


def with_regularized_correlation(
    stats: DataFrame,
    prior_count: float = DEFAULT_PRIOR_COUNT,
    prior_correlation: float = DEFAULT_PRIOR_CORRELATION,
) -> DataFrame:
    if "correlation" not in stats.columns:
        stats = with_correlation(stats)
    return stats.withColumn(
        "regularized_correlation",
        regularized_correlation("correlation", "size", prior_count, prior_correlation),
    )


def with_cosine(stats: DataFrame) -> DataFrame:
    return stats.withColumn("cosine_similarity", cosine_similarity())


def with_jaccard(stats: DataFrame) -> DataFrame:
    return stats.withColumn("jaccard_similarity", jaccard_similarity())


def score_pairs(
    stats: DataFrame,
    prior_count: float = DEFAULT_PRIOR_COUNT,
    prior_correlation: float = DEFAULT_PRIOR_CORRELATION,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The nine result columns from pair statistics (after any ``by`` columns)."""
    corr = pearson_correlation()
    return stats.select(
        *by,
        "item",
        "item2",
        corr.alias("correlation"),
        regularized_correlation(corr, "size", prior_count, prior_correlation).alias(
            "regularized_correlation"
        ),
        cosine_similarity().alias("cosine_similarity"),
        jaccard_similarity().alias("jaccard_similarity"),
        "size",
        "num_raters",
        "num_raters2",
    )


def item_similarities(
    ratings: DataFrame,
    min_raters: int | None = DEFAULT_MIN_RATERS,
    max_raters: int | None = DEFAULT_MAX_RATERS,
    min_intersection: int | None = DEFAULT_MIN_INTERSECTION,
    prior_count: float = DEFAULT_PRIOR_COUNT,
    prior_correlation: float = DEFAULT_PRIOR_CORRELATION,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    by: tuple[str, ...] = (),
    plain_text_items: bool = False,
) -> DataFrame:
    """Score every pair of items sharing raters, under the given thresholds.

    ``ratings`` is ``(user_id, item, rating)`` with valid rows only (see
    ``as_ratings``). Returns the nine columns ``item, item2, correlation,
    regularized_correlation, cosine_similarity, jaccard_similarity, size,
    num_raters, num_raters2``, one row per surviving pair with
    ``item < item2``.

    With ``by`` columns the job runs independently within each of their
    values (for example per calendar quarter) in one distributed plan; the
    ``by`` columns lead the result.

    Jobs that write their result as tab-separated text set
    ``plain_text_items``: an item of the support band with a tab or line
    break then raises an error before the pairing starts.
    """
    stats = item_pair_statistics(
        ratings, min_raters, max_raters, min_intersection, block_rows, by, plain_text_items
    )
    return score_pairs(stats, prior_count, prior_correlation, by)


def item_pair_statistics(
    ratings: DataFrame,
    min_raters: int | None = None,
    max_raters: int | None = None,
    min_intersection: int | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    by: tuple[str, ...] = (),
    plain_text_items: bool = False,
) -> DataFrame:
    """Pair statistics of the items inside the support band, above the overlap floor."""
    ratings = ratings.select(
        *by, "user_id", F.col("item").cast("string").alias("item"), "rating"
    )
    totals = banded_totals(ratings, min_raters, max_raters, by, min_intersection, plain_text_items)
    return pair_statistics_from_totals(totals, block_rows, by, min_intersection)


TARGETS_BROADCAST_ROWS = 100_000


def target_pair_statistics(
    ratings: DataFrame,
    targets: DataFrame,
    min_raters: int | None = None,
    max_raters: int | None = None,
    min_intersection: int | None = None,
) -> DataFrame:
    """Pair statistics of only the pairs that contain one of ``targets``.

    ``targets`` is a table of item keys (column ``item``); it is broadcast
    when it has at most ``TARGETS_BROADCAST_ROWS`` rows. Only the target items' raters
    are paired, each with their own other items, so the work grows with
    those raters' activity instead of with all pairs. Results equal the
    matching rows of :func:`item_pair_statistics`.
    """
    ratings = ratings.select("user_id", F.col("item").cast("string").alias("item"), "rating")
    totals = banded_totals(ratings, min_raters, max_raters)
    wanted = broadcast_if_small(
        targets.select("item").distinct().withColumn("_target", F.lit(True)), TARGETS_BROADCAST_ROWS
    )
    marked = totals.join(wanted, "item", "left").withColumn("_target", F.coalesce("_target", F.lit(False)))
    own = marked.where(F.col("_target"))
    raters = own.select("user_id").distinct()
    theirs = marked.join(raters, "user_id", "left_semi")
    a = own.select("user_id", F.col("item").alias("t_item"), "n", "s", "ss", F.col("num_raters").alias("t_raters"))
    b = theirs.select(
        "user_id", F.col("item").alias("o_item"), F.col("n").alias("o_n"), F.col("s").alias("o_s"),
        F.col("ss").alias("o_ss"), F.col("num_raters").alias("o_raters"), F.col("_target").alias("o_target"),
    )
    joined = a.join(b, "user_id").where(
        (F.col("t_item") != F.col("o_item")) & (~F.col("o_target") | (F.col("t_item") < F.col("o_item")))
    )
    first = F.col("t_item") < F.col("o_item")

    def side(target_value: str, other_value: str, target_first: bool):
        return F.when(first if target_first else ~first, F.col(target_value)).otherwise(F.col(other_value))

    x_n, y_n = side("n", "o_n", True), side("o_n", "n", True)
    x_s, y_s = side("s", "o_s", True), side("o_s", "s", True)
    x_ss, y_ss = side("ss", "o_ss", True), side("o_ss", "ss", True)
    stats = joined.groupBy(
        F.least("t_item", "o_item").alias("item"), F.greatest("t_item", "o_item").alias("item2")
    ).agg(
        F.sum(F.col("n") * F.col("o_n")).alias("size"),
        F.sum(F.col("s") * F.col("o_s")).alias("dot_product"),
        F.sum(x_s * y_n).alias("rating_sum"),
        F.sum(y_s * x_n).alias("rating2_sum"),
        F.sum(x_ss * y_n).alias("rating_norm_sq"),
        F.sum(y_ss * x_n).alias("rating2_norm_sq"),
        F.max(side("t_raters", "o_raters", True)).alias("num_raters"),
        F.max(side("o_raters", "t_raters", True)).alias("num_raters2"),
    )
    return overlap_floor(stats, min_intersection)
