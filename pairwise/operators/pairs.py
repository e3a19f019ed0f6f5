"""Co-rating pairs and per-pair statistics.

Two items form a pair when one user rated both. For each user, every two
rating rows with ``item < item2`` (binary string order) are one co-rating
``(x, y)``; a user with p rows for one item and q for the other gives p*q.

How the work is laid out on the cluster:

0. **Leave out what cannot pass.** An upper bound of each item's overlap,
   from one grouped sum, keeps items below the overlap floor out of the join.

1. **Pre-aggregate per (user, item).** The pair sums are additive, so the
   p*q co-ratings of two row groups reduce to products of per-group totals
   (count, sum, sum of squares). Repeated rows and re-ratings collapse
   before the self-join, and a promotion account that rates the same songs
   thousands of times costs one row per song.

2. **Split heavy users into blocks.** The self-join emits d(d-1)/2 rows for
   a user with d items, so one very active user would put a quadratic
   amount of work into one task. Each user with more than ``block_rows``
   items is split into ``ceil(d / block_rows)`` blocks by a hash of the
   item; every block pair becomes its own join key ``(user, lo, hi)``, and a
   row is copied once per block pair it belongs to. All pairs are still
   produced exactly once, but no task handles more than two blocks of one
   user. Light users keep a single key and are not copied.

3. **Partition the pairing by its join key, not by input size.** The
   blocked rows are hash-partitioned once on ``(user, lo, hi)`` into as
   many tasks as the exact pair count calls for (about ten million pair
   rows each, at least two tasks per core), and both sides of the sort-merge
   self-join read that one exchange. The join's output is quadratic in its
   input, so adaptive coalescing by input bytes would put it on too few
   tasks, and broadcasting one side would recompute the whole input chain.

4. **Aggregate per pair** with partial aggregation before the shuffle. Above
   ``MOST_JOINED_PAIRS`` pairs, that shuffle would dwarf the ratings, and steps 2
   to 4 give way to :mod:`pairwise.operators.tiles`, which moves no pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwise.operators.tiles import tiled_pair_sums
from pairwise.sources.workspace import saved_table

# Items of one user handled by one join key before the user is split.
DEFAULT_BLOCK_ROWS = 1024
# Pairs whose sums are shuffled; more are added up tile by tile.
MOST_JOINED_PAIRS = 10_000_000
# What a field of tab-separated text cannot hold.
BREAKS_TEXT = "[\t\r\n]"
# The table of heavy users is broadcast only below this many rows.
HEAVY_USERS_BROADCAST_ROWS = 1_000_000

PAIR_STAT_COLUMNS = (
    "item",
    "item2",
    "size",
    "dot_product",
    "rating_sum",
    "rating2_sum",
    "rating_norm_sq",
    "rating2_norm_sq",
    "num_raters",
    "num_raters2",
)


def user_item_totals(
    ratings: DataFrame, payload: tuple[str, ...] = ("num_raters",), by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (user, item): row count ``n``, ``s`` = sum, ``ss`` = sum of squares.

    ``payload`` columns must be functionally dependent on the item (such as
    its rater count); they are carried along.
    """
    payload = tuple(c for c in payload if c in ratings.columns)
    r = F.col("rating")
    return ratings.groupBy(*by, "user_id", "item", *payload).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(r).alias("s"),
        F.sum(r * r).alias("ss"),
    )


def _with_blocks(
    rows: DataFrame, block_rows: int, order_key: Column, user: list[str], weight: str | None = None
) -> tuple[DataFrame, int]:
    """Attach the join key ``(_lo, _hi)`` and the row's own block ``_blk``.

    Rows of users with at most ``block_rows`` rows get the single key (0, 0).
    Also returns how many pairs the self-join will produce, sum d(d-1)/2
    over users with d rows, from the same small job that counts the heavy
    users (whose table is broadcast only up to a bounded size). With a
    ``weight`` column, a row counts as that many rows.
    """
    degree = rows.groupBy(*user).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_deg"))
    d = F.col("_deg")
    summary = degree.agg(
        F.count(F.when(d > F.lit(block_rows), 1)).alias("heavy"),
        F.sum(d * (d - 1) / 2).alias("pairs"),
    ).first()
    heavy = degree.where(d > F.lit(block_rows)).select(
        *user, F.ceil(d / F.lit(block_rows)).cast("int").alias("_blocks")
    )
    if summary["heavy"] <= HEAVY_USERS_BROADCAST_ROWS:
        heavy = F.broadcast(heavy)
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    with_blk = rows.join(heavy, user, "left").withColumn(
        "_blk", F.pmod(F.xxhash64(order_key), blocks).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")
    blocked = (
        with_blk.select("*", other)
        .withColumn("_lo", F.least("_blk", "_other"))
        .withColumn("_hi", F.greatest("_blk", "_other"))
        .drop("_other", "_blocks")
    )
    return blocked, int(summary["pairs"] or 0)


# Pair rows one task of the self-join should produce and pre-aggregate.
PAIRS_PER_TASK = 10_000_000
# Above this many tasks each one gets more work, so that scheduling stays cheap.
MOST_PAIRING_TASKS = 20_000


def pairing_partitions(spark, expected_pairs: int = 0) -> int:
    """Tasks for the self-join: enough for ``PAIRS_PER_TASK`` pair rows each,
    at least two per core, and at least the shuffle partition count. The pair
    count alone never asks for more than ``MOST_PAIRING_TASKS``."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_work = min(-(-expected_pairs // PAIRS_PER_TASK), MOST_PAIRING_TASKS)
    return max(configured, 2 * spark.sparkContext.defaultParallelism, by_work)


def self_pairs(
    rows: DataFrame,
    left_cols: dict[str, str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    by: tuple[str, ...] = (),
    keep_user: bool = False,
) -> DataFrame:
    """Join every two rows of one user with ``item < item2``.

    ``rows`` has ``user_id``, ``item`` and the columns named in ``left_cols``;
    the result has ``item``, ``item2`` and, for each ``c -> c2`` in
    ``left_cols``, both ``c`` (from the item row) and ``c2`` (from the item2
    row). Heavy users are split as described in the module docstring.
    Rows pair only within equal values of the ``by`` columns, which are kept.
    """
    blocks = _with_blocks(rows, block_rows, F.col("item"), [*by, "user_id"])
    return _joined_pairs(*blocks, left_cols, by, keep_user)


def _joined_pairs(
    blocked: DataFrame, expected_pairs: int, left_cols: dict[str, str], by: tuple[str, ...] = (), keep_user: bool = False
) -> DataFrame:
    """:func:`self_pairs` of rows that have their join keys."""
    user = [*by, "user_id"]
    blocked = blocked.repartition(
        pairing_partitions(blocked.sparkSession, expected_pairs), *user, "_lo", "_hi"
    )
    cols = list(left_cols)
    a = blocked.select(*user, "_lo", "_hi", "_blk", "item", *cols)
    b = blocked.select(
        *[F.col(c).alias(f"_{c}2") for c in user],
        F.col("_lo").alias("_lo2"),
        F.col("_hi").alias("_hi2"),
        F.col("_blk").alias("_blk2"),
        F.col("item").alias("item2"),
        *[F.col(c).alias(c2) for c, c2 in left_cols.items()],
    )
    cond = F.lit(True)
    for c in user:
        cond = cond & (a[c] == b[f"_{c}2"])
    cond = (
        cond
        & (a["_lo"] == b["_lo2"])
        & (a["_hi"] == b["_hi2"])
        & (a["item"] < b["item2"])
        & ((a["_blk"] != b["_blk2"]) | (a["_lo"] == a["_hi"]))
    )
    user_out = [a["user_id"]] if keep_user else []
    return a.join(b.hint("merge"), cond, "inner").select(
        *[a[c] for c in by], *user_out, "item", "item2", *cols, *left_cols.values()
    )


def pairs_between_kinds(rows: DataFrame, kinds: tuple[str, ...], payload: str) -> DataFrame:
    """Join every two rows of one user whose ``kind`` differs; rows of one kind never meet.

    ``rows`` has ``user_id``, ``kind``, ``item`` and the ``payload`` column.
    The result has ``kind, item, <payload>`` of the row whose kind comes first
    in text order and ``kind2, item2, <payload>2`` of the other. Both kinds are
    part of the join key, so the join produces no pairs that a filter would have
    to remove. Heavy users are split as described in the module docstring.
    """
    blocked, expected_pairs = _with_blocks(rows, DEFAULT_BLOCK_ROWS, F.xxhash64("kind", "item"), ["user_id"])
    all_kinds = F.array(*[F.lit(k) for k in kinds])
    a = blocked.select("*", F.explode(F.filter(all_kinds, lambda k: k > F.col("kind"))).alias("kind2"))
    b = blocked.select(
        "user_id",
        "_lo",
        "_hi",
        F.col("_blk").alias("_blk2"),
        F.explode(F.filter(all_kinds, lambda k: k < F.col("kind"))).alias("kind"),
        F.col("kind").alias("kind2"),
        F.col("item").alias("item2"),
        F.col(payload).alias(f"{payload}2"),
    )
    key = ["user_id", "_lo", "_hi", "kind", "kind2"]
    tasks = pairing_partitions(rows.sparkSession, expected_pairs)
    joined = a.repartition(tasks, *key).join(b.repartition(tasks, *key).hint("merge"), key)
    return joined.where((F.col("_blk") != F.col("_blk2")) | (F.col("_lo") == F.col("_hi"))).select(
        "kind", "item", payload, "kind2", "item2", f"{payload}2"
    )


def pair_statistics(
    counted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Per pair: ``size``, ``dot_product``, both sums and squared norms, both rater counts.

    ``counted`` holds rating rows with ``num_raters``. The sums run over the
    pair's co-ratings only.
    """
    return pair_statistics_from_totals(user_item_totals(counted), block_rows)


def pair_statistics_from_totals(
    totals: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    by: tuple[str, ...] = (),
    min_intersection: int | None = None,
) -> DataFrame:
    """:func:`pair_statistics` from per-(user, item) totals with ``num_raters``.

    A user's p rows of one item and q rows of another contribute
    n = p*q, Sxy = s1*s2, Sx = s1*q, Sy = s2*p, Sxx = ss1*q, Syy = ss2*p.
    Pairs below the overlap floor are left out.
    """
    payload = {"n": "n2", "s": "s2", "ss": "ss2", "num_raters": "num_raters2"}
    blocks = _with_blocks(totals, block_rows, F.col("item"), [*by, "user_id"])
    if blocks[1] > MOST_JOINED_PAIRS:
        return tiled_pair_sums(totals, blocks[1], by, min_intersection or 1)
    pairs = _joined_pairs(*blocks, payload, by)
    n, n2 = F.col("n"), F.col("n2")
    sums = pairs.groupBy(*by, "item", "item2").agg(
        F.sum(n * n2).alias("size"),
        F.sum(F.col("s") * F.col("s2")).alias("dot_product"),
        F.sum(F.col("s") * n2).alias("rating_sum"),
        F.sum(F.col("s2") * n).alias("rating2_sum"),
        F.sum(F.col("ss") * n2).alias("rating_norm_sq"),
        F.sum(F.col("ss2") * n).alias("rating2_norm_sq"),
        F.max("num_raters").alias("num_raters"),
        F.max("num_raters2").alias("num_raters2"),
    )
    return overlap_floor(sums, min_intersection)


def banded_totals(
    ratings: DataFrame,
    min_raters: int | None = None,
    max_raters: int | None = None,
    by: tuple[str, ...] = (),
    min_intersection: int | None = None,
    plain_text_items: bool = False,
) -> DataFrame:
    """Per-(user, item) totals with ``num_raters``, for items inside the support band.

    The totals are saved once, because the rater counts, the search for heavy
    users and the pairing all read them; ``ratings`` itself is read once. The
    rater count of an item is its number of rating rows, the sum of ``n``.

    With ``min_intersection``, items that cannot share that many co-ratings
    with any other item are left out, so they are never paired: see
    :func:`most_co_ratings`. A floor no higher than ``min_raters`` is not worth
    that search, because the support band has removed such items. With
    ``plain_text_items``, an item of the band
    that tab-separated text cannot hold stops the job here, before any pairing.
    """
    totals = saved_table(user_item_totals(ratings, payload=(), by=by), "totals")
    if min_intersection is None or min_intersection <= (min_raters or 1):
        counts = totals.groupBy(*by, "item").agg(F.sum("n").alias("num_raters"))
    else:
        counts = most_co_ratings(totals, by)
    cond = F.lit(True)
    if min_raters is not None:
        cond = cond & (F.col("num_raters") >= F.lit(min_raters))
    if max_raters is not None:
        cond = cond & (F.col("num_raters") <= F.lit(max_raters))
    if plain_text_items:
        _refuse_broken_items(counts.where(cond))
    if "most_co_ratings" in counts.columns:
        cond = cond & (F.col("most_co_ratings") >= F.lit(min_intersection))
    return totals.join(counts.where(cond).drop("most_co_ratings"), [*by, "item"], "inner")


def most_co_ratings(totals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(item, num_raters, most_co_ratings)``: an upper bound of the item's overlap with any other.

    A user with n rows of the item and m rows of another adds n * m
    co-ratings to their pair. m is neither above the user's largest row count
    of any item nor above the rows that the user has of all other items, so
    the smaller of the two bounds it, also where ratings are repeated. Users
    who rated nothing else add nothing.
    """
    user = [*by, "user_id"]
    largest = totals.groupBy(*user).agg(F.max("n").alias("_largest"), F.sum("n").alias("_rows"))
    n = F.col("n")
    return totals.select(*user, "item", "n").join(largest, user).groupBy(*by, "item").agg(
        F.sum(n).alias("num_raters"),
        F.sum(n * F.least(F.col("_largest"), F.col("_rows") - n)).alias("most_co_ratings"),
    )


def _refuse_broken_items(items: DataFrame) -> None:
    broken = items.where(F.col("item").rlike(BREAKS_TEXT)).select("item").first()
    if broken is not None:
        raise ValueError(f"item {broken['item']!r} contains a tab or line break, so its pairs cannot be written as text")


def overlap_floor(stats: DataFrame, min_intersection: int | None) -> DataFrame:
    """Keep pairs with at least ``min_intersection`` co-ratings (``None``: all)."""
    if min_intersection is None:
        return stats
    return stats.where(F.col("size") >= F.lit(min_intersection))


# Most copies of one co-rating that two joined rows stand for.
EXPANSION_CHUNK = 100_000


def co_ratings(counted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every co-rating as its own row: ``item, rating, num_raters, item2, rating2, num_raters2``.

    The rows form a multiset. Identical (user, item, rating) rows are first
    counted; a pair of groups with p and q copies stands for p*q identical
    co-ratings. The task that joins two groups also expands them, so no
    co-rating is moved. For that, large groups are split into pieces, of which
    two make at most ``EXPANSION_CHUNK`` co-ratings, and users are split into
    blocks by their ratings instead of their groups.
    """
    piece = F.lit(max(1, math.isqrt(EXPANSION_CHUNK))).cast("long")
    grouped = counted.groupBy("user_id", "item", "rating", "num_raters").agg(F.count(F.lit(1)).alias("_copies"))
    last = F.floor((F.col("_copies") - 1) / piece).cast("long")
    pieces = grouped.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_k")).withColumn(
        "c", F.least(piece, F.col("_copies") - F.col("_k") * piece)
    )
    blocks = _with_blocks(pieces, block_rows, F.struct("item", "rating", "_k"), ["user_id"], "c")
    pairs = _joined_pairs(*blocks, {"rating": "rating2", "num_raters": "num_raters2", "c": "c2"})
    return pairs.select(
        "item", "rating", "num_raters", "item2", "rating2", "num_raters2",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("c") * F.col("c2"))).alias("_i"),
    ).drop("_i")


def user_pair_load(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct items and co-ratings added to the self-join.

    co_ratings = (ratings^2 - sum over items of rows^2) / 2, the number of
    pairs of the user's rows whose items differ.
    """
    totals = ratings.groupBy("user_id", "item").agg(F.count(F.lit(1)).alias("n"))
    return totals.groupBy("user_id").agg(
        F.sum("n").alias("ratings"),
        F.count(F.lit(1)).alias("items"),
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2)
        .cast("long")
        .alias("co_ratings"),
    )
