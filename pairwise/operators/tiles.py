"""Pair sums of large inputs, computed tile by tile.

Users with many items make far more pairs than ratings. To add the pairs up by
a shuffle, each one would have to be moved. Here the ratings are moved instead.
The catalog is dealt into parts, and every two parts are one tile of the table
of all pairs. A user's ratings in two parts go to that tile, once for all pairs
they make, and the tile's task alone adds up all of its pairs.

So a rating is moved once per part in which its user has ratings, however many
pairs it is in. A task walks through its tile item by item and holds about
``PAIRS_AT_ONCE`` pairs at a time, so tiles can be large, which keeps them few
and the ratings' copies too. Nothing is spilled. Results come out sorted by item,
so columnar files of them are small as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwise.operators.joins import broadcast_if_small
from pairwise.sources.workspace import saved_table

#: Co-rating pairs that one tile should add up.
PAIRS_PER_TILE = 64_000_000
#: Pairs that a task expands at once.
PAIRS_AT_ONCE = 1_000_000
#: A table of item names is broadcast only up to this many rows.
NAMES_BROADCAST_ROWS = 2_000_000
#: The sums of a pair, in the order in which tiles return them.
SUMS = ("size", "dot_product", "rating_sum", "rating2_sum", "rating_norm_sq", "rating2_norm_sq")


def tile_side(tiles: float) -> int:
    """Parts of the catalog that make at least ``tiles`` tiles."""
    return max(1, math.ceil(math.sqrt(2 * tiles + 0.25) - 0.5))


def tiled_pair_sums(totals: DataFrame, pairs: int, by: tuple[str, ...] = (), least: int = 1) -> DataFrame:
    """Pair statistics from per-(user, item) totals with ``num_raters``.

    ``pairs`` is the number of pairs that the users' items make. Each user's
    items are gathered in one row, which is small next to the pairs they make.
    Pairs with fewer than ``least`` co-ratings are left out by the task that
    adds them up.
    """
    spark = totals.sparkSession
    cores = spark.sparkContext.defaultParallelism
    side = tile_side(max(pairs / PAIRS_PER_TILE, 2 * cores))
    items = saved_table(
        totals.groupBy(*by, "item")
        .agg(F.max("num_raters").alias("num_raters"))
        .withColumn("row", F.monotonically_increasing_id()),
        "items",
    )
    # Small numbers take less room: count on in steps of the number of partitions.
    partition = F.shiftright("row", 33)
    step = (items.agg(F.max(partition)).first()[0] or 0) + 1
    items = items.withColumn("id", F.col("row").bitwiseAND((1 << 33) - 1) * F.lit(step) + partition).drop("row")
    part = F.pmod("id", F.lit(side)).cast("int").alias("part")
    place = F.floor((F.col("id") - F.col("part")) / side).cast("int").alias("place")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), side * (side + 1) // 2)
    repeated = F.exists("rows.n", lambda n: n > 1)
    users = (
        totals.join(items.drop("num_raters"), [*by, "item"])
        .select("*", part)
        .select(*by, "user_id", "part", F.struct(place, "n", "s", "ss").alias("row"))
        .repartition(tasks, *by, "user_id")
        .groupBy(*by, "user_id", "part")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        # Where every item has one rating, its count and square need not be sent.
        .select(*by, "user_id", F.struct(
            "part", F.col("rows.place").alias("place"), F.col("rows.s").alias("s"),
            F.when(repeated, F.col("rows.n")).alias("n"), F.when(repeated, F.col("rows.ss")).alias("ss"),
        ).alias("part"))
        .groupBy(*by, "user_id")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
    )
    a, b = F.col("a.part"), F.col("b.part")
    tiles = (
        users.select("parts", F.posexplode("parts").alias("i", "a"))
        .select("a", F.explode(F.slice("parts", F.col("i") + 1, F.size("parts"))).alias("b"))
        .select(
            a.alias("part"), b.alias("part2"), *[F.col(f"a.{c}").alias(c) for c in _LISTS],
            *[F.when(a != b, F.col(f"b.{c}")).alias(f"{c}2") for c in _LISTS],
        )
        .repartitionById(side * (side + 1) // 2, (F.shiftright(F.col("part2") * (F.col("part2") + 1), 1) + F.col("part")).cast("int"))
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := list(batches)) else None
        if table is None or not table.num_rows:
            return
        tile = table["part"].to_numpy() * side + table["part2"].to_numpy()
        for t in np.unique(tile).tolist():
            own = table if (tile == t).all() else table.filter(pa.array(tile == t))
            one = _ratings(own, "")
            for key, key2, sums in _pair_sums(one, one if t // side == t % side else _ratings(own, "2"), t // side == t % side):
                enough = sums[0] >= least
                yield pa.record_batch(
                    [x[enough] for x in (key * side + t // side, key2 * side + t % side, *sums)], ["id", "id2", *SUMS]
                )

    sums = tiles.mapInArrow(add_up, "id long, id2 long, size long, " + ", ".join(f"{c} double" for c in SUMS[1:]))
    names = broadcast_if_small(items, NAMES_BROADCAST_ROWS)
    names2 = broadcast_if_small(items.select(*[F.col(c).alias(f"{c}2") for c in ("id", "item", "num_raters")]), NAMES_BROADCAST_ROWS)
    # Ids follow no order, so the two sides change places where the names call for it.
    ordered = F.col("item") < F.col("item2")

    def sides(c: str, c2: str) -> list:
        return [F.when(ordered, F.col(c)).otherwise(F.col(c2)).alias(c), F.when(ordered, F.col(c2)).otherwise(F.col(c)).alias(c2)]

    return sums.join(names, "id").join(names2, "id2").select(
        *by, *sides("item", "item2"), "size", "dot_product", *sides("rating_sum", "rating2_sum"),
        *sides("rating_norm_sq", "rating2_norm_sq"), *sides("num_raters", "num_raters2"),
    )


_LISTS = ("place", "s", "n", "ss")


def _ratings(table: pa.Table, suffix: str) -> tuple[np.ndarray, ...]:
    """Items per user, and each item's place, count, sum and sum of squares."""

    def lists(name: str) -> tuple[np.ndarray, np.ndarray]:
        chunks = table[name + suffix].chunks
        sizes = np.concatenate([c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for c in chunks])
        return sizes, np.concatenate([c.flatten().to_numpy() for c in chunks])

    sizes, place = lists("place")
    s = lists("s")[1]
    repeated, counts = lists("n")
    at = np.repeat(repeated > 0, sizes)
    n, ss = np.ones(len(s), np.int64), s * s
    n[at], ss[at] = counts, lists("ss")[1]
    return sizes, place.astype(np.int64), n, s, ss


def _pair_sums(one: tuple[np.ndarray, ...], two: tuple[np.ndarray, ...], same: bool) -> Iterator[tuple]:
    """Places and sums of all pairs between two parts, sorted by place.

    Of one part with itself, each item meets the later ones of its user.
    """
    (sizes, place, n, s, ss), (sizes2, place2, n2, s2, ss2) = one, two
    end = np.repeat(np.cumsum(sizes2), sizes)
    begin = np.arange(1, len(place) + 1) if same else end - np.repeat(sizes2, sizes)
    order = np.argsort(place, kind="stable")
    upto = np.cumsum((end - begin)[order])
    width = int(place2.max()) + 1
    low, left = 0, None
    while low < len(order):
        high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + PAIRS_AT_ONCE, side="right")))
        x = order[low:high]
        counts = end[x] - begin[x]
        y = np.repeat(begin[x] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        x = np.repeat(x, counts)
        key = place[x] * width + place2[y]
        xn, xs, yn, ys = n[x], s[x], n2[y], s2[y]
        sums = [xn * yn, xs * ys, xs * yn, ys * xn, ss[x] * yn, ss2[y] * xn]
        if left is not None:
            key, sums = np.concatenate([left[0], key]), [np.concatenate(v) for v in zip(left[1], sums)]
        by_key = np.argsort(key)
        key = key[by_key]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        if len(first):
            key, sums = key[first], [np.add.reduceat(v[by_key], first) for v in sums]
        # An item whose users go on in the next round waits for them.
        done = np.searchsorted(key, place[order[high]] * width) if high < len(order) else len(key)
        yield key[:done] // width, key[:done] % width, [v[:done] for v in sums]
        low, left = high, (key[done:], [v[done:] for v in sums])
