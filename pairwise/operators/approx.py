"""Approximate operators: heavy hitters and similar-set search.

Heavy hitters are counted by one mergeable sketch, with a known error. The
similar-set search finds candidates by hashing and settles them exactly, so
what it returns is exact and only what it might miss is approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Counters of the frequent-items sketch; its counts are off by at most 3.5 / SKETCH_ITEMS of all rows.
SKETCH_ITEMS = 8192


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """``(col, count)`` for values holding at least ``min_share`` of the rows, with approximate counts.

    Rows are read once: every task keeps one sketch of at most
    ``SKETCH_ITEMS`` counters, and the sketches are merged. Counts are off by
    at most 0.05% of all rows, so values within that distance below
    ``min_share`` may be returned too, but none above it is missed.
    """
    error = 3.5 / SKETCH_ITEMS
    most = int(1 / (min_share - error)) + 1
    found = df.agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {SKETCH_ITEMS})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return found.select("total", F.inline("top")).where(
        F.col("count") >= F.lit(min_share - error) * F.col("total")
    ).select(F.col("item").alias(col), "count")


# MinHash banding: BANDS bands of ROWS hashes. A pair with set Jaccard J
# becomes a candidate with probability 1 - (1 - J^ROWS)^BANDS: about 0.995
# at J = 0.5 and 0.04 at J = 0.1.
BANDS = 40
ROWS = 3


def minhash_signatures(members: DataFrame, hashes: int) -> DataFrame:
    """``(set_id, i, h)``: the minimum of hash function i over each set's members."""
    i = F.explode(F.sequence(F.lit(0), F.lit(hashes - 1))).alias("i")
    return (
        members.select("set_id", "member", i)
        .groupBy("set_id", "i")
        .agg(F.min(F.xxhash64(F.col("member").cast("string"), F.col("i"))).alias("h"))
    )


def similar_sets(
    members: DataFrame, min_jaccard: float, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``(set_id, set_id2, jaccard_estimate)`` for set pairs with Jaccard >= ``min_jaccard``.

    ``members`` holds distinct ``(set_id, member)`` rows. Sets that agree on
    all hashes of at least one band become candidates without comparing all
    pairs; each candidate's Jaccard is then computed from the two member
    lists, so no returned pair falls below ``min_jaccard``.
    """
    sig = minhash_signatures(members, bands * rows)
    band_keys = sig.groupBy("set_id", F.floor(F.col("i") / rows).alias("band")).agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "h")))).alias("key")
    )
    other = band_keys.select(
        F.col("set_id").alias("set_id2"), F.col("band").alias("band2"), F.col("key").alias("key2")
    )
    candidates = (
        band_keys.join(
            other,
            (F.col("band") == F.col("band2"))
            & (F.col("key") == F.col("key2"))
            & (F.col("set_id") < F.col("set_id2")),
        )
        .select("set_id", "set_id2")
        .distinct()
    )
    sizes = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    members2 = members.select(F.col("set_id").alias("set_id2"), "member")
    overlap = (
        candidates.join(members, "set_id")
        .join(members2, ["set_id2", "member"])
        .groupBy("set_id", "set_id2")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    sizes2 = sizes.select(F.col("set_id").alias("set_id2"), F.col("n").alias("n2"))
    scored = overlap.join(sizes, "set_id").join(sizes2, "set_id2").select(
        "set_id",
        "set_id2",
        (F.col("common") / (F.col("n") + F.col("n2") - F.col("common"))).alias("jaccard_estimate"),
    )
    return scored.where(F.col("jaccard_estimate") >= F.lit(min_jaccard))
