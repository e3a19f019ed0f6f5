"""Jobs over a shop's orders: tables ``orders`` (o_orderkey, o_custkey) and
``lineitem`` (l_orderkey, l_partkey)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.functions.measures import rank_key
from pairwise.operators.ranking import both_directions, top_k_per_group
from pairwise.operators.ratings import distinct_ratings
from pairwise.operators.similarity import item_similarities
from pairwise.sources.tables import load_table

# Thresholds (min_raters, max_raters, min_intersection): buyers stand for raters.
PURCHASE_THRESHOLDS = (2, 1000, 2)


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, part, 1): what a customer bought, however often, as implicit ratings."""
    lines = load_table(spark, tables_dir, "lineitem").where("l_partkey IS NOT NULL")
    orders = load_table(spark, tables_dir, "orders").where("o_custkey IS NOT NULL")
    bought = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return distinct_ratings(
        bought.select(F.col("o_custkey").alias("user_id"), F.col("l_partkey").alias("item"), F.lit(1.0).alias("rating"))
    )


def parts_also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every part, the ten parts whose buyers overlap most with its own, by Jaccard similarity (2 / 1000 / 2)."""
    sims = item_similarities(purchases(spark, tables_dir), *PURCHASE_THRESHOLDS)
    pairs = both_directions(sims, "jaccard_similarity").select(
        F.col("item").cast("long").alias("part"), F.col("neighbor").cast("long").alias("neighbor"), "score", "size"
    )
    ranked = top_k_per_group(pairs, ["part"], [rank_key("score").desc(), F.col("neighbor").asc()], 10)
    return ranked.select("part", "rank", "neighbor", "score", "size")
