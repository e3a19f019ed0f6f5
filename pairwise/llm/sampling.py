"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text: a fixed split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def sample_by_class(rows: DataFrame, label: str, id_column: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label at most, chosen by a hash of the id.

    Each label is ranked in parts of up to 1000 rows, so that a common one is
    spread over tasks, and only ids and labels are ranked: each task keeps its
    own best rows of a part before the exchange. The chosen ids are joined back.
    """
    parts = -(-per_class // 1000)
    ranked = (
        rows.select(F.col(id_column).alias("_id"), F.col(label).alias("_label"))
        .withColumn("_hash", F.xxhash64("_id"))
        .withColumn("_part", F.pmod("_hash", F.lit(parts)))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_label", "_part").orderBy("_hash", "_id")))
    )
    chosen = ranked.filter(F.col("_rank") <= per_class // parts).select("_id").distinct()
    return rows.join(F.broadcast(chosen), F.col(id_column) == F.col("_id"), "left_semi")
