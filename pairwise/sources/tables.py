"""Parquet tables by name.

A job reads its inputs from one folder that holds one ``<name>.parquet``
per table. Only the columns a query uses are selected afterwards, so the
Parquet scan prunes the rest and receives pushed-down filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
