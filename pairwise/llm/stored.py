"""Intermediate results as Parquet tables in the cluster's shared folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pairwise.sources.workspace import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, size: int = 16 << 20) -> None:
    """Let this session hand Python tasks at most ``size`` bytes at a time.

    Texts differ in length by orders of magnitude, so a limit on rows alone
    does not bound a task's memory.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()).groups()
    if not 0 < int(number) << 10 * " kmgtp".index(unit or " ") <= size:
        spark.conf.set(key, str(size))
