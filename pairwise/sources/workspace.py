"""Where jobs keep their outputs, stores and checkpoints.

Everything a job writes for itself goes below the shared folder that the
cluster names in ``spark.checkpoint.dir``, so that it survives the loss of
any executor and is visible to all of them. On a local session without that
setting a fresh temporary folder is taken and registered as the checkpoint
folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up once for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="pairwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_output_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's own output, below the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "pairwise", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the checkpoint folder."""
    return job_output_path(spark, *parts, uuid.uuid4().hex)


def published_place(spark: SparkSession) -> str:
    """Where jobs publish their results unless their caller names another place."""
    return job_output_path(spark, "published")


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the workspace and read it back.

    For intermediate results that several later steps read: each of them then
    scans only the columns it needs instead of repeating the work.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder.

    Iterative jobs call this each pass so that plans and recomputation after
    an executor loss do not grow with the number of passes.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
