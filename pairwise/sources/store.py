"""A stored table that is replaced or extended without ever being half written.

A store is a folder that its owner names once. Each commit writes its data
into a new subfolder and then a small marker, a one-line JSON text table that
lists, for every part of the store, the subfolders that now make it up:

* **replace** a part: readers switch from the old rows to the new ones when the
  marker appears, so the earlier result stays readable until the new one is
  complete;
* **add** to a part: only the new rows are written, and readers get them
  together with all earlier ones. Tables that grow by merging batches keep
  their changes this way and are compacted now and then.

A commit that fails halfway leaves no marker, so nobody reads its data.
Nothing is deleted: replaced subfolders remain until the owner of the folder
clears them. One writer per store is assumed.

Everything goes through Spark's own readers and writers, so the store can
live on any file system the cluster uses.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_committed"


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _read_parquet(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.parquet(*paths)


class VersionedStore:
    """Named parts under one folder; Parquet unless another writer and reader are given."""

    def __init__(
        self,
        path: str,
        write: Callable[[DataFrame, str], None] = _write_parquet,
        read: Callable[[SparkSession, list[str]], DataFrame] = _read_parquet,
    ):
        self.path = path.rstrip("/")
        self._write = write
        self._read = read

    def _latest(self, spark: SparkSession) -> dict | None:
        try:
            lines = spark.read.text(f"{self.path}/v*/{_MARKER}").select(F.col("value")).collect()
        except AnalysisException:
            return None
        markers = [json.loads(r.value) for r in lines]
        return max(markers, key=lambda m: m["version"]) if markers else None

    def latest_version(self, spark: SparkSession) -> int | None:
        latest = self._latest(spark)
        return None if latest is None else latest["version"]

    def meta(self, spark: SparkSession) -> dict:
        latest = self._latest(spark)
        return {} if latest is None else latest["meta"]

    def folders(self, spark: SparkSession, part: str) -> list[str]:
        """The subfolders that make up ``part`` now, oldest first."""
        latest = self._latest(spark)
        return [] if latest is None else latest["parts"].get(part, [])

    def read(self, spark: SparkSession, part: str) -> DataFrame | None:
        folders = self.folders(spark, part)
        return self._read(spark, folders) if folders else None

    def commit(
        self,
        spark: SparkSession,
        replace: dict[str, DataFrame] | None = None,
        add: dict[str, DataFrame] | None = None,
        meta: dict | None = None,
    ) -> int:
        """Write the given parts, then the marker that makes them current.

        Parts that are not named stay as they are, and so does ``meta`` when
        none is given. Returns the new version number.
        """
        latest = self._latest(spark) or {"version": 0, "parts": {}, "meta": {}}
        version = latest["version"] + 1
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        parts = dict(latest["parts"])
        for name, df in (replace or {}).items():
            self._write(df, f"{folder}/{name}")
            parts[name] = [f"{folder}/{name}"]
        for name, df in (add or {}).items():
            self._write(df, f"{folder}/{name}")
            parts[name] = [*parts.get(name, []), f"{folder}/{name}"]
        marker = {"version": version, "parts": parts, "meta": latest["meta"] if meta is None else meta}
        spark.createDataFrame([(json.dumps(marker),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{folder}/{_MARKER}")
        return version
