"""Similarity results in a lasting place that downstream readers know.

The place is a folder named once by its owner. Every source of similarities
(movies, books, ...) has its own result in it, as tab-separated text without a
header or quoting, in gzip files, as all pairs of a large catalog name each
item many times over. Publishing a result again replaces that source's earlier one
and touches no other: readers find the earlier result until the new one is
complete. See :mod:`pairwise.sources.store` for the layout of the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pairwise.sources.store import VersionedStore
from pairwise.sources.tsv import SIMILARITY_COLUMNS, read_similarities_tsv, write_similarities_tsv

_PART = "similarities"


def _write(sims: DataFrame, path: str) -> None:
    write_similarities_tsv(sims, path, compression="gzip")


def _store(place: str, source: str) -> VersionedStore:
    return VersionedStore(os.path.join(place, source), _write, read_similarities_tsv)


def publish_similarities(spark: SparkSession, place: str, source: str, sims: DataFrame) -> DataFrame:
    """Make ``sims`` the current result of ``source``; returns it as readers find it."""
    _store(place, source).commit(spark, replace={_PART: sims})
    return published_similarities(spark, place, source, sims.columns)


def published_similarities(
    spark: SparkSession, place: str, source: str, names: tuple[str, ...] = SIMILARITY_COLUMNS
) -> DataFrame | None:
    """The current result of ``source``, or None when nothing has been published yet."""
    found = _store(place, source).read(spark, _PART)
    return None if found is None else found.toDF(*names)


def published_folder(spark: SparkSession, place: str, source: str) -> str | None:
    """The folder of text files that holds the current result, for readers without this library."""
    folders = _store(place, source).folders(spark, _PART)
    return folders[0] if folders else None
