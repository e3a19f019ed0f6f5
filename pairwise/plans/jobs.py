"""The similarity job on any ratings input, with the presets of the known datasets.

``run_similarity_job`` reads ratings (a headerless TSV folder or file, or a
DataFrame), scores item pairs under a preset's thresholds and writes the
nine result columns as tab-separated text. It is what ``python -m pairwise``
runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairwise.operators.posts import extract_checkins, extract_review_ratings, extract_song_ratings
from pairwise.operators.ratings import as_ratings, distinct_ratings
from pairwise.operators.similarity import item_similarities
from pairwise.sources.tsv import read_ratings_tsv, read_similarities_tsv, write_ratings_tsv, write_similarities_tsv


@dataclass(frozen=True)
class Preset:
    """Thresholds of a dataset: support band and overlap floor (``None`` disables)."""

    min_raters: int | None
    max_raters: int | None
    min_intersection: int | None
    prior_count: float = 10.0
    prior_correlation: float = 0.0


PRESETS = {
    "default": Preset(3, 10000, 50),
    "movies": Preset(None, None, None),
    "books": Preset(2, 1000, 2),
    "songs": Preset(2, 1000, 5),
    "reviews": Preset(2, 1000, 2),
    "checkins": Preset(2, 1000, 2),
}


def score(ratings: DataFrame, preset: Preset) -> DataFrame:
    return item_similarities(
        ratings,
        preset.min_raters,
        preset.max_raters,
        preset.min_intersection,
        preset.prior_count,
        preset.prior_correlation,
    )


def run_similarity_job(
    spark: SparkSession, ratings: DataFrame | str, output_path: str, preset: str | Preset = "default"
) -> DataFrame:
    """Score ``ratings`` and write the result to ``output_path``; returns it as written."""
    p = PRESETS[preset] if isinstance(preset, str) else preset
    df = read_ratings_tsv(spark, ratings) if isinstance(ratings, str) else as_ratings(ratings)
    write_similarities_tsv(score(df, p), output_path)
    return read_similarities_tsv(spark, output_path)


def posts_to_ratings(posts: DataFrame, kind: str, side_output: str | None = None) -> DataFrame:
    """Ratings of one post format: ``songs`` (every match), ``reviews`` or
    ``checkins`` (distinct triples). Check-ins can be saved as a side output."""
    if kind == "songs":
        return extract_song_ratings(posts)
    if kind == "reviews":
        return distinct_ratings(extract_review_ratings(posts))
    if kind == "checkins":
        visits = distinct_ratings(extract_checkins(posts))
        if side_output is not None:
            write_ratings_tsv(visits, side_output)
        return visits
    raise ValueError(f"unknown post format {kind!r}")
