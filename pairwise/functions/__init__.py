"""Column expressions shared by the operators."""

from pairwise.functions.measures import (
    cosine_similarity,
    jaccard_similarity,
    pearson_correlation,
    rank_key,
    regularized_correlation,
)
from pairwise.functions.text import (
    CHECKIN_PATTERN_TEMPLATE,
    REVIEW_PATTERN,
    SONG_PATTERN,
    SONG_TAG,
    checkin_pattern,
    utf16_length,
)

__all__ = [
    "CHECKIN_PATTERN_TEMPLATE",
    "REVIEW_PATTERN",
    "SONG_PATTERN",
    "SONG_TAG",
    "checkin_pattern",
    "cosine_similarity",
    "jaccard_similarity",
    "pearson_correlation",
    "rank_key",
    "regularized_correlation",
    "utf16_length",
]
