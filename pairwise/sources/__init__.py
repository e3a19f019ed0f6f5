"""Sources and sinks: Parquet tables, tab-separated ratings and results."""

from pairwise.sources.tables import load_table, POSTS_SCHEMA
from pairwise.sources.tsv import (
    parse_rating_lines,
    rejected_rating_lines,
    read_ratings_tsv,
    read_similarities_tsv,
    write_ratings_tsv,
    write_similarities_tsv,
)
from pairwise.sources.workspace import job_output_path

__all__ = [
    "POSTS_SCHEMA",
    "job_output_path",
    "load_table",
    "parse_rating_lines",
    "read_ratings_tsv",
    "read_similarities_tsv",
    "rejected_rating_lines",
    "write_ratings_tsv",
    "write_similarities_tsv",
]
