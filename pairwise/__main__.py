"""Run the similarity job: ``spark-submit -m pairwise --input ratings.tsv --output out/``.

Options: ``--preset`` (default, movies, books, songs, reviews, checkins),
``--posts`` to read a Parquet table of posts (user_id, text) and extract
the preset's post format instead of reading a ratings TSV, and
``--ratings-output`` for the check-in job's side output of visits.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pairwise.plans.jobs import PRESETS, posts_to_ratings, run_similarity_job


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pairwise")
    parser.add_argument("--input", required=True, help="ratings TSV, or a posts Parquet table with --posts")
    parser.add_argument("--output", required=True, help="folder for the tab-separated result")
    parser.add_argument("--preset", default="default", choices=sorted(PRESETS))
    parser.add_argument("--posts", action="store_true", help="extract ratings from posts")
    parser.add_argument("--ratings-output", default=None, help="side output of extracted check-ins")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pairwise-{args.preset}").getOrCreate()
    ratings = args.input
    if args.posts:
        ratings = posts_to_ratings(spark.read.parquet(args.input), args.preset, args.ratings_output)
    run_similarity_job(spark, ratings, args.output, args.preset)


if __name__ == "__main__":
    main()
