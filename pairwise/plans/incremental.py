"""Movie pair statistics kept up to date by merging days of new ratings.

Valid ratings are grouped by the UTC day of ``rated_at``. A merge takes the
days after the last merged day (up to a limit), adds each day's own changes to
the stored ones and records the last day it merged, so rerunning a day that
was already merged changes nothing and a failed merge leaves the previous
version in place. A daily scheduler merges one day at a time; a backfill
finds the changes of many days in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.functions.time import utc_day
from pairwise.operators.incremental import PairStatsStore
from pairwise.operators.pairs import PAIR_STAT_COLUMNS
from pairwise.operators.similarity import item_pair_statistics
from pairwise.plans.movies import load_movie_ratings
from pairwise.sources.workspace import fresh_path

BACKFILL_DAYS_PER_MERGE = 3660


def merge_pending_days(
    spark: SparkSession,
    store: PairStatsStore,
    ratings: DataFrame,
    through_day: dt.date | None = None,
    days_per_merge: int = 1,
) -> list[dt.date]:
    """Merge every day after the store's last merged day, ``days_per_merge`` at a time.

    ``ratings`` holds exactly the columns of valid ``(user_id, item, rating, day)`` rows. Returns
    the last day of each merge that ran.
    """
    last = store.meta(spark).get("last_day")
    pending = ratings
    if last is not None:
        pending = pending.where(F.col("day") > F.lit(dt.date.fromisoformat(last)))
    if through_day is not None:
        pending = pending.where(F.col("day") <= F.lit(through_day))
    span = pending.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    merged: list[dt.date] = []
    if span["lo"] is None:
        return merged
    start = span["lo"]
    while start <= span["hi"]:
        end = min(start + dt.timedelta(days=days_per_merge - 1), span["hi"])
        batch = pending.where(F.col("day").between(F.lit(start), F.lit(end)))
        store.merge(spark, batch, {"last_day": end.isoformat()})
        merged.append(end)
        start = end + dt.timedelta(days=1)
    return merged


def dated_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = load_movie_ratings(spark, tables_dir, keep=("rated_at",))
    return ratings.select("user_id", "item", "rating", utc_day("rated_at").alias("day"))


# Days at the end of the history that are merged one at a time, as a daily
# schedule would after the backfill.
DAILY_TAIL_DAYS = 3


def incremental_movie_pair_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a new store, merge the last days one by one, read the statistics.

    The history up to ``DAILY_TAIL_DAYS`` before its last day is caught up in
    merges of up to ``BACKFILL_DAYS_PER_MERGE`` days; the remaining days are
    merged one day per merge, and merging the last day again is a no-op.
    """
    ratings = dated_movie_ratings(spark, tables_dir)
    store = PairStatsStore(fresh_path(spark, "incremental_movie_pair_statistics"))
    last = ratings.agg(F.max("day")).first()[0]
    if last is not None:
        backfill_to = last - dt.timedelta(days=DAILY_TAIL_DAYS)
        merge_pending_days(spark, store, ratings, backfill_to, BACKFILL_DAYS_PER_MERGE)
        merge_pending_days(spark, store, ratings, last, days_per_merge=1)
        merge_pending_days(spark, store, ratings, last, days_per_merge=1)
    stats = store.statistics(spark)
    if stats is None:
        empty = load_movie_ratings(spark, tables_dir).limit(0)
        return item_pair_statistics(empty).select(*PAIR_STAT_COLUMNS)
    return stats
