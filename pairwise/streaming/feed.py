"""Structured Streaming jobs over the post feed.

The feed is a folder of Parquet files. A delivery may write many files in no
order among themselves; deliveries follow each other in ``received_at`` order.
By default a micro-batch takes all files that have arrived, so it never splits a
delivery and the watermark cannot pass rows that are still to be read.
Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point: sources resume from the last committed offset,
operator state is restored, and sinks are exactly-once (the file sink's
own log, or ``foreachBatch`` additions to stored tables that skip a batch id
they have already committed).

Event time for watermarks is ``received_at``: the feed delivers in that
order, so the watermark tracks how far the feed has been read. Calendar
buckets use ``posted_at``; a bucket closes at a fixed time after it ends,
and rows received later than that do not count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairwise.operators import posts as X
from pairwise.operators.incremental import PairStatsStore
from pairwise.operators.ranking import top_k_per_group
from pairwise.operators.similarity import score_pairs
from pairwise.sources.store import VersionedStore
from pairwise.sources.tables import POSTS_SCHEMA

# How far out of order the feed may deliver before rows count as late.
FEED_DELAY = "1 hour"
# Micro-batches whose counts are kept apart before they are compacted.
MOST_CHANGES = 30


def read_feed(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The post feed as a stream.

    ``files_per_trigger`` bounds a micro-batch. Set it only for a feed whose
    single files are in ``received_at`` order: elsewhere, rows of files read
    later would count as late.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def without_redeliveries(feed: DataFrame, delay: str = FEED_DELAY) -> DataFrame:
    """Drop repeated deliveries of a post id.

    A post id is remembered until the watermark passes its delivery time
    plus ``delay``; copies are identical, including ``received_at``.
    """
    return feed.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["post_id"])


def _run(writer, checkpoint_dir: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- append jobs


def start_post_dedup(feed: DataFrame, sink_dir: str, checkpoint_dir: str, trigger_once: bool = True):
    """Append each post once to a clean posts table (Parquet, exactly-once file sink)."""
    clean = without_redeliveries(feed)
    return _run(clean.writeStream.format("parquet").option("path", sink_dir).outputMode("append"),
                checkpoint_dir, trigger_once)


def start_song_ratings(feed: DataFrame, sink_dir: str, checkpoint_dir: str, trigger_once: bool = True):
    """Append one song rating per distinct post id that yields one."""
    ratings = X.extract_song_ratings(without_redeliveries(feed), keep=("post_id", "posted_at")).select(
        "post_id", "user_id", "item", "rating", "posted_at"
    )
    return _run(ratings.writeStream.format("parquet").option("path", sink_dir).outputMode("append"),
                checkpoint_dir, trigger_once)


# ---------------------------------------------------------------- maintained tables


def _once_per_batch(store: VersionedStore, spark: SparkSession, batch_id: int, checkpoint_dir: str) -> bool:
    """True when this batch id has not been committed to the store yet.

    Batch ids count from zero in every checkpoint folder, so a store that was
    filled from another one is refused: its ids say nothing about this stream.
    """
    meta = store.meta(spark)
    if meta.get("checkpoint", checkpoint_dir) != checkpoint_dir:
        raise ValueError(
            f"{store.path} was filled from checkpoint {meta['checkpoint']}, not {checkpoint_dir}; "
            "start with that checkpoint or an empty store"
        )
    return meta.get("batch_id", -1) < batch_id


def start_song_rater_counts(feed: DataFrame, store_dir: str, checkpoint_dir: str, trigger_once: bool = True):
    """Running count of song ratings per song (every delivery counts).

    Each micro-batch adds its own counts to the store, whatever the number of
    songs counted before; :func:`song_rater_counts` adds them up.
    """
    songs = X.extract_song_ratings(feed).select("item")
    store = VersionedStore(store_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _once_per_batch(store, spark, batch_id, checkpoint_dir):
            return
        meta = {"batch_id": batch_id, "checkpoint": checkpoint_dir}
        store.commit(spark, add={"counts": _song_counts(batch, F.count(F.lit(1)))}, meta=meta)
        if len(store.folders(spark, "counts")) > MOST_CHANGES:
            store.commit(spark, replace={"counts": song_rater_counts(spark, store_dir)})

    return _run(songs.writeStream.foreachBatch(add), checkpoint_dir, trigger_once)


def _song_counts(rows: DataFrame, count: Column) -> DataFrame:
    return rows.groupBy("item").agg(count.alias("num_raters"))


def song_rater_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(item, num_raters)`` as of the last micro-batch of :func:`start_song_rater_counts`."""
    return _song_counts(VersionedStore(store_dir).read(spark, "counts"), F.sum("num_raters"))


# Parts that one author's posts about one song are dealt to.
_AUTHOR_PARTS = 8


def start_live_song_suggestions(
    feed: DataFrame, similar: DataFrame, store_dir: str, checkpoint_dir: str, trigger_once: bool = True
):
    """Suggest songs for each song rating as it arrives: those like it that its author has not rated before.

    ``similar`` is ``(item, rank, neighbor, score)``, fixed while the stream
    runs. The store keeps when each author first rated each song; one commit adds
    a micro-batch's first ratings and its suggestions, so a restart neither loses
    nor repeats any. :func:`live_song_suggestions` reads them.
    """
    ratings = X.extract_song_ratings(without_redeliveries(feed), keep=("post_id", "received_at")).select(
        "post_id", "user_id", "item", F.struct("received_at", "post_id").alias("at")
    )
    store = VersionedStore(store_dir)

    def suggest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _once_per_batch(store, spark, batch_id, checkpoint_dir):
            return
        rows = batch.persist()
        try:
            new = _first_rated(rows)
            stored = store.read(spark, "rated")
            if stored is None:
                first = new
            else:
                first = _first_rated(stored.join(new.select("user_id").distinct(), "user_id", "left_semi").unionByName(new))
            known = first.select("user_id", F.col("item").alias("neighbor"), F.col("at").alias("until"))
            # An author may post about one song all day: look up its suggestions once, then deal them to several tasks.
            parts = F.explode(F.sequence(F.lit(0), F.lit(_AUTHOR_PARTS - 1))).alias("part")
            offers = new.drop("at").join(similar, "item").join(known, ["user_id", "neighbor"], "left").select("*", parts)
            dealt = rows.withColumn("part", F.pmod(F.hash("post_id"), F.lit(_AUTHOR_PARTS)))
            suggestions = dealt.join(offers, ["user_id", "item", "part"]).where(
                F.col("until").isNull() | (F.col("at") <= F.col("until"))
            ).select("post_id", "user_id", "item", "rank", F.col("neighbor").alias("suggestion"), "score")
            meta = {"batch_id": batch_id, "checkpoint": checkpoint_dir}
            store.commit(spark, add={"rated": new, "suggestions": suggestions}, meta=meta)
            if len(store.folders(spark, "rated")) > MOST_CHANGES:
                store.commit(spark, replace={"rated": _first_rated(store.read(spark, "rated"))})
        finally:
            rows.unpersist()

    return _run(ratings.writeStream.foreachBatch(suggest), checkpoint_dir, trigger_once)


def _first_rated(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id", "item").agg(F.min("at").alias("at"))


def live_song_suggestions(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(post_id, user_id, item, rank, suggestion, score)`` made so far by :func:`start_live_song_suggestions`."""
    return VersionedStore(store_dir).read(spark, "suggestions")


REVIEW_THRESHOLDS = (2, 1000, 2)


def start_review_similarities(feed: DataFrame, store_dir: str, checkpoint_dir: str, trigger_once: bool = True):
    """Keep film pair statistics current as review posts arrive.

    Each micro-batch adds the changes that its new distinct (user, film, stars)
    triples make; :func:`review_similarities` scores the pairs from them.
    """
    # Distinct triples are remembered in the stream's own state store, so
    # each micro-batch hands on only triples never seen before.
    reviews = X.extract_review_ratings(feed).dropDuplicates(["user_id", "item", "rating"])
    store = PairStatsStore(store_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _once_per_batch(store.store, spark, batch_id, checkpoint_dir):
            return
        triples = batch.select("user_id", "item", "rating").persist()
        try:
            store.merge(spark, triples, {"batch_id": batch_id, "checkpoint": checkpoint_dir})
        finally:
            triples.unpersist()

    return _run(reviews.writeStream.foreachBatch(merge), checkpoint_dir, trigger_once)


def review_similarities(
    spark: SparkSession, store_dir: str, thresholds: tuple[int, int, int] = REVIEW_THRESHOLDS
) -> DataFrame:
    """Film similarities as of the last micro-batch of :func:`start_review_similarities`.

    Films that leave the support band as their counts grow drop out here, so
    the stored statistics never have to be rewritten for it.
    """
    lo, hi, k = thresholds
    stats = PairStatsStore(store_dir).statistics(spark)
    in_band = F.col("num_raters").between(lo, hi) & F.col("num_raters2").between(lo, hi)
    return score_pairs(stats.where(in_band & (F.col("size") >= k)))


# ---------------------------------------------------------------- closing buckets

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _start_closing(
    posts: DataFrame,
    keys: list[str],
    summarize: Callable[[DataFrame], DataFrame],
    store_dir: str,
    checkpoint_dir: str,
    delay_us: int,
    trigger_once: bool,
) -> StreamingQuery:
    """Count posts per calendar bucket; summarize each bucket once, when it closes.

    ``posts`` holds every post of the feed with ``received_at``, ``bucket``,
    ``close_us`` and ``keys``; ``bucket`` is null for posts that only move time
    forward. A post counts if it was received by ``close_us``. The bucket closes
    once the feed has been read to ``delay_us`` beyond that time.

    The store has two parts: ``open`` holds the counts of buckets that are still
    open, ``closed`` what ``summarize`` made of the others. One commit writes
    both, with the number of the micro-batch, so a restart repeats nothing.
    """
    store = VersionedStore(store_dir)

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _once_per_batch(store, spark, batch_id, checkpoint_dir):
            return
        before = store.meta(spark)
        rows = batch.persist()
        try:
            received = F.unix_micros("received_at")
            latest = rows.agg(F.max(received)).first()[0]
            read_to = max(before.get("read_to", 0), latest or 0)
            closed_to = read_to - delay_us
            counts = rows.where(
                F.col("bucket").isNotNull()
                & (received <= F.col("close_us"))
                & (F.col("close_us") >= before.get("read_to", 0) - delay_us)
            ).groupBy("bucket", "close_us", *keys).agg(F.count(F.lit(1)).alias("n"))
            meta = {"batch_id": batch_id, "checkpoint": checkpoint_dir, "read_to": read_to}
            stored = store.read(spark, "open")
            still_open = counts if stored is None else stored.unionByName(counts)
            closing = F.col("close_us") < closed_to
            if still_open.where(closing).isEmpty():
                store.commit(spark, add={"open": counts}, meta=meta)
            else:
                store.commit(
                    spark,
                    replace={"open": still_open.where(~closing)},
                    add={"closed": summarize(still_open.where(closing))},
                    meta=meta,
                )
        finally:
            rows.unpersist()

    return _run(posts.writeStream.foreachBatch(advance), checkpoint_dir, trigger_once)


def closed_buckets(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows of all buckets that have closed so far."""
    return VersionedStore(store_dir).read(spark, "closed")


def start_hourly_song_charts(
    feed: DataFrame, store_dir: str, checkpoint_dir: str, trigger_once: bool = True, k: int = 10
):
    """``(hour_start, rank, item, ratings)``: the k most rated songs per posting hour.

    Ratings come from distinct post ids. A rating counts for its posting hour if
    it was received at most one hour after the hour ended. An hour's ranks are
    written once, when it closes.
    """
    posts = without_redeliveries(feed)
    hour_us = (F.floor(F.unix_micros("posted_at") / F.lit(_HOUR_US)) * F.lit(_HOUR_US)).cast("long")
    is_song = F.coalesce(X.is_song_rating(F.col("text")), F.lit(False))
    timed = posts.select(
        "received_at",
        F.when(is_song, hour_us).alias("bucket"),
        (hour_us + F.lit(2 * _HOUR_US)).alias("close_us"),
        F.when(is_song, X.song_item(F.col("text"))).alias("item"),
    )

    def rank(closed: DataFrame) -> DataFrame:
        counts = closed.groupBy("bucket", "item").agg(F.sum("n").alias("ratings"))
        ranked = top_k_per_group(counts, ["bucket"], [F.col("ratings").desc(), F.col("item").asc()], k)
        return ranked.select(F.timestamp_micros("bucket").alias("hour_start"), "rank", "item", "ratings")

    return _start_closing(timed, ["item"], rank, store_dir, checkpoint_dir, _HOUR_US, trigger_once)


def start_daily_venue_visitors(
    feed: DataFrame, store_dir: str, checkpoint_dir: str, city: str = "New York", trigger_once: bool = True
):
    """``(day, item, visitors)``: distinct visitors per posting day and venue, written when the day closes.

    A visit counts for its posting day if it was received before the end of
    the second day after it. Repeated deliveries cannot change the number of
    distinct visitors, so they are not looked for.
    """
    day = F.floor(F.unix_micros("posted_at") / F.lit(_DAY_US)).cast("long")
    is_visit = F.coalesce(X.is_checkin(F.col("text"), city), F.lit(False))
    timed = feed.select(
        "received_at",
        F.when(is_visit, day).alias("bucket"),
        ((day + F.lit(3)) * F.lit(_DAY_US) - F.lit(1)).alias("close_us"),
        F.when(is_visit, X.checkin_venue(F.col("text"), city)).alias("item"),
        F.when(is_visit, F.col("user_id")).alias("user_id"),
    )

    def count(closed: DataFrame) -> DataFrame:
        visitors = closed.groupBy("bucket", "item").agg(F.countDistinct("user_id").alias("visitors"))
        return visitors.select(F.date_from_unix_date(F.col("bucket").cast("int")).alias("day"), "item", "visitors")

    return _start_closing(timed, ["item", "user_id"], count, store_dir, checkpoint_dir, _HOUR_US, trigger_once)
