"""Streaming jobs on a small feed, including a stop and restart midway.

All posts below are made up for the test.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pairwise.operators.posts import extract_review_ratings, extract_song_ratings
from pairwise.operators.ratings import distinct_ratings
from pairwise.operators.similarity import item_similarities
from pairwise.sources.tables import POSTS_SCHEMA
from pairwise.streaming import feed as S

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def make_posts():
    """Posts in arrival order: repeats, re-posts, late rows and a heartbeat."""
    songs = ["Blue Hour by Mara Vale", "Low Sun by Oak", "Rain by The Tides"]
    films = ["Harbor", "Winter", "Echo", "Lantern"]
    rows, pid = [], 1000
    for k in range(120):
        posted = T0 + timedelta(minutes=17 * k)
        received = posted + timedelta(seconds=30)
        if k % 11 == 0:
            received = posted + timedelta(hours=3)  # late
        user = 1 + k % 9
        if k % 3 == 0:
            title, artist = songs[k % 3].split(" by ")
            text = f"rated {title} by {artist} {1 + k % 5} stars http://x.test/{k} #iTunes"
        elif k % 3 == 1:
            text = f"My review for '{films[k % 4]}' on Rotten Tomatoes: {1 + (k * 7) % 5} stars"
        else:
            text = f"I'm at Place {k % 4} (1 Main St, New York) http://x.test/{k}"
        pid += 1
        rows.append((pid, user, text, "en", posted, received))
        if k % 7 == 0:
            rows.append((pid, user, text, "en", posted, received))  # repeated delivery
        if k % 13 == 0:
            pid += 1
            rows.append((pid, user, text, "en", posted, received + timedelta(seconds=5)))  # re-post
    rows.sort(key=lambda r: (r[5], r[0]))
    return rows


def heartbeat(rows):
    last = max(r[5] for r in rows) + timedelta(days=30)
    return [(-1, -1, None, None, last, last)]


def write_files(spark, rows, folder, files):
    size = (len(rows) + files - 1) // files
    for i in range(files):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_in_two_parts(spark, tmp_path, start, rows, extra=None):
    """Deliver the first half, stop, deliver the rest (and ``extra``), restart."""
    feed, out, ckpt = (str(tmp_path / p) for p in ("feed", "out", "ckpt"))
    half = len(rows) // 2
    write_files(spark, rows[:half], feed, 2)
    start(S.read_feed(spark, feed), out, ckpt).awaitTermination()
    write_files(spark, rows[half:] + (extra or []), feed, 2)
    start(S.read_feed(spark, feed), out, ckpt).awaitTermination()
    return out


@pytest.fixture(scope="module")
def posts():
    return make_posts()


def test_dedup_resumes_without_duplicates(spark, tmp_path, posts):
    out = run_in_two_parts(spark, tmp_path, S.start_post_dedup, posts)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("post_id", "user_id", "text").collect())
    want = sorted({(r[0], r[1], r[2]) for r in posts})
    assert got == want


@pytest.mark.parametrize("start", [S.start_post_dedup, S.start_hourly_song_charts, S.start_daily_venue_visitors])
def test_order_of_files_in_a_delivery_does_not_matter(spark, tmp_path, posts, start):
    """Each delivery comes as one file, or as twelve files whose rows are shuffled among them."""
    half, results = len(posts) // 2, []
    for files in (1, 12):
        feed, out, ckpt = (str(tmp_path / f"{p}{files}") for p in ("feed", "out", "ckpt"))
        for part in (posts[:half], posts[half:], heartbeat(posts)):
            rows = random.Random(5).sample(part, len(part)) if files > 1 else part
            write_files(spark, rows, feed, files)
            start(S.read_feed(spark, feed), out, ckpt).awaitTermination()
        found = spark.read.parquet(out) if start is S.start_post_dedup else S.closed_buckets(spark, out)
        results.append(sorted(map(str, found.collect())))
    assert results[0] == results[1] != []


def test_live_suggestions_leave_out_songs_rated_before(spark, tmp_path):
    def post(post_id, user, title, minute):
        at = T0 + timedelta(minutes=minute)
        return (post_id, user, f"rated {title} by Oak 4 stars http://x.test #iTunes", "en", at, at)

    rows = [
        post(1, 7, "Low Sun", 0),
        post(1, 7, "Low Sun", 0),  # repeated delivery
        post(2, 8, "Rain", 1),
        post(3, 8, "Low Sun", 1),  # same time as the post before it
        post(4, 7, "Rain", 5),
        post(5, 7, "Low Sun", 6),
        post(6, 9, "Low Sun", 7),
        post(7, 9, "Unheard", 8),
    ]
    low, rain, blue = "Low Sun by Oak", "Rain by Oak", "Blue Hour by Oak"
    similar = spark.createDataFrame(
        [(low, 1, rain, 0.5), (low, 3, blue, 0.2), (rain, 1, low, 0.5)], "item string, rank long, neighbor string, score double"
    )

    def start(feed, out, ckpt):
        return S.start_live_song_suggestions(feed, similar, out, ckpt)

    out = run_in_two_parts(spark, tmp_path, start, rows)
    got = S.live_song_suggestions(spark, out).orderBy("post_id", "rank").collect()
    assert [(r["post_id"], r["user_id"], r["rank"], r["suggestion"]) for r in got] == [
        (1, 7, 1, rain), (1, 7, 3, blue), (2, 8, 1, low), (3, 8, 3, blue), (5, 7, 3, blue), (6, 9, 1, rain), (6, 9, 3, blue),
    ]


def test_a_store_refuses_another_checkpoint(spark, tmp_path, posts):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    write_files(spark, posts, feed, 1)
    S.start_song_rater_counts(S.read_feed(spark, feed), out, str(tmp_path / "one")).awaitTermination()
    with pytest.raises(StreamingQueryException, match="was filled from checkpoint"):
        S.start_song_rater_counts(S.read_feed(spark, feed), out, str(tmp_path / "two")).awaitTermination()


def test_song_ratings_once_per_post_id(spark, tmp_path, posts):
    out = run_in_two_parts(spark, tmp_path, S.start_song_ratings, posts)
    got = spark.read.parquet(out)
    batch = extract_song_ratings(
        spark.createDataFrame(posts, POSTS_SCHEMA).dropDuplicates(["post_id"]), keep=("post_id", "posted_at")
    )
    assert sorted(map(tuple, got.select("post_id", "item", "rating").collect())) == sorted(
        map(tuple, batch.select("post_id", "item", "rating").collect())
    )


def test_rater_counts_resume_unchanged(spark, tmp_path, posts):
    out = run_in_two_parts(spark, tmp_path, S.start_song_rater_counts, posts)
    got = {r.item: r.num_raters for r in S.song_rater_counts(spark, out).collect()}
    want = defaultdict(int)
    for r in extract_song_ratings(spark.createDataFrame(posts, POSTS_SCHEMA)).collect():
        want[r.item] += 1
    assert got == dict(want)


def test_review_similarities_equal_batch_job(spark, tmp_path, posts):
    out = run_in_two_parts(spark, tmp_path, S.start_review_similarities, posts)
    got = S.review_similarities(spark, out, thresholds=(2, 1000, 1))
    batch = item_similarities(
        distinct_ratings(extract_review_ratings(spark.createDataFrame(posts, POSTS_SCHEMA))), 2, 1000, 1
    )
    key = ["item", "item2"]
    assert got.count() == batch.count() > 0
    joined = got.alias("g").join(batch.alias("b"), key)
    assert joined.count() == batch.count()
    assert joined.where(F.abs(F.col("g.cosine_similarity") - F.col("b.cosine_similarity")) > 1e-12).count() == 0


def test_hourly_charts_close_each_hour_once(spark, tmp_path, posts):
    out = run_in_two_parts(spark, tmp_path, S.start_hourly_song_charts, posts, heartbeat(posts))
    charts = S.closed_buckets(spark, out)
    rows = charts.select(F.unix_micros("hour_start").alias("h"), "rank", "item", "ratings").collect()
    seen, counts = set(), defaultdict(int)
    for pid, user, text, lang, posted, received in posts:
        if pid in seen or text is None:
            continue
        seen.add(pid)
        if "#iTunes" not in text:
            continue
        hour = posted.replace(minute=0, second=0, microsecond=0)
        if received <= hour + timedelta(hours=2):
            title = text.split("rated ", 1)[1].split(" stars")[0].rsplit(" ", 1)[0]
            counts[(int(hour.timestamp() * 1_000_000), title)] += 1
    per_hour = defaultdict(list)
    for (h, item), n in counts.items():
        per_hour[h].append((item, n))
    want = []
    for h, items in per_hour.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        want += [(h, i + 1, item, n) for i, (item, n) in enumerate(items[:10])]
    assert sorted(map(tuple, rows)) == sorted(want)


def test_daily_visitors_count_distinct_users_in_time(spark, tmp_path, posts):
    out = run_in_two_parts(spark, tmp_path, S.start_daily_venue_visitors, posts, heartbeat(posts))
    rows = S.closed_buckets(spark, out).select(F.col("day").cast("string"), "item", "visitors").collect()
    users = defaultdict(set)
    for pid, user, text, lang, posted, received in posts:
        if text and text.startswith("I'm at "):
            day = posted.date()
            if received < datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=3):
                users[(day.isoformat(), text.split("I'm at ")[1].split(" (")[0])].add(user)
    assert sorted(map(tuple, rows)) == sorted((d, i, len(u)) for (d, i), u in users.items())
