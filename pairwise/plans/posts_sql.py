"""Reference SQL (DuckDB dialect) for the post jobs.

Each constant computes, over a view named ``posts``, what the same-named
function in ``pairwise.plans.posts`` returns. The patterns are the same
regular expressions; DuckDB's engine also takes the leftmost match with
lazy groups.
"""

from __future__ import annotations

from pairwise.functions.text import REVIEW_PATTERN, SONG_PATTERN, checkin_pattern
from pairwise.plans.movies_sql import neighbors_sql, similarities_sql, user_recommendations_sql


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_SONG = _q(SONG_PATTERN)
_REVIEW = _q(REVIEW_PATTERN)
_NY = _q(checkin_pattern("New York"))
_BOSTON = _q(checkin_pattern("Boston"))
_DAY = "DATE '1970-01-01' + CAST(floor(epoch_us(posted_at) / 86400000000) AS INTEGER)"

SONG_RATINGS = f"""
    SELECT user_id,
           regexp_extract(text, {_SONG}, 1) || ' by ' || regexp_extract(text, {_SONG}, 2) AS item,
           CAST(regexp_extract(text, {_SONG}, 3) AS DOUBLE) AS rating
    FROM posts
    WHERE text IS NOT NULL AND contains(text, '#iTunes') AND regexp_matches(text, {_SONG})
"""

REVIEW_RATINGS = f"""
    SELECT DISTINCT user_id,
           regexp_extract(text, {_REVIEW}, 1) AS item,
           CAST(regexp_extract(text, {_REVIEW}, 2) AS DOUBLE) AS rating
    FROM posts
    WHERE text IS NOT NULL AND regexp_matches(text, {_REVIEW})
"""


def _checkins(pattern: str) -> str:
    return f"""
    SELECT DISTINCT user_id, regexp_extract(text, {pattern}, 1) AS item, 1.0::DOUBLE AS rating
    FROM posts
    WHERE text IS NOT NULL AND regexp_matches(text, {pattern})
    """


CHECKINS = _checkins(_NY)

POST_TEXTS = "SELECT user_id, text FROM posts WHERE text IS NOT NULL"

ITUNES_POSTS = "SELECT * FROM posts WHERE text IS NOT NULL AND contains(text, '#iTunes')"

SONG_RATINGS_FROM_POSTS = SONG_RATINGS

DISTINCT_SONG_RATINGS = f"SELECT DISTINCT user_id, item, rating FROM ({SONG_RATINGS})"

REVIEW_RATINGS_FROM_POSTS = REVIEW_RATINGS

CHECKINS_FROM_POSTS = CHECKINS

CHECKINS_FOR_CITY = _checkins(_BOSTON)

ALL_POST_RATINGS = f"""
    SELECT 'song' AS source, user_id, item, rating FROM ({SONG_RATINGS})
    UNION ALL SELECT 'review', user_id, item, rating FROM ({REVIEW_RATINGS})
    UNION ALL SELECT 'checkin', user_id, item, rating FROM ({CHECKINS})
"""

UNPARSED_RATING_POSTS = f"""
    SELECT DISTINCT post_id, user_id, text FROM posts
    WHERE text IS NOT NULL
      AND (contains(text, 'stars') OR contains(text, 'star') OR contains(text, 'Rotten Tomatoes')
           OR contains(text, 'I''m at') OR contains(text, 'I’m at'))
      AND NOT (contains(text, '#iTunes') AND regexp_matches(text, {_SONG}))
      AND NOT regexp_matches(text, {_REVIEW})
      AND NOT regexp_matches(text, {_NY})
"""

DEDUPLICATED_POSTS = "SELECT DISTINCT * FROM posts"

TOP_POSTERS = """
    WITH p AS (SELECT DISTINCT post_id, user_id FROM posts),
    u AS (SELECT user_id, count(*) AS posts FROM p GROUP BY user_id)
    SELECT * FROM (
        SELECT row_number() OVER (ORDER BY posts DESC, user_id) AS rank, user_id, posts,
               posts / (SELECT count(*) FROM p) AS share
        FROM u
    ) WHERE rank <= 20
"""

EXTRACTION_YIELD_BY_DAY = f"""
    SELECT {_DAY} AS day, count(*) AS posts,
        count(*) FILTER (WHERE text IS NOT NULL AND contains(text, '#iTunes') AND regexp_matches(text, {_SONG})) AS songs,
        count(*) FILTER (WHERE text IS NOT NULL AND regexp_matches(text, {_REVIEW})) AS reviews,
        count(*) FILTER (WHERE text IS NOT NULL AND regexp_matches(text, {_NY})) AS checkins
    FROM posts GROUP BY 1
"""

LATE_ARRIVALS_BY_DAY = f"""
    WITH p AS (SELECT DISTINCT post_id, posted_at, received_at FROM posts)
    SELECT {_DAY} AS day, count(*) AS posts,
        count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(posted_at) > 3600000000) AS late,
        CAST(floor(max(epoch_us(received_at) - epoch_us(posted_at)) / 1000000) AS BIGINT) AS max_delay_seconds
    FROM p GROUP BY 1
"""

POST_LENGTH_HISTOGRAM = """
    SELECT CAST(length(text) + length(regexp_replace(text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS BIGINT) AS length,
           count(*) AS size
    FROM posts WHERE text IS NOT NULL GROUP BY 1
"""

FILM_REVIEW_SUMMARY = f"""
    SELECT item, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(rating) AS mean_score
    FROM ({REVIEW_RATINGS}) GROUP BY item
"""

SONG_USER_PAIR_LOAD = f"""
    WITH s AS ({SONG_RATINGS}),
    c AS (SELECT item FROM s GROUP BY item HAVING count(*) BETWEEN 2 AND 1000),
    per_item AS (
        SELECT user_id, item, count(*) AS n FROM s WHERE item IN (SELECT item FROM c) GROUP BY user_id, item
    )
    SELECT user_id, sum(n) AS ratings, count(*) AS songs,
           CAST((sum(n) * sum(n) - sum(n * n)) / 2 AS BIGINT) AS co_ratings
    FROM per_item GROUP BY user_id
"""

SONG_SIMILARITIES = similarities_sql(SONG_RATINGS, 2, 1000, 5)
SONG_SIMILARITIES_DISTINCT_POSTS = similarities_sql(DISTINCT_SONG_RATINGS, 2, 1000, 5)
REVIEW_SIMILARITIES = similarities_sql(REVIEW_RATINGS, 2, 1000, 2)
CHECKIN_SIMILARITIES = similarities_sql(CHECKINS, 2, 1000, 2)
EXPORT_CHECKINS_TSV = CHECKINS

CHECKIN_USER_SIMILARITIES = similarities_sql(
    f"SELECT item AS user_id, CAST(user_id AS VARCHAR) AS item, rating FROM ({CHECKINS})", 2, 1000, 2
)

SONG_RECOMMENDATIONS = neighbors_sql(SONG_SIMILARITIES, "regularized_correlation", 5)
ARTIST_SONG_RECOMMENDATIONS = f"""
    WITH edges AS (
        SELECT item, item2 AS song, regularized_correlation AS score FROM ({SONG_SIMILARITIES})
        UNION ALL SELECT item2, item, regularized_correlation FROM ({SONG_SIMILARITIES})
    ),
    named AS (
        SELECT regexp_extract(item, '^.+? by (.*)$', 1) AS artist, song, score,
               regexp_extract(song, '^.+? by (.*)$', 1) AS other
        FROM edges WHERE score > 0
    ),
    best AS (SELECT artist, song, max(score) AS score FROM named WHERE artist <> other GROUP BY 1, 2)
    SELECT artist, rank, song, score FROM (
        SELECT *, row_number() OVER (PARTITION BY artist ORDER BY round(score, 6) DESC, song) AS rank FROM best
    ) WHERE rank <= 5
"""
FILM_NEIGHBORS = neighbors_sql(REVIEW_SIMILARITIES, "correlation", 5)
VENUE_RECOMMENDATIONS = neighbors_sql(CHECKIN_SIMILARITIES, "jaccard_similarity", 5)

# Exact visitor-set Jaccard of every venue pair sharing a visitor (for checks
# of the approximate search, not a statement of its output).
VENUE_PAIR_JACCARD = f"""
    WITH v AS ({CHECKINS}),
    sizes AS (SELECT item, count(*) AS n FROM v GROUP BY item HAVING count(*) BETWEEN 2 AND 1000),
    m AS (SELECT v.item, v.user_id FROM v JOIN sizes USING (item)),
    common AS (
        SELECT a.item, b.item AS item2, count(*) AS c
        FROM m a JOIN m b ON a.user_id = b.user_id AND a.item < b.item GROUP BY 1, 2
    )
    SELECT common.item, common.item2, c / (s1.n + s2.n - c) AS jaccard
    FROM common JOIN sizes s1 ON common.item = s1.item JOIN sizes s2 ON common.item2 = s2.item
"""

# ---------------------------------------------------------------- stream results

POST_DEDUP_STREAM = DEDUPLICATED_POSTS

SONG_RATINGS_STREAM = f"""
    SELECT DISTINCT post_id, user_id,
           regexp_extract(text, {_SONG}, 1) || ' by ' || regexp_extract(text, {_SONG}, 2) AS item,
           CAST(regexp_extract(text, {_SONG}, 3) AS DOUBLE) AS rating,
           posted_at
    FROM posts
    WHERE text IS NOT NULL AND contains(text, '#iTunes') AND regexp_matches(text, {_SONG})
"""

SONG_RATER_COUNTS_STREAM = f"""
    SELECT item, count(*) AS num_raters FROM ({SONG_RATINGS}) GROUP BY item
"""

HOURLY_SONG_CHARTS = f"""
    WITH s AS (
        SELECT CAST(floor(epoch_us(posted_at) / 3600000000) AS BIGINT) * 3600000000 AS hour_us,
               item, received_at
        FROM (
            SELECT *, regexp_extract(text, {_SONG}, 1) || ' by ' || regexp_extract(text, {_SONG}, 2) AS item
            FROM (SELECT DISTINCT * FROM posts)
            WHERE text IS NOT NULL AND contains(text, '#iTunes') AND regexp_matches(text, {_SONG})
        )
    ),
    c AS (
        SELECT hour_us, item, count(*) AS ratings FROM s
        WHERE epoch_us(received_at) <= hour_us + 7200000000
        GROUP BY hour_us, item
    )
    SELECT make_timestamptz(hour_us) AS hour_start, rank, item, ratings FROM (
        SELECT *, row_number() OVER (PARTITION BY hour_us ORDER BY ratings DESC, item) AS rank FROM c
    ) WHERE rank <= 10
"""

DAILY_VENUE_VISITORS = f"""
    WITH v AS (
        SELECT CAST(floor(epoch_us(posted_at) / 86400000000) AS BIGINT) AS day_index,
               regexp_extract(text, {_NY}, 1) AS item, user_id, received_at
        FROM posts
        WHERE text IS NOT NULL AND regexp_matches(text, {_NY})
    )
    SELECT DATE '1970-01-01' + CAST(day_index AS INTEGER) AS day, item, count(DISTINCT user_id) AS visitors
    FROM v WHERE epoch_us(received_at) < (day_index + 3) * 86400000000
    GROUP BY day_index, item
"""

REVIEW_SIMILARITIES_STREAM = REVIEW_SIMILARITIES

USER_SONG_RECOMMENDATIONS = user_recommendations_sql(
    SONG_RATINGS, SONG_SIMILARITIES, "regularized_correlation", 10, "song"
)

NEXT_VENUE_RECOMMENDATIONS = f"""
    WITH visits AS (
        SELECT DISTINCT post_id, user_id, posted_at, regexp_extract(text, {_NY}, 1) AS item
        FROM posts WHERE text IS NOT NULL AND regexp_matches(text, {_NY})
    ),
    steps AS (
        SELECT user_id, item, lead(item) OVER (PARTITION BY user_id ORDER BY posted_at, post_id) AS next_item
        FROM visits
    ),
    users AS (
        SELECT item, next_item, count(DISTINCT user_id) AS users
        FROM steps WHERE item <> next_item GROUP BY item, next_item
    )
    SELECT item, rank, next_item, users FROM (
        SELECT *, row_number() OVER (PARTITION BY item ORDER BY users DESC, next_item) AS rank FROM users
    ) WHERE rank <= 5
"""

CROSS_MEDIA_RECOMMENDATIONS = f"""
    WITH rated AS (
        SELECT DISTINCT 'song' AS source, item, user_id FROM ({SONG_RATINGS})
        UNION ALL SELECT DISTINCT 'review', item, user_id FROM ({REVIEW_RATINGS})
        UNION ALL SELECT DISTINCT 'checkin', item, user_id FROM ({CHECKINS})
    ),
    raters AS (
        SELECT source, item, count(*) AS raters FROM rated
        GROUP BY source, item HAVING count(*) BETWEEN 2 AND 1000
    ),
    audience AS (SELECT r.*, c.raters FROM rated r JOIN raters c ON r.source = c.source AND r.item = c.item),
    pairs AS (
        SELECT a.source, a.item, b.source AS neighbor_source, b.item AS neighbor, count(*) AS size,
               count(*) / (max(a.raters) + max(b.raters) - count(*)) AS score
        FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.source <> b.source
        GROUP BY a.source, a.item, b.source, b.item
        HAVING count(*) >= 2
    )
    SELECT source, item, neighbor_source, rank, neighbor, score, size FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source, item, neighbor_source ORDER BY round(score, 6) DESC, neighbor
        ) AS rank FROM pairs
    ) WHERE rank <= 5
"""

LIVE_SONG_SUGGESTIONS = f"""
    WITH rated AS (
        SELECT DISTINCT post_id, user_id, received_at,
               regexp_extract(text, {_SONG}, 1) || ' by ' || regexp_extract(text, {_SONG}, 2) AS item
        FROM posts WHERE text IS NOT NULL AND contains(text, '#iTunes') AND regexp_matches(text, {_SONG})
    ),
    similar_songs AS (SELECT item, rank, neighbor, score FROM ({SONG_RECOMMENDATIONS}) WHERE score > 0)
    SELECT post_id, user_id, rated.item, rank, neighbor AS suggestion, score
    FROM rated JOIN similar_songs ON rated.item = similar_songs.item
    WHERE NOT EXISTS (
        SELECT 1 FROM rated e WHERE e.user_id = rated.user_id AND e.item = similar_songs.neighbor
          AND (e.received_at < rated.received_at OR (e.received_at = rated.received_at AND e.post_id < rated.post_id))
    )
"""
