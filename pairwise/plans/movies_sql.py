"""Reference SQL (DuckDB dialect) for the movie jobs.

Each constant computes, over views named after the tables, what the
same-named function in ``pairwise.plans.movies`` returns. The SQL takes the
direct route (a self-join of raw rating rows, no pre-aggregation or
blocking), so the tests compare the distributed plan with a brute-force
statement of the same result.
"""

from __future__ import annotations

VALID_MOVIE_RATINGS = """
    SELECT user_id, movie AS item, rating, rated_at
    FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND NOT isinf(rating)
"""


def _band(lo: int | None, hi: int | None) -> str:
    conds = ["TRUE"]
    if lo is not None:
        conds.append(f"c.num_raters >= {lo}")
    if hi is not None:
        conds.append(f"c.num_raters <= {hi}")
    return " AND ".join(conds)


def pair_statistics_sql(
    ratings_sql: str, lo: int | None = None, hi: int | None = None, k: int | None = None
) -> str:
    """Pair statistics over ``ratings_sql`` (user_id, item, rating) by brute force."""
    having = f"HAVING count(*) >= {k}" if k is not None else ""
    return f"""
    WITH ratings AS ({ratings_sql}),
    counts AS (SELECT item, count(*) AS num_raters FROM ratings GROUP BY item),
    counted AS (
        SELECT r.user_id, r.item, CAST(r.rating AS DOUBLE) AS rating, c.num_raters
        FROM ratings r JOIN counts c ON r.item = c.item
        WHERE {_band(lo, hi)}
    )
    SELECT a.item AS item, b.item AS item2, count(*) AS size,
           sum(a.rating * b.rating) AS dot_product,
           sum(a.rating) AS rating_sum, sum(b.rating) AS rating2_sum,
           sum(a.rating * a.rating) AS rating_norm_sq, sum(b.rating * b.rating) AS rating2_norm_sq,
           max(a.num_raters) AS num_raters, max(b.num_raters) AS num_raters2
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.item < b.item
    GROUP BY a.item, b.item
    {having}
    """


def similarities_sql(
    ratings_sql: str, lo: int | None = None, hi: int | None = None, k: int | None = None
) -> str:
    """The nine similarity columns over ``ratings_sql``."""
    return f"""
    WITH stats AS ({pair_statistics_sql(ratings_sql, lo, hi, k)}),
    scored AS (
        SELECT item, item2,
            CASE WHEN size * rating_norm_sq - rating_sum * rating_sum > 1e-12 * size * rating_norm_sq
                  AND size * rating2_norm_sq - rating2_sum * rating2_sum > 1e-12 * size * rating2_norm_sq
                 THEN (size * dot_product - rating_sum * rating2_sum)
                      / (sqrt(size * rating_norm_sq - rating_sum * rating_sum)
                         * sqrt(size * rating2_norm_sq - rating2_sum * rating2_sum))
            END AS correlation,
            CASE WHEN sqrt(rating_norm_sq) * sqrt(rating2_norm_sq) <> 0
                 THEN dot_product / (sqrt(rating_norm_sq) * sqrt(rating2_norm_sq))
            END AS cosine_similarity,
            CASE WHEN num_raters + num_raters2 - size <> 0
                 THEN CAST(size AS DOUBLE) / CAST(num_raters + num_raters2 - size AS DOUBLE)
            END AS jaccard_similarity,
            size, num_raters, num_raters2
        FROM stats
    )
    SELECT item, item2, correlation,
        (CAST(size AS DOUBLE) / (size + 10.0)) * correlation
            + (1.0 - CAST(size AS DOUBLE) / (size + 10.0)) * 0.0 AS regularized_correlation,
        cosine_similarity, jaccard_similarity, size, num_raters, num_raters2
    FROM scored
    """


def neighbors_sql(sims_sql: str, score: str, k: int) -> str:
    """Every item's k best neighbours, reading each pair both ways."""
    return f"""
    WITH sims AS ({sims_sql}),
    edges AS (
        SELECT item, item2 AS neighbor, {score} AS score, size FROM sims WHERE {score} IS NOT NULL
        UNION ALL
        SELECT item2 AS item, item AS neighbor, {score} AS score, size FROM sims WHERE {score} IS NOT NULL
    ),
    ranked AS (
        SELECT item, neighbor, score, size,
               row_number() OVER (PARTITION BY item ORDER BY round(score, 6) DESC, neighbor) AS rank
        FROM edges
    )
    SELECT item, rank, neighbor, score, size FROM ranked WHERE rank <= {k}
    """


_ALL_SIMS = similarities_sql(VALID_MOVIE_RATINGS)

CLEAN_MOVIE_RATINGS = VALID_MOVIE_RATINGS

REJECTED_MOVIE_RATINGS = """
    SELECT * FROM movie_ratings
    WHERE user_id IS NULL OR movie IS NULL OR rating IS NULL OR isnan(rating) OR isinf(rating)
"""

MOVIE_RATER_COUNTS = f"""
    SELECT item, count(*) AS num_raters FROM ({VALID_MOVIE_RATINGS}) GROUP BY item
"""

MOVIE_RATINGS_WITH_COUNTS = f"""
    WITH r AS ({VALID_MOVIE_RATINGS})
    SELECT r.user_id, r.item, r.rating, c.num_raters
    FROM r JOIN (SELECT item, count(*) AS num_raters FROM r GROUP BY item) c ON r.item = c.item
"""

MOVIE_SUPPORT_BAND = f"""
    SELECT * FROM ({MOVIE_RATINGS_WITH_COUNTS}) WHERE num_raters BETWEEN 2 AND 1000
"""

MOVIE_CO_RATINGS = f"""
    WITH c AS ({MOVIE_RATINGS_WITH_COUNTS})
    SELECT a.item, a.rating, a.num_raters, b.item AS item2, b.rating AS rating2, b.num_raters AS num_raters2
    FROM c a JOIN c b ON a.user_id = b.user_id AND a.item < b.item
"""

MOVIE_PAIR_STATISTICS = pair_statistics_sql(VALID_MOVIE_RATINGS)

MOVIE_PAIR_OVERLAP_FLOOR = pair_statistics_sql(VALID_MOVIE_RATINGS, k=3)

PAIR_CORRELATION = f"SELECT item, item2, correlation FROM ({_ALL_SIMS})"
PAIR_REGULARIZED_CORRELATION = f"SELECT item, item2, regularized_correlation FROM ({_ALL_SIMS})"
PAIR_COSINE = f"SELECT item, item2, cosine_similarity FROM ({_ALL_SIMS})"
PAIR_JACCARD = f"SELECT item, item2, jaccard_similarity FROM ({_ALL_SIMS})"

ITEM_SIMILARITIES = similarities_sql(VALID_MOVIE_RATINGS, 3, 10000, 50)

MOVIE_SIMILARITIES = f"""
    SELECT item AS movie, item2 AS movie2, correlation, regularized_correlation,
           cosine_similarity, jaccard_similarity, size, num_raters, num_raters2
    FROM ({_ALL_SIMS})
"""

TOP_REGULARIZED_MOVIE_PAIRS = f"""
    WITH sims AS ({similarities_sql(VALID_MOVIE_RATINGS, 2, 1000, 3)})
    SELECT * FROM (
        SELECT row_number() OVER (ORDER BY round(regularized_correlation, 6) DESC, item, item2) AS rank,
               item, item2, regularized_correlation, size
        FROM sims WHERE regularized_correlation IS NOT NULL
    ) WHERE rank <= 100
"""

SIMILAR_MOVIES = f"""
    WITH r AS ({VALID_MOVIE_RATINGS}),
    target AS (SELECT item FROM r GROUP BY item ORDER BY count(*) DESC, item LIMIT 1),
    n AS ({neighbors_sql(similarities_sql(VALID_MOVIE_RATINGS, 2, None, 2), "cosine_similarity", 10)})
    SELECT rank, neighbor, score, size FROM n WHERE item = (SELECT item FROM target)
"""

MOVIE_RECOMMENDATIONS = neighbors_sql(
    similarities_sql(VALID_MOVIE_RATINGS, 2, 1000, 2), "cosine_similarity", 10
)

USER_SIMILARITIES = similarities_sql(
    f"SELECT item AS user_id, user_id AS item, rating FROM ({VALID_MOVIE_RATINGS})", 2, 1000, 5
)

LATEST_MOVIE_RATINGS = f"""
    SELECT user_id, item,
           max_by(rating, (rated_at, rating)) AS rating,
           max(rated_at) AS rated_at,
           count(*) AS n_rows
    FROM ({VALID_MOVIE_RATINGS})
    GROUP BY user_id, item
"""

MOVIE_SIMILARITIES_LATEST_RATINGS = similarities_sql(
    f"SELECT user_id, item, rating FROM ({LATEST_MOVIE_RATINGS})", 2, 1000, 3
)

_QUARTER = "CAST(date_trunc('quarter', DATE '1970-01-01' + CAST(floor(epoch_us(rated_at) / 86400000000) AS INTEGER)) AS DATE)"


def _quarterly_sql() -> str:
    ratings = f"SELECT {_QUARTER} AS quarter, user_id, item, rating FROM ({VALID_MOVIE_RATINGS})"
    return f"""
    WITH ratings AS ({ratings}),
    counts AS (SELECT quarter, item, count(*) AS num_raters FROM ratings GROUP BY quarter, item),
    counted AS (
        SELECT r.quarter, r.user_id, r.item, r.rating, c.num_raters
        FROM ratings r JOIN counts c ON r.quarter = c.quarter AND r.item = c.item
        WHERE c.num_raters BETWEEN 2 AND 1000
    ),
    stats AS (
        SELECT a.quarter, a.item AS item, b.item AS item2, count(*) AS size,
               sum(a.rating * b.rating) AS dot_product,
               sum(a.rating) AS rating_sum, sum(b.rating) AS rating2_sum,
               sum(a.rating * a.rating) AS rating_norm_sq, sum(b.rating * b.rating) AS rating2_norm_sq,
               max(a.num_raters) AS num_raters, max(b.num_raters) AS num_raters2
        FROM counted a JOIN counted b
          ON a.quarter = b.quarter AND a.user_id = b.user_id AND a.item < b.item
        GROUP BY a.quarter, a.item, b.item
        HAVING count(*) >= 3
    )
    SELECT quarter, item, item2,
        CASE WHEN size * rating_norm_sq - rating_sum * rating_sum > 1e-12 * size * rating_norm_sq
              AND size * rating2_norm_sq - rating2_sum * rating2_sum > 1e-12 * size * rating2_norm_sq
             THEN (size * dot_product - rating_sum * rating2_sum)
                  / (sqrt(size * rating_norm_sq - rating_sum * rating_sum)
                     * sqrt(size * rating2_norm_sq - rating2_sum * rating2_sum))
        END AS correlation,
        NULL::DOUBLE AS regularized_correlation,
        CASE WHEN sqrt(rating_norm_sq) * sqrt(rating2_norm_sq) <> 0
             THEN dot_product / (sqrt(rating_norm_sq) * sqrt(rating2_norm_sq)) END AS cosine_similarity,
        CASE WHEN num_raters + num_raters2 - size <> 0
             THEN CAST(size AS DOUBLE) / CAST(num_raters + num_raters2 - size AS DOUBLE) END AS jaccard_similarity,
        size, num_raters, num_raters2
    FROM stats
    """


QUARTERLY_MOVIE_SIMILARITIES = f"""
    SELECT quarter, item, item2, correlation,
           (CAST(size AS DOUBLE) / (size + 10.0)) * correlation
               + (1.0 - CAST(size AS DOUBLE) / (size + 10.0)) * 0.0 AS regularized_correlation,
           cosine_similarity, jaccard_similarity, size, num_raters, num_raters2
    FROM ({_quarterly_sql()})
"""

SIMILARITY_DRIFT = f"""
    WITH a AS ({similarities_sql(
        VALID_MOVIE_RATINGS + " AND rated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'", 2, 1000, 3)}),
    b AS ({similarities_sql(VALID_MOVIE_RATINGS, 2, 1000, 3)}),
    d AS (
        SELECT a.item, a.item2, a.correlation AS correlation_before, b.correlation AS correlation_after,
               b.correlation - a.correlation AS change
        FROM a JOIN b ON a.item = b.item AND a.item2 = b.item2
        WHERE a.correlation IS NOT NULL AND b.correlation IS NOT NULL
    )
    SELECT * FROM (
        SELECT row_number() OVER (ORDER BY round(abs(change), 6) DESC, item, item2) AS rank,
               item, item2, correlation_before, correlation_after, change
        FROM d
    ) WHERE rank <= 100
"""

THRESHOLD_SWEEP = f"""
    WITH s AS ({similarities_sql(VALID_MOVIE_RATINGS, 2, 1000, None)}),
    t AS (SELECT unnest([1, 2, 3, 5, 10, 20, 50]) AS min_intersection)
    SELECT CAST(t.min_intersection AS BIGINT) AS min_intersection,
           count(s.size) AS pairs,
           count(s.correlation) AS scored
    FROM t LEFT JOIN s ON s.size >= t.min_intersection
    GROUP BY t.min_intersection
"""

PAIR_OVERLAP_HISTOGRAM = f"""
    SELECT size, count(*) AS pairs FROM ({MOVIE_PAIR_STATISTICS}) GROUP BY size
"""

RATER_COUNT_HISTOGRAM = f"""
    SELECT num_raters, count(*) AS items FROM ({MOVIE_RATER_COUNTS}) GROUP BY num_raters
"""

USER_PAIR_LOAD = f"""
    WITH per_item AS (
        SELECT user_id, item, count(*) AS n FROM ({VALID_MOVIE_RATINGS}) GROUP BY user_id, item
    )
    SELECT user_id, sum(n) AS ratings, count(*) AS movies,
           CAST((sum(n) * sum(n) - sum(n * n)) / 2 AS BIGINT) AS co_ratings
    FROM per_item GROUP BY user_id
"""

MOVIE_RATING_SUMMARY = f"""
    SELECT item, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
    FROM ({VALID_MOVIE_RATINGS}) GROUP BY item
"""

def user_recommendations_sql(
    ratings_sql: str, sims_sql: str, score: str, k: int, item_name: str
) -> str:
    """Per user, the k best unrated items by summed positive ``score``."""
    return f"""
    WITH r AS ({ratings_sql}),
    sims AS ({sims_sql}),
    edges AS (
        SELECT item AS j, item2 AS m, {score} AS s FROM sims
        WHERE {score} IS NOT NULL AND {score} > 0
        UNION ALL
        SELECT item2 AS j, item AS m, {score} AS s FROM sims
        WHERE {score} IS NOT NULL AND {score} > 0
    ),
    rated AS (SELECT DISTINCT user_id, item FROM r),
    scores AS (
        SELECT rated.user_id, edges.m AS {item_name}, sum(edges.s) AS score
        FROM rated JOIN edges ON rated.item = edges.j
        GROUP BY rated.user_id, edges.m
    ),
    unrated AS (
        SELECT s.* FROM scores s
        WHERE NOT EXISTS (SELECT 1 FROM rated x WHERE x.user_id = s.user_id AND x.item = s.{item_name})
          AND s.score > 0
    )
    SELECT user_id, rank, {item_name}, score FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, {item_name}) AS rank
        FROM unrated
    ) WHERE rank <= {k}
    """


USER_MOVIE_RECOMMENDATIONS = user_recommendations_sql(
    VALID_MOVIE_RATINGS,
    similarities_sql(VALID_MOVIE_RATINGS, 2, 1000, 3),
    "regularized_correlation",
    10,
    "movie",
)

_CURRENT = f"SELECT user_id, item, rating, rated_at FROM ({LATEST_MOVIE_RATINGS})"

ITEM_KNN_RATING_PREDICTIONS = f"""
    WITH cur AS ({_CURRENT}),
    per_user AS (
        SELECT user_id, count(*) AS n, max(struct_pack(t := rated_at, i := item, r := rating)) AS last
        FROM cur GROUP BY user_id
    ),
    test AS (SELECT user_id, last.i AS item, last.r AS rating FROM per_user WHERE n >= 5),
    train AS (
        SELECT c.user_id, c.item, c.rating FROM cur c
        WHERE NOT EXISTS (SELECT 1 FROM test t WHERE t.user_id = c.user_id AND t.item = c.item)
    ),
    sims AS ({similarities_sql("SELECT user_id, item, rating FROM train", 2, 1000, 3)}),
    edges AS (
        SELECT item AS target, item2 AS j, regularized_correlation AS s FROM sims
        WHERE regularized_correlation IS NOT NULL
        UNION ALL
        SELECT item2 AS target, item AS j, regularized_correlation AS s FROM sims
        WHERE regularized_correlation IS NOT NULL
    ),
    contrib AS (
        SELECT t.user_id, t.item, sum(e.s * tr.rating) AS num, sum(abs(e.s)) AS den
        FROM test t JOIN edges e ON e.target = t.item
        JOIN train tr ON tr.user_id = t.user_id AND tr.item = e.j
        GROUP BY t.user_id, t.item
    )
    SELECT t.user_id, t.item, t.rating, CASE WHEN c.den <> 0 THEN c.num / c.den END AS prediction
    FROM test t LEFT JOIN contrib c ON c.user_id = t.user_id AND c.item = t.item
"""

MOVIE_SIMILARITY_COMPONENTS = f"""
    WITH RECURSIVE
    sims AS ({similarities_sql(VALID_MOVIE_RATINGS, 2, 1000, 3)}),
    edges AS (
        SELECT item AS src, item2 AS dst FROM sims WHERE regularized_correlation >= 0.2
        UNION ALL
        SELECT item2 AS src, item AS dst FROM sims WHERE regularized_correlation >= 0.2
    ),
    reach(item, other) AS (
        SELECT DISTINCT src, src FROM edges
        UNION
        SELECT r.item, e.dst FROM reach r JOIN edges e ON r.other = e.src
    ),
    labels AS (SELECT item, min(other) AS component FROM reach GROUP BY item)
    SELECT item, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

MOVIE_TITLE_VARIANTS = f"""
    WITH spellings AS (
        SELECT item, lower(trim(item, E' \\t\\r\\n')) AS title_key, count(*) AS ratings
        FROM ({VALID_MOVIE_RATINGS}) GROUP BY item
    )
    SELECT item AS movie,
           first_value(item) OVER (PARTITION BY title_key ORDER BY ratings DESC, item) AS title,
           ratings,
           CAST(sum(ratings) OVER (PARTITION BY title_key) AS BIGINT) AS title_ratings
    FROM spellings
"""

USER_RECOMMENDATION_REASONS = f"""
    WITH recommended AS ({USER_MOVIE_RECOMMENDATIONS}),
    pairs AS ({similarities_sql(VALID_MOVIE_RATINGS, 2, 1000, 3)}),
    alike AS (
        SELECT item AS reason, item2 AS movie, regularized_correlation AS similarity FROM pairs
        UNION ALL
        SELECT item2, item, regularized_correlation FROM pairs
    ),
    terms AS (
        SELECT r.*, s.reason, s.similarity, s.similarity / r.score AS share
        FROM recommended r JOIN alike s ON r.movie = s.movie AND s.similarity > 0
        WHERE EXISTS (
            SELECT 1 FROM ({VALID_MOVIE_RATINGS}) v WHERE v.user_id = r.user_id AND v.item = s.reason
        )
    )
    SELECT user_id, rank, movie, reason_rank, reason, similarity, share FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie ORDER BY round(similarity, 6) DESC, reason
        ) AS reason_rank FROM terms
    ) WHERE reason_rank <= 3
"""

_TEST_AND_TRAIN = f"""
    cur AS ({_CURRENT}),
    test AS (
        SELECT user_id, max(struct_pack(t := rated_at, i := item)).i AS item
        FROM cur GROUP BY user_id HAVING count(*) >= 5
    ),
    train AS (
        SELECT user_id, item, rating FROM cur c
        WHERE NOT EXISTS (SELECT 1 FROM test t WHERE t.user_id = c.user_id AND t.item = c.item)
    )
"""


def _first_ten(measure: str) -> str:
    """The ten recommendations of each test user by ``measure``; needs the table ``train`` and ``test``."""
    sims = similarities_sql("SELECT user_id, item, rating FROM train", 2, 1000, 3)
    ten = user_recommendations_sql("SELECT user_id, item, rating FROM train", sims, measure, 10, "item")
    return f"SELECT * FROM ({ten}) WHERE user_id IN (SELECT user_id FROM test)"


MOVIE_RECOMMENDATION_EVAL = f"""
    WITH {_TEST_AND_TRAIN}, ten AS ({_first_ten("regularized_correlation")})
    SELECT t.user_id, t.item, ten.rank
    FROM test t LEFT JOIN ten ON t.user_id = ten.user_id AND t.item = ten.item
"""


def _measure_row(measure: str) -> str:
    return f"""
        SELECT '{measure}' AS measure,
               (SELECT count(*) FROM test) AS test_rows,
               count(t.item) AS hits,
               count(t.item) / nullif((SELECT count(*) FROM test), 0) AS hit_rate,
               coalesce(sum(CASE WHEN t.item IS NOT NULL THEN 1 / ten.rank END), 0)
                   / nullif((SELECT count(*) FROM test), 0) AS mean_reciprocal_rank,
               count(DISTINCT ten.item) AS movies_recommended
        FROM ({_first_ten(measure)}) ten LEFT JOIN test t ON t.user_id = ten.user_id AND t.item = ten.item
    """


_MEASURES = ("correlation", "regularized_correlation", "cosine_similarity", "jaccard_similarity")
SIMILARITY_MEASURE_COMPARISON = f"WITH {_TEST_AND_TRAIN} " + " UNION ALL ".join(_measure_row(m) for m in _MEASURES)
