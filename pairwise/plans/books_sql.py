"""Reference SQL (DuckDB dialect) for the book jobs, over a view ``book_rating_lines``."""

from __future__ import annotations

from pairwise.plans.movies_sql import neighbors_sql, similarities_sql

_FIELDS = """
    SELECT line_id, line, f,
           len(f) AS n,
           f[1] AS user_id, f[2] AS item,
           regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS rating_text
    FROM (
        SELECT line_id, line, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
        FROM book_rating_lines
    )
"""

_USABLE = (
    "n >= 3 AND user_id <> '' AND item <> '' "
    "AND regexp_matches(rating_text, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"
)

PARSE_BOOK_RATING_LINES = f"""
    SELECT line_id, user_id, item, CAST(rating_text AS DOUBLE) AS rating
    FROM ({_FIELDS}) WHERE {_USABLE}
"""

REJECTED_BOOK_LINES = f"""
    SELECT line_id, line FROM ({_FIELDS}) WHERE NOT ({_USABLE})
"""

BOOK_SIMILARITIES = similarities_sql(
    f"SELECT user_id, item, rating FROM ({PARSE_BOOK_RATING_LINES})", 2, 1000, 2
)

EXPORT_SIMILARITIES_TSV = BOOK_SIMILARITIES

BOOK_NEIGHBORS = neighbors_sql(BOOK_SIMILARITIES, "cosine_similarity", 10)

BOOK_RATING_SUMMARY = f"""
    SELECT item, count(*) AS ratings, count(DISTINCT user_id) AS raters,
           count(*) FILTER (WHERE rating <> 0) AS explicit_ratings,
           avg(rating) FILTER (WHERE rating <> 0) AS mean_explicit_rating
    FROM ({PARSE_BOOK_RATING_LINES}) GROUP BY item
"""
