"""Reference SQL (DuckDB dialect) for the shop jobs, over views ``orders`` and ``lineitem``."""

from __future__ import annotations

PARTS_ALSO_BOUGHT = """
    WITH bought AS (
        SELECT DISTINCT o_custkey AS buyer, l_partkey AS part
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey
        WHERE l_partkey IS NOT NULL AND o_custkey IS NOT NULL
    ),
    buyers AS (SELECT part, count(*) AS n FROM bought GROUP BY part HAVING count(*) BETWEEN 2 AND 1000),
    common AS (
        SELECT a.part, b.part AS neighbor, count(*) AS size
        FROM bought a JOIN bought b ON a.buyer = b.buyer AND a.part <> b.part GROUP BY 1, 2 HAVING count(*) >= 2
    ),
    scored AS (
        SELECT common.part, neighbor, size, size / (x.n + y.n - size) AS score
        FROM common JOIN buyers x ON common.part = x.part JOIN buyers y ON neighbor = y.part
    )
    SELECT part, rank, neighbor, score, size FROM (
        SELECT *, row_number() OVER (PARTITION BY part ORDER BY round(score, 6) DESC, neighbor) AS rank FROM scored
    ) WHERE rank <= 10
"""
