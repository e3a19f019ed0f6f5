"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("movie_ratings", "posts", "book_rating_lines", "orders", "lineitem")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(_norm_value(v) for v in r) for r in df.select(*cols).collect()]
    return df.columns, rows


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = '"' + n + '"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(_norm_value(v) for v in r) for r in out]


def _sort_key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, str) else v)) for v in row)


def assert_same_rows(df: DataFrame, con, sql: str, float_tol: float = 1e-9) -> int:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(con, sql)
    assert s_names == d_names, (s_names, d_names)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted = sorted(s_rows, key=lambda r: tuple(map(repr, _group(r))))
    d_sorted = sorted(d_rows, key=lambda r: tuple(map(repr, _group(r))))
    for a, b in zip(s_sorted, d_sorted):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (a, b)
                if x is not None:
                    assert abs(x - y) <= float_tol * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
    return len(s_rows)


def _group(row):
    """Sort on the non-float fields first, then on rounded floats."""
    keys = [v for v in row if not isinstance(v, float)]
    floats = [round(v, 6) for v in row if isinstance(v, float)]
    return keys + floats
