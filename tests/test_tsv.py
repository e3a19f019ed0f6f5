"""Tab-separated rating lines in, similarity results out, and back."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from pairwise.sources.tsv import (
    parse_rating_lines,
    read_ratings_back,
    read_ratings_tsv,
    read_similarities_tsv,
    rejected_rating_lines,
    write_ratings_tsv,
    write_similarities_tsv,
)

# Made-up lines, some deliberately malformed.
LINES = [
    (1, 'u\t"Q"\t4', ("u", '"Q"', 4.0)),
    (2, 'u\t"open\t4', ("u", '"open', 4.0)),
    (3, "u\tA\t4\textra", ("u", "A", 4.0)),
    (4, "u\tA\t0", ("u", "A", 0.0)),
    (5, "u\tA\t 7\r", ("u", "A", 7.0)),
    (6, "u\t A\t5", ("u", " A", 5.0)),
    (7, "u\tA\tgood", None),
    (8, "u\tA\t", None),
    (9, "u\tA\tNaN", None),
    (10, "User-ID\tISBN\tBook-Rating", None),
    (11, "   ", None),
    (12, "", None),
    (13, "\tA\t3", None),
    (14, "u\t\t3", None),
    (15, "u\tA\t9\t\t", ("u", "A", 9.0)),
]

LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])


def test_lines_parse_by_position_and_rejects_cover_the_rest(spark):
    lines = spark.createDataFrame([(i, line) for i, line, _ in LINES], LINE_SCHEMA)
    parsed = {r.line_id: (r.user_id, r.item, r.rating) for r in parse_rating_lines(lines, keep=("line_id",)).collect()}
    assert parsed == {i: e for i, _, e in LINES if e is not None}
    rejected = {r.line_id: r.line for r in rejected_rating_lines(lines, keep=("line_id",)).collect()}
    assert rejected == {i: line for i, line, e in LINES if e is None}


def test_tsv_file_round_trip(spark, tmp_path):
    path = tmp_path / "ratings.tsv"
    path.write_text("u1\tA\t4\nu1\t#1\t3\nu2\t\"x\t2\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_ratings_tsv(spark, str(path)).collect())
    assert got == [("u1", "#1", 3.0), ("u1", "A", 4.0), ("u2", '"x', 2.0)]


def test_similarities_round_trip_keeps_odd_keys_and_nulls(spark, tmp_path):
    schema = "item string, item2 string, correlation double, regularized_correlation double, " \
             "cosine_similarity double, jaccard_similarity double, size long, num_raters long, num_raters2 long"
    rows = [("#1", '"q"', None, None, 0.1234567890123, 1e-7, 2, 3, 4),
            ("a b", "ü", -0.5, -0.25, 1.0000000000000002, -6.0, 6, 3, 2)]
    sims = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "sims")
    write_similarities_tsv(sims, out)
    with pytest.raises(Exception):
        write_similarities_tsv(sims, out)  # an existing folder is never replaced by default
    write_similarities_tsv(sims, out, mode="overwrite")  # unless the caller asks
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines[0].startswith("#1\t\"q\"\tNaN\tNaN\t")
    back = sorted(tuple(r) for r in read_similarities_tsv(spark, out).collect())
    assert back == sorted(rows)


def test_ratings_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(10, "Pier Cafe", 1.0), (9, "#2", 2.5)], "user_id long, item string, rating double")
    out = str(tmp_path / "visits")
    write_ratings_tsv(df, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["10\tPier Cafe\t1", "9\t#2\t2.5"]
    assert sorted(tuple(r) for r in read_ratings_back(spark, out, "long").collect()) == [(9, "#2", 2.5), (10, "Pier Cafe", 1.0)]


def test_command_line_job_on_tsv(spark, tmp_path):
    from pairwise.__main__ import main

    src = tmp_path / "ratings.tsv"
    src.write_text("".join(f"u{u}\t{i}\t{(u * k) % 5 + 1}\n" for u in range(6) for k, i in enumerate("ABC")), encoding="utf-8")
    out = str(tmp_path / "out")
    main(["--input", str(src), "--output", out, "--preset", "movies"])
    lines = sorted(r.value.split("\t")[:2] for r in spark.read.text(out).collect())
    assert lines == [["A", "B"], ["A", "C"], ["B", "C"]]


def _python_parse(line: str):
    """The line rules written out directly in Python."""
    import re

    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split("\t")
    if len(fields) < 3 or fields[0] == "" or fields[1] == "":
        return None
    rating = fields[2].strip(" \t\r\n\x0b\x0c")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", rating):
        return None
    return fields[0], fields[1], float(rating)


def test_parser_matches_plain_python_on_random_lines(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up lines from an alphabet rich in separators, signs and quotes.
    alphabet = st.sampled_from(list("ab12 09\t\r\".+-xN"))
    lines = st.lists(st.text(alphabet, max_size=14), min_size=50, max_size=120)

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines)
    def check(batch):
        df = spark.createDataFrame(list(enumerate(batch)), LINE_SCHEMA)
        got = {r.line_id: (r.user_id, r.item, r.rating) for r in parse_rating_lines(df, keep=("line_id",)).collect()}
        want = {i: p for i, p in ((i, _python_parse(line)) for i, line in enumerate(batch)) if p is not None}
        assert got == want
        assert rejected_rating_lines(df).count() == len(batch) - len(want)

    check()
