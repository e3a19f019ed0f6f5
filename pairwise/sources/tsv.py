"""Headerless tab-separated text: rating lines in, similarity results out.

Rating lines are read by position: field 1 is the user, field 2 the item and
field 3 the rating; later fields are ignored. There is no header and no
quoting, so quotes, spaces and case in a field are kept verbatim. A line is
usable when it has at least three fields, a non-empty user and item, and a
third field that is a finite decimal number once white space is trimmed.
Anything else (the header line, blank lines, ``NaN``, words, an empty
rating) is rejected, and the rejected lines can be kept for inspection.

Results are written with ``concat_ws`` and the text writer, not the CSV
writer, so that nothing is quoted or escaped; NULL scores are written as
``NaN`` and read back as NULL. Writers never replace an existing folder
unless the caller passes another save mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIMILARITY_COLUMNS = (
    "item",
    "item2",
    "correlation",
    "regularized_correlation",
    "cosine_similarity",
    "jaccard_similarity",
    "size",
    "num_raters",
    "num_raters2",
)
SCORE_COLUMNS = SIMILARITY_COLUMNS[2:6]
COUNT_COLUMNS = SIMILARITY_COLUMNS[6:]

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _split_line(line: Column) -> Column:
    """Fields of a line after removing one trailing carriage return."""
    return F.split(F.regexp_replace(line, "\r\\z", ""), "\t", -1)


def _parsed_fields(lines: DataFrame, line_col: str) -> DataFrame:
    fields = _split_line(F.col(line_col))
    rating_text = F.regexp_replace(F.get(fields, 2), r"^\s+|\s+$", "")
    return lines.select(
        "*",
        F.size(fields).alias("_fields"),
        F.get(fields, 0).alias("_user"),
        F.get(fields, 1).alias("_item"),
        rating_text.alias("_rating_text"),
    )


def _usable(df: DataFrame) -> Column:
    return (
        (F.col("_fields") >= 3)
        & (F.col("_user") != "")
        & (F.col("_item") != "")
        & F.col("_rating_text").rlike(DECIMAL_NUMBER)
    )


def parse_rating_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed ratings ``(*keep, user_id, item, rating)`` from usable lines."""
    parsed = _parsed_fields(lines, line_col)
    return parsed.where(_usable(parsed)).select(
        *keep,
        F.col("_user").alias("user_id"),
        F.col("_item").alias("item"),
        F.col("_rating_text").cast("double").alias("rating"),
    )


def rejected_rating_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The lines :func:`parse_rating_lines` drops, unchanged."""
    parsed = _parsed_fields(lines, line_col)
    return parsed.where(~_usable(parsed)).select(*keep, line_col)


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``user<TAB>item<TAB>rating`` file or folder."""
    return parse_rating_lines(spark.read.text(path), "value")


def _guard_key(c: Column, name: str) -> Column:
    return F.when(
        c.rlike("[\t\r\n]"),
        F.raise_error(F.lit(f"{name} contains a tab or line break")),
    ).otherwise(c)


def _number_text(c: Column) -> Column:
    """Whole numbers without a fraction, others as Spark prints doubles."""
    return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(
        c.cast("string")
    )


def write_similarities_tsv(
    sims: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none"
) -> None:
    """Write the nine similarity columns as tab-separated text, no header.

    The folder must not exist yet unless the caller asks for another save
    mode; jobs write each run to a new folder.
    """
    key1, key2 = sims.columns[0], sims.columns[1]
    fields = [
        _guard_key(F.col(key1), key1),
        _guard_key(F.col(key2), key2),
        *[F.coalesce(F.col(c).cast("string"), F.lit("NaN")) for c in sims.columns[2:6]],
        *[F.col(c).cast("string") for c in sims.columns[6:9]],
    ]
    sims.select(F.concat_ws("\t", *fields).alias("value")).write.mode(mode).text(path, compression=compression)


def read_similarities_tsv(
    spark: SparkSession, path: str | list[str], names: tuple[str, ...] = SIMILARITY_COLUMNS
) -> DataFrame:
    """Read a folder written by :func:`write_similarities_tsv`."""
    fields = F.split(F.col("value"), "\t", -1)

    def score(i: int) -> Column:
        text = F.get(fields, i)
        return F.when(text != "NaN", text.cast("double"))

    return spark.read.text(path).select(
        F.get(fields, 0).alias(names[0]),
        F.get(fields, 1).alias(names[1]),
        *[score(i).alias(names[i]) for i in range(2, 6)],
        *[F.get(fields, i).cast("long").alias(names[i]) for i in range(6, 9)],
    )


def write_ratings_tsv(ratings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``user_id, item, rating`` as tab-separated text, no header.

    User ids are written in decimal and whole ratings without a fraction.
    """
    ratings.select(
        F.concat_ws(
            "\t",
            _guard_key(F.col("user_id").cast("string"), "user_id"),
            _guard_key(F.col("item"), "item"),
            _number_text(F.col("rating")),
        ).alias("value")
    ).write.mode(mode).text(path)


def read_ratings_back(
    spark: SparkSession, path: str, user_type: str = "string"
) -> DataFrame:
    """Read a folder written by :func:`write_ratings_tsv`."""
    fields = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        F.get(fields, 0).cast(user_type).alias("user_id"),
        F.get(fields, 1).alias("item"),
        F.get(fields, 2).cast("double").alias("rating"),
    )
