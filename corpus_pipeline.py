"""Preparation of a text corpus for training, stage by stage.

Every stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``. Results are written as Parquet
between stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.llm.bytespans import remove_earlier_strings
from pairwise.llm.language import UNKNOWN, fit_languages, identify_languages
from pairwise.llm.leaks import find_leaks
from pairwise.llm.nearcopies import near_copy_groups
from pairwise.llm.pieces import encode_pieces
from pairwise.llm.stored import small_batches, stored
from pairwise.llm.tokenfiles import tokenizer_file
from pairwise.operators.joins import broadcast_if_small
from pairwise.sources.tables import load_table

#: Below this score no learned language stands out.
LEAST_LANGUAGE_SCORE = 0.4
#: Ids that are sent to all tasks at once; more go through a shuffle join.
MOST_SENT_IDS = 2_000_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's declared languages; the others go, null and empty texts among them."""
    small_batches(spark)
    found = identify_languages(docs, fit_languages(docs))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Null and empty texts stay. Of rows that agree in id and text one stays.
    """
    small_batches(spark)
    groups = stored(near_copy_groups(docs).select("row_key", "first_row"), "near-copies")
    gone = broadcast_if_small(groups.filter("not first_row").distinct(), MOST_SENT_IDS)
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    left = keyed.join(gone, "row_key", "left_anti")
    if not groups.groupBy("row_key").count().filter("count > 1").isEmpty():
        left = left.dropDuplicates(["row_key"])
    return left.select("row.*")


def without_earlier_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 50-byte strings that earlier documents hold; emptied documents go.

    Documents that were empty before stay, with an empty text.
    """
    small_batches(spark)
    cut = remove_earlier_strings(docs, as_text=True).select("row", F.col("kept").alias("left"), "n_removed")
    left = cut.filter((F.col("n_removed") == 0) | F.col("left").rlike(r"\S"))
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("bigint")}
    return left.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    small_batches(spark)
    return find_leaks(docs, load_table(spark, sf_dir, "benchmark")).filter(F.size("leaks") == 0).select("row.*")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids (little-endian uint32 values) of each document, next to its other columns.

    Columns named ``ids`` or ``n_pieces`` are replaced.
    """
    small_batches(spark)
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    given = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "ids", "n_pieces")]
    return encoded.select(*given, "ids", (F.length("ids") / 4).cast("bigint").alias("n_pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known language", known_language),
    ("one of near copies", one_of_near_copies),
    ("without earlier strings", without_earlier_strings),
    ("without benchmark", without_benchmark),
    ("as pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    The stages share their Python workers, so batches are smaller than for one query.
    """
    small_batches(spark, 8 << 20)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
