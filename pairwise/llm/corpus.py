"""Corpus jobs over the ``documents`` table: one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwise.llm import bytespans, filters, language, leaks, nearcopies, passages, personal, pieces
from pairwise.llm import quality, scoring, tokenfiles, toxicity, whitening
from pairwise.llm.sampling import remainder
from pairwise.llm.stored import small_batches, stored
from pairwise.sources.tables import load_table
from pairwise.sources.workspace import fresh_path


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text as token ids in coded files, and each document's digest read back from them."""
    small_batches(spark)
    path = fresh_path(spark, "token-files")
    docs = load_table(spark, tables_dir, "documents")
    tokenfiles.write_token_files(docs, path, tokenfiles.tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenfiles.token_file_digest(spark, path)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without the 35-word windows that occur more than once."""
    small_batches(spark)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, width=35).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def earlier_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without the 50-byte strings that earlier documents hold."""
    small_batches(spark)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bytespans.remove_earlier_strings(docs, width=50).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of each text, and whether rules and isolation forest keep it."""
    small_batches(spark)
    judged = quality.judge_quality(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each text, learned from the labels of two thirds of the ids."""
    small_batches(spark)
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each text, learned from the declared languages of three quarters of the ids."""
    small_batches(spark)
    docs = load_table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each text: their number and CRC-32, and whether they decode to the text."""
    small_batches(spark)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(docs, tokenfiles.tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "row.doc_id", (F.length("ids") / 4).cast("bigint").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "round_trip"
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each text belongs to, on four-word shingles."""
    small_batches(spark)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return nearcopies.near_copy_groups(docs, width=4, threshold=80).drop("row_key", "first_row")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in texts: one row per document and item."""
    small_batches(spark)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, load_table(spark, tables_dir, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each text, learned from six sevenths of the ids."""
    small_batches(spark)
    held_out = remainder(F.col("doc_id"), 7) == 2
    scored = scoring.score_texts(
        load_table(spark, tables_dir, "documents"), ~held_out, tokenfiles.tokenizer_file("word_bpe_49k.json"), end_id=49407
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per source."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    return filters.audit_filters(stored(filters.failure_counts(docs, labels), "failure-counts"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading 32 whitened components of every embedding, one row each."""
    given = load_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(given)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    found = whitening.whiten(given, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(given, model)).alias("identity_error"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in each text: those of known formats and those discovered by their context."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs)
    counts = [F.size(personal.of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in personal.FORMATS]
    everything = personal.in_order(F.concat("base", "discovered"))
    return found.select(
        "row.doc_id", *counts, F.sha2(personal.as_text(F.col("base")), 256).alias("base_sha256"), personal.as_text(everything).alias("spans")
    )
