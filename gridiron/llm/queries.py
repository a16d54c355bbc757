"""Jobs over the standard tables: each applies one operator to its whole table.

Every job is a function ``(spark, root) -> DataFrame``.  Intermediate tables go
to a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import bpe, contamination, context_model, language_id, neighbours, personal_data, quality, token_files, top_k, url_trust, whitening, word_model
from gridiron.llm import near_duplicates as near
from gridiron.plans.storage import run_folder
from gridiron.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near.near_duplicates(_table(spark, root, "documents"), run_folder(spark, "near_duplicates"), 5, 85)


def _held_out(parts: int):
    """Whether a row is kept from training: one part in ``parts`` by its doc_id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents."""
    docs = _table(spark, root, "documents")
    model = language_id.train_language_model(docs.where(~_held_out(5)).select("text", "lang"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", _held_out(5).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def document_quality(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    weights = quality.train_quality_model(docs, _table(spark, root, "labels").where(~_held_out(5)))
    scored = quality.score_quality(docs, weights, keep_text=False)
    return scored.select("doc_id", _held_out(5).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= least).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item that they cover."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"), run_folder(spark, "benchmark_leaks"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each web page, by rule or by its host's standing in the link graph."""
    return url_trust.judge_urls(_table(spark, root, "pages"), run_folder(spark, "page_verdicts"))


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of ids and decoded text."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), file, keep_text=False)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids as flat token files, and read every document's place, length and checksum back."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), file, folder)
    return token_files.read_token_files(spark, folder)


def similar_vectors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` vectors of highest inner product with each hundredth vector, exactly."""
    vectors = _table(spark, root, "embeddings").select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("numbers"))
    return top_k.top_k(vectors, F.col("vec_id") % 100 == 0, run_folder(spark, "similar_vectors"), k)


def nearest_vectors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest to each fiftieth vector by cosine, from the parts where they most probably lie."""
    vectors = _table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, run_folder(spark, "nearest_vectors"), k)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector, in steps of 1/64, on the 32 strongest components of the covariance, each with unit variance."""
    numbers = F.transform(top_k.whole_numbers(F.col("embedding"), 64), lambda x: x + 1_000_000)
    return whitening.whiten(_table(spark, root, "embeddings").select("vec_id", numbers.alias("numbers")), run_folder(spark, "whitened_vectors"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a byte-context model and a word-count model of nine tenths of the corpus."""
    docs, folder = _table(spark, root, "documents").select("doc_id", "text"), run_folder(spark, "document_probabilities")
    model = context_model.train_context_model(docs.where(~_held_out(10)), f"{folder}/contexts")
    words = word_model.word_scores(docs, ~_held_out(10), f"{folder}/words")
    # Rows meet by id and text, so repeated ids and rows without one stay as they are; equal rows have equal scores.
    scores = context_model.score_texts(docs.withColumn("text_hash", F.xxhash64("text")), model, keep_text=False)
    scores = scores.groupBy(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")).agg(F.first("log10_probability").alias("score"))
    scored = words.join(scores, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    return scored.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much of each fixed pattern, and where all spans are."""
    found = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"), personal_data.train_secret_model(), keep_text=False)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(personal_data.spans_text(fixed), 256).alias("base_sha256"), personal_data.spans_text(F.col("spans")).alias("spans"))
