"""Prepare a training corpus from ``documents``: filter, deduplicate, decontaminate, redact, tokenize.

``STAGES`` lists the steps in order.  Each is a function ``(spark, docs, root)``
that returns a DataFrame; ``root`` holds the other tables.  ``run`` writes what
a stage returns as Parquet and gives it to the next stage, so a failure repeats
one stage at most.

All stages take documents with nulls in any column, keep columns that they do
not know, whatever their names, and return an empty table for an empty one.
Rows that repeat a doc_id stay or go together; each row without one is a document of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import bpe, contamination, near_duplicates, personal_data, quality
from gridiron.plans.storage import run_folder
from gridiron.sources.tables import table_path

#: Documents with a lower quality score are dropped.
LEAST_QUALITY = 0.3


#: Ids of rows that have none start here, above all others.
_OWN_IDS = 1 << 62


def _with_keys(docs: DataFrame, folder: str) -> DataFrame:
    """``(key, row)``: every document as one column, and its doc_id, or a number of its own if it has none."""
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id() + _OWN_IDS).alias("key"), F.struct("*").alias("row"))
    if docs.where("doc_id IS NULL").isEmpty():
        return keyed
    keyed.write.parquet(f"{folder}/keyed")  # so that a row keeps its number
    return docs.sparkSession.read.parquet(f"{folder}/keyed")


def _keys_and_texts(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))


def _without(keyed: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """The documents but for those found.  Their keys are written first, so Spark knows their size when it plans the join."""
    found.select(F.col("doc_id").alias("key")).distinct().write.parquet(f"{folder}/dropped")
    return keyed.join(keyed.sparkSession.read.parquet(f"{folder}/dropped"), "key", "left_anti").select("row.*")


def _beside(docs: DataFrame) -> DataFrame:
    """The texts with all columns in one, ``row``, so that an operator's own columns replace none."""
    return docs.select("text", F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row"))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, does not reject."""
    weights = quality.train_quality_model(docs, spark.read.parquet(table_path(root, "labels")))
    good = quality.score_quality(_beside(docs), weights).where(F.col("quality_score") >= LEAST_QUALITY)
    return good.select("text", "row.*").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    folder = run_folder(spark, "near_duplicates")
    keyed = _with_keys(docs, folder)
    return _without(keyed, near_duplicates.near_duplicates(_keys_and_texts(keyed), folder).where("NOT kept"), folder)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    folder = run_folder(spark, "benchmark_leaks")
    keyed = _with_keys(docs, folder)
    leaks = contamination.contaminated(_keys_and_texts(keyed), spark.read.parquet(table_path(root, "benchmark")), folder)
    return _without(keyed, leaks, folder)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kinds; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(_beside(docs), personal_data.train_secret_model(), keep_text=False)
    found = found.select(F.col("redacted").alias("text"), "row.*")
    return (found.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else found).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids and the text that they decode to, in place of the text and of columns named ``ids`` and ``decoded``.

    The tokenizer file is in the folder that TOKENIZER_DIR names.
    """
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_text=False)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
