"""Probability of texts under a smoothed word-frequency model of the whole corpus.

Counts cover every word of every training text, so the vocabulary is never
held in one place.  Texts are packed into blocks; each block lists its
distinct words once, gets their corpus counts back from one shuffle by word and
one by block, and sums up its own texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.text import batch_slices, flat_text, tidy, word_hashes

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Stands for the end of a text among word hashes.
END = np.uint64(0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_slices(batch, BLOCK_BYTES):
            words, first, _ = word_hashes(*flat_text(rows.column("text")))
            sizes = np.diff(first) + 1
            words, at = np.unique(np.insert(words, first[1:], END), return_inverse=True)
            learned = np.repeat(rows.column("trained").to_numpy(zero_copy_only=False), sizes)
            pairs, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(words) + at, return_counts=True)
            text, word = np.divmod(pairs, len(words))
            yield pa.record_batch(
                {
                    "block": pa.array([uuid.uuid4().int & (2**63 - 1)]),
                    "words": pa.array([words.tobytes()], pa.binary()),
                    "learned": pa.array([np.bincount(at[learned], minlength=len(words)).tobytes()], pa.binary()),
                    "word": pa.array([word.astype(np.int32).tobytes()], pa.binary()),
                    "times": pa.array([times.astype(np.int32).tobytes()], pa.binary()),
                    "ends": pa.array([np.searchsorted(text, np.arange(len(sizes) + 1)).tobytes()], pa.binary()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "text_hashes": pa.array([rows.column("text_hash").to_pylist()], pa.list_(pa.int64())),
                }
            )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, words, learned in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "learned"))):
            words, learned = np.frombuffer(words, np.int64), np.frombuffer(learned, np.int64)
            for at in range(0, len(words), 100_000):
                own = words[at : at + 100_000]
                yield pa.record_batch({"block": pa.array(np.full(len(own), block)), "word": pa.array(own), "learned": pa.array(learned[at : at + 100_000])})


def _sum_up(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text of one block: its tokens, known tokens, and sum of log10(count + 0.1)."""
    row = blocks.to_pylist()[0]
    n = counts.column("n").to_numpy()[np.argsort(counts.column("word").to_numpy().view(np.uint64))]
    word, times, ends = np.frombuffer(row["word"], np.int32), np.frombuffer(row["times"], np.int32), np.frombuffer(row["ends"], np.int64)[:-1]
    sums = lambda values: np.add.reduceat(values, ends)
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "text_hash": pa.array(row["text_hashes"], pa.int64()),
            "n_tokens": pa.array(sums(times.astype(np.int64))),
            "n_known": pa.array(sums(np.where(n[word] > 0, times, 0).astype(np.int64))),
            "logs": pa.array(sums(times * np.log10(n[word] + 0.1))),
            "firsts": pa.array(np.append(counts.column("is_first").to_numpy(zero_copy_only=False).sum(), np.zeros(len(ends) - 1)).astype(np.int64)),
            "learned": pa.array(np.append(np.frombuffer(row["learned"], np.int64).sum(), np.zeros(len(ends) - 1)).astype(np.int64)),
        }
    )


def word_scores(docs: DataFrame, trained: Column, folder: str) -> DataFrame:
    """Score each text of ``docs(doc_id, text)`` by word counts of the rows marked ``trained``.

    Returns ``doc_id``, ``text_hash`` (Spark's ``xxhash64`` of the text), ``n_tokens`` (words and one end), ``n_known`` (of those,
    seen in training), ``train_tokens`` (N) and ``base_score``: the sum of
    log10((c + 0.1) / (N + 0.1 * (V + 1))), where c is a token's count and V the
    number of distinct tokens in training.  Words are runs of anything but
    ASCII white space, A-Z as a-z.

    Null and empty texts have the end alone.  Rows that repeat a doc_id or
    lack it are scored each.  ``folder`` must be new and on storage that all
    executors share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    rows.mapInArrow(tidy(_blocks), "block long, words binary, learned binary, word binary, times binary, ends binary, doc_ids array<long>, text_hashes array<long>").write.parquet(f"{folder}/blocks", compression="zstd")
    blocks = spark.read.parquet(f"{folder}/blocks")
    words = blocks.select("block", "words", "learned").mapInArrow(tidy(_words), "block long, word long, learned long")
    alike = Window.partitionBy("word")
    counted = words.select("block", "word", F.sum("learned").over(alike).alias("n"), (F.min("block").over(alike) == F.col("block")).alias("is_first"))
    counted = counted.withColumn("is_first", F.col("is_first") & (F.col("n") > 0))
    parts = blocks.drop("words").groupBy("block").cogroup(counted.groupBy("block"))
    parts.applyInArrow(_sum_up, "doc_id long, text_hash long, n_tokens long, n_known long, logs double, firsts long, learned long").write.parquet(f"{folder}/scores", compression="zstd")
    scores = spark.read.parquet(f"{folder}/scores")
    distinct, total = scores.agg(F.sum("firsts"), F.sum("learned")).first()
    smoothed = F.log10(F.lit((total or 0) + 0.1 * ((distinct or 0) + 1)))
    return scores.select("doc_id", "text_hash", "n_tokens", "n_known", F.lit(total or 0).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n_tokens") * smoothed).alias("base_score"))
