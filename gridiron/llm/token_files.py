"""Token ids in flat binary files with 64-bit document offsets, read back by memory mapping.

Documents are ordered by id and dealt into ranges.  One task writes one range:

* ``part-00007.tokens``: the ids of its documents end to end, as unsigned
  little-endian integers (16 bits if the vocabulary allows it, else 32),
* ``part-00007.offsets``: 64-bit positions within that file, one more than documents,
* ``part-00007.ids``: the documents' 64-bit ids.

The first id's place among all ids (a part's base) is the sum of the parts
before it, kept in ``bases`` beside them.  A task writes under a name of its own
and renames, so a repeated task leaves whole files only.

The folder must be mounted at the same path on every machine, as memory mapping
needs; a ``file:`` URI or a plain path names it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.text import batch_slices, tidy
from gridiron.llm.word_pool import load_tokenizer, word_pool

#: Stands for a null doc_id in an ``.ids`` file.
NO_ID = np.iinfo(np.int64).min


def mounted_path(folder: str) -> str:
    """The folder as a path that ``open`` takes; an error for storage that is not mounted."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder, not {folder}")
    return unquote(parts.path)


def _write(tokenizer: str, path: str, end_id: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        name, pool = f"{path}/part-{part:05d}", word_pool(tokenizer)
        lengths, ids = [np.zeros(1, np.int64)], []
        with open(f"{name}.tokens-{own}", "wb") as out:
            for batch in batches:
                ids.append(batch.column("doc_id").fill_null(int(NO_ID)).to_numpy())
                for rows in batch_slices(batch):
                    tokens, starts = pool.encode(rows.column("text"))
                    out.write(np.insert(tokens, starts[1:], end_id).astype(kind).tobytes())
                    lengths.append(np.diff(starts) + 1)
        offsets, ids = np.concatenate(lengths).cumsum(), np.concatenate(ids) if ids else np.empty(0, np.int64)
        if not len(ids):
            os.remove(f"{name}.tokens-{own}")
            return
        for suffix, values in (("offsets", offsets), ("ids", ids)):
            with open(f"{name}.{suffix}-{own}", "wb") as out:
                out.write(values.astype("<i8").tobytes())
        for suffix in ("offsets", "ids", "tokens"):
            os.replace(f"{name}.{suffix}-{own}", f"{name}.{suffix}")
        yield pa.record_batch({"part": pa.array([part]), "n_tokens": pa.array([int(offsets[-1])])})

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> int:
    """Encode every text of ``docs(doc_id, text)``, end it with ``end_id`` and write all in ascending doc_id order.

    Null and empty texts are ``end_id`` alone.  Rows that repeat a doc_id stand
    next to each other; rows without one come first.  Returns the number of ids
    written.  ``folder`` must be new.
    """
    path = mounted_path(folder)
    os.makedirs(path)
    kind = "<u2" if load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(tidy(_write(tokenizer, path, end_id, kind)), "part long, n_tokens long")
    found = sorted(parts.collect())
    bases = [0, *accumulate(n for _, n in found)]
    with open(f"{path}/bases", "w") as out:
        out.write(kind + "\n" + "".join(f"{part} {base}\n" for (part, _), base in zip(found, bases)))
    return bases[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the document's ids as little-endian 32-bit integers.
    """
    path = mounted_path(folder)
    with open(f"{path}/bases") as lines:
        kind = next(lines).strip()
        parts = [tuple(map(int, line.split())) for line in lines]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(batch.column("part").to_pylist(), batch.column("base").to_pylist()):
                name = f"{path}/part-{part:05d}"
                tokens = np.memmap(f"{name}.tokens", kind, "r")
                offsets, ids = np.fromfile(f"{name}.offsets", "<i8"), np.fromfile(f"{name}.ids", "<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(ids, mask=ids == NO_ID),
                        "start": pa.array(offsets[:-1] + base),
                        "n_tokens": pa.array(np.diff(offsets)),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    found = spark.createDataFrame(parts, "part long, base long").repartition(max(len(parts), 1), "part")
    return found.mapInArrow(tidy(run), "doc_id long, start long, n_tokens long, ids_crc32 long")
