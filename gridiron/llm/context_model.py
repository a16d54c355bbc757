"""Code length of texts under prediction by partial matching (PPM) over byte contexts.

The model counts every byte after every context of up to five bytes, over all
training texts.  A byte is predicted by the longest context that was seen; if it
never followed that context, the model escapes to the next shorter one, where
the bytes already ruled out no longer count (symbol exclusion).  The chance of
an escape is estimated from the number of different bytes that followed, half
an occurrence each (method D).

No path (context and next byte) is left out for being rare, so the counts grow
with the corpus and stay in tables.  Texts are packed into blocks; each block
lists its distinct paths once and gets their chances back from one shuffle by
path and one by block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridiron.llm.text import batch_slices, text_slices, tidy

#: Bytes of the longest context.
ORDER = 5
#: Bytes of text in a block.
BLOCK_BYTES = 24 << 20
#: Slots of the table in which a task remembers paths and their code lengths (12 bytes each).
MEMORY_BITS = 20

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def _slots(paths: np.ndarray) -> np.ndarray:
    return (paths * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MEMORY_BITS)


def _paths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each text and its end (a zero byte): the byte with the ORDER bytes before it, as one number.

    Before its start a text has zero bytes.  Also gives each text's first place and the places between texts.
    """
    texts = len(offsets) - 1
    padded = np.zeros(len(data) + ORDER * (texts + 1) + 8, np.uint8)
    lengths = np.diff(offsets)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, texts + 1) * ORDER, lengths)] = _SMALL[data]
    count = len(data) + ORDER * texts
    paths = np.ndarray(count, ">u8", padded.data, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (7 - ORDER))
    starts = offsets[:-1] + np.arange(texts) * ORDER
    gaps = ((starts + lengths)[:, None] + np.arange(1, ORDER)).ravel()
    return paths, starts, gaps


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths, counts, held, limit = [], [], 0, 500_000

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate(paths), return_inverse=True)
        return found, np.bincount(at, np.concatenate(counts)).astype(np.int64)

    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text"), 1 << 20):
            own, _, gaps = _paths(data, offsets)
            found, n = np.unique(np.delete(own, gaps), return_counts=True)
            paths.append(found)
            counts.append(n)
            held += len(found)
            if held > limit:
                all_paths, all_counts = merged()
                paths, counts, held, limit = [all_paths], [all_counts], len(all_paths), len(all_paths) + 500_000
    if paths:
        found, n = merged()
        for at in range(0, len(found), 100_000):
            yield pa.record_batch({"path": pa.array(found[at : at + 100_000].view(np.int64)), "n": pa.array(n[at : at + 100_000])})


def _last(path: Column, size: int) -> Column:
    """The last ``size`` bytes of a path."""
    return path.bitwiseAND(F.lit((1 << 8 * size) - 1))


def _chance(path: str, ruled_out: Column, ruled_mass: Column) -> Column:
    """log10 of the chance of a path's last byte, where longer contexts have ruled out so many bytes and occurrences."""
    n, total, distinct, shorter = (F.col(f"{path}.{c}") for c in ("n", "total", "distinct", "shorter"))
    left, fresh = total - ruled_mass, (distinct - ruled_out) / 2
    return F.when(n > 0, F.log10(n - 0.5) - F.log10(left)).when(fresh > 0, F.log10(fresh) - F.log10(left) + shorter).otherwise(shorter)


class ContextModel:
    """The table ``counts(path, n)`` of all paths of ORDER context bytes and the next byte; works under ``folder``."""

    def __init__(self, counts: DataFrame, folder: str):
        self.counts, self.folder = counts, folder

    def chances(self, paths: DataFrame) -> DataFrame:
        """``path, log10``: of each distinct path of ``paths(path)``, and of each counted one, the chance of its last byte.

        Goes from the shortest context to the longest.  A context has at most
        256 next bytes, so no step gathers more rows than that under one key.
        """
        spark, folder = self.counts.sparkSession, f"{self.folder}/{uuid.uuid4().hex}"
        full = self.counts.select("path", "n").union(paths.select("path", F.lit(0).cast("long"))).groupBy("path").agg(F.sum("n").alias("n"))
        full.write.parquet(f"{folder}/longest", compression="zstd")
        longest = spark.read.parquet(f"{folder}/longest")
        sizes = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), _last(F.col("path"), size + 1).alias("path")) for size in range(ORDER)]))
        longest.select(sizes.alias("p"), "n").groupBy("p.size", "p.path").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/shorter", compression="zstd")
        shorter = spark.read.parquet(f"{folder}/shorter")
        together = Window.partitionBy(F.shiftrightunsigned("path", 8))
        seen = F.col("n") > 0
        total, distinct = F.sum("n").over(together), F.count_if(seen).over(together)
        found = shorter.where("size = 0").select("path", "n", total.alias("total"), distinct.alias("distinct"))
        found = found.withColumn("shorter", -F.log10(F.greatest(256 - F.col("distinct"), F.lit(1))))
        for size in range(1, ORDER + 1):
            parents = found.select(F.col("path").alias("end"), F.struct("n", "total", "distinct", "shorter").alias("parent"))
            counted = longest if size == ORDER else shorter.where(F.col("size") == size)
            rows = counted.withColumn("end", _last(F.col("path"), size)).join(parents, "end")
            excluded = F.sum(F.when(seen, F.col("parent.n")).otherwise(0)).over(together)
            rows = rows.select("path", "n", "parent", total.alias("total"), distinct.alias("distinct"), excluded.alias("excluded"))
            found = rows.select("path", "n", "total", "distinct", _chance("parent", F.col("distinct"), F.col("excluded")).alias("shorter"))
        found.select("path", F.struct("n", "total", "distinct", "shorter").alias("own")).select("path", _chance("own", F.lit(0), F.lit(0)).alias("log10")).write.parquet(f"{folder}/chances", compression="zstd")
        return spark.read.parquet(f"{folder}/chances")

    def log10(self, paths: np.ndarray) -> np.ndarray:
        """log10 of the chance of each path's last byte after the bytes before it, for a few paths."""
        asked = self.counts.sparkSession.createDataFrame(pa.table({"path": paths.astype(np.int64)}))
        found = {r.path: r.log10 for r in self.chances(asked).join(asked.distinct(), "path").collect()}
        return np.array([found[path] for path in paths.tolist()])


def train_context_model(texts: DataFrame, folder: str) -> ContextModel:
    """Learn from every text of ``texts(text)``, A-Z as a-z; null counts as empty.

    Path counts of the whole corpus are summed by Spark and written under
    ``folder``, which must be new and on storage that all executors share.
    """
    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(tidy(_count), "path long, n long")
    counted.groupBy("path").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/paths", compression="zstd")
    return ContextModel(texts.sparkSession.read.parquet(f"{folder}/paths"), folder)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as compressed Arrow streams, and after those of each block the distinct paths of its texts."""
    kinds = {"block": pa.int64(), "rows": pa.binary(), "paths": pa.list_(pa.int64())}
    row = lambda *values: pa.record_batch({name: pa.array([value], kind) for (name, kind), value in zip(kinds.items(), values)})
    block, size, found, memory = 0, 0, [], None

    def listed() -> Iterator[pa.RecordBatch]:
        paths = np.unique(np.concatenate(found)).view(np.int64)
        for at in range(0, len(paths), 100_000):
            yield row(block, None, paths[at : at + 100_000])

    for batch in batches:
        for rows in batch_slices(batch):
            if not size:
                block, found, memory = uuid.uuid4().int & (2**63 - 1), [], np.full(1 << MEMORY_BITS, np.iinfo(np.uint64).max)
            for _, data, offsets in text_slices(rows.column("text")):
                paths, _, gaps = _paths(data, offsets)
                paths = np.delete(paths, gaps)
                slot = _slots(paths)
                new = memory[slot] != paths
                found.append(np.unique(paths[new]))
                memory[slot[new]] = paths[new]
                size += len(paths)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(rows)
            yield row(block, sink.getvalue().to_pybytes(), None)
            if size >= BLOCK_BYTES:
                yield from listed()
                size = 0
    if size:
        yield from listed()


def score_texts(docs: DataFrame, model: ContextModel, keep_text: bool = True) -> DataFrame:
    """Add ``log10_probability`` of each whole text, its end included; A-Z count as a-z.

    Null and empty texts have the probability of an immediate end.  A column
    of that name is replaced; others stay.  Without ``keep_text`` the texts are
    not sent back.
    """
    spark, folder = docs.sparkSession, f"{model.folder}/{uuid.uuid4().hex}"
    docs = docs.drop("log10_probability").withColumn("text", F.col("text").cast("string"))
    kept = StructType([f for f in docs.schema.fields if keep_text or f.name != "text"])
    docs.mapInArrow(tidy(_pack), "block long, rows binary, paths array<long>").write.parquet(f"{folder}/blocks", compression="zstd")
    blocks = spark.read.parquet(f"{folder}/blocks")
    asked = blocks.where("paths is not null").select("block", F.explode("paths").alias("path"))
    chances = asked.join(model.chances(asked), "path").select(F.col("block").alias("asker"), "path", F.col("log10").cast("float").alias("log10"))

    def score(packed: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("path").to_numpy())
        known_paths, known_values = known.column("path").to_numpy()[order].view(np.uint64), known.column("log10").to_numpy()[order]
        memory, values_of = np.full(1 << MEMORY_BITS, np.iinfo(np.uint64).max), np.zeros(1 << MEMORY_BITS, np.float32)
        slot = _slots(known_paths)
        memory[slot], values_of[slot] = known_paths, known_values

        def lengths(paths: np.ndarray) -> np.ndarray:
            slot = _slots(paths)
            values = values_of[slot]
            # Of known paths that share a slot, only one is remembered there.
            others = np.flatnonzero(memory[slot] != paths)
            values[others] = known_values[np.minimum(np.searchsorted(known_paths, paths[others]), len(known_paths) - 1)]
            return values

        results = []
        for stream in packed.column("rows"):
            rows = pa.ipc.open_stream(stream.as_buffer()).read_next_batch()
            scores = np.zeros(len(rows))
            for row, data, offsets in text_slices(rows.column("text")):
                paths, starts, gaps = _paths(data, offsets)
                values = lengths(paths)
                values[gaps] = 0
                scores[row : row + len(starts)] = np.add.reduceat(values, starts, dtype=np.float64)
            results.append(pa.table({name: rows.column(name) for name in kept.names} | {"log10_probability": pa.array(scores)}))
        return pa.concat_tables(results)

    packed = blocks.where("rows is not null").select("block", "rows")
    tasks = max(packed.select("block").distinct().count(), 1)  # a task holds about one block, however many there are
    packed, chances = packed.repartition(tasks, "block"), chances.repartition(tasks, "asker")
    return packed.groupBy("block").cogroup(chances.groupBy("asker")).applyInArrow(score, StructType(kept.fields).add("log10_probability", "double"))
