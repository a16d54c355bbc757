"""Near-duplicate documents by MinHash.

Each distinct set of word shingles is signed with the minima of many universal
hash functions.  Documents that agree on all minima of a band share a bucket;
inside a bucket signatures are compared, and what may be alike goes on to an
exact comparison of the full sets.  Connected components come from alternating
large-star and small-star steps.

Exact copies are folded into one representative before any bucket is formed,
so a mass of copies costs one grouping.  No step lists all pairs of a bucket:
within one, a document found alike joins its group and is compared only with
documents that are still apart.

Buckets and candidate groups too large for one task are dealt into parts.  Each
part first looks for links within itself and with one common document.  What
this leaves apart from the group's main component, usually little, then meets
the other parts, so the work on a mass of near copies grows with their number
and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.bits import bit_table, maybe_in
from gridiron.llm.components import connected_components
from gridiron.llm.text import mixed, shingle_sets, text_slices, tidy, whole_groups

#: 25 bands of 5 minima: documents at a similarity of 0.85 miss each other with a chance of 6e-7.
BANDS, ROWS = 25, 5
#: Estimated similarity, below the wanted one, from which sets are compared: five standard errors of 125 minima.
MARGIN = 0.16
#: Shingles (8 bytes each) and signatures (125 bytes each) that one task compares at once.
BLOCK_SHINGLES, BLOCK_SIGNATURES = 4_000_000, 2048

_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BANDS = np.random.default_rng(8).integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The set's smallest value under each universal hash function (multiply, keep the high bits)."""
    best = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        best = np.minimum(best, (_FACTORS[:, None] * shingles[None, at : at + 1024]).min(axis=1))
    return best >> np.uint64(16)


def _signed(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in text_slices(batch.column("text")):
                sets = shingle_sets(data, starts, shingle_words)
                full = [s for s in sets if len(s)]
                sign = np.array([minima(s) for s in full], np.uint64).reshape(len(full), BANDS * ROWS)
                keys = mixed((sign.reshape(-1, BANDS, ROWS) * _BANDS).sum(axis=2, dtype=np.uint64)).view(np.int64)
                has = np.array([len(s) > 0 for s in sets])
                place = np.where(has, has.cumsum() - 1, -1)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(sets)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "print_a": pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        "print_b": pa.array([int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        "bands": pa.array([keys[p] if p >= 0 else [] for p in place], pa.list_(pa.int64())),
                        "signature": pa.array([sign[p].astype(np.uint8).tobytes() if p >= 0 else b"" for p in place], pa.binary()),
                    }
                )

    return run


def grouped_links(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect 0..count-1 exactly as all links would, comparing each item only with items still apart.

    ``alike(i, others)`` says which of ``others`` are linked with ``i``.
    """
    links, apart = [], np.arange(count)
    while len(apart) > 1:
        reached, apart = [int(apart[0])], apart[1:]
        while reached and len(apart):
            item = reached.pop()
            hits = alike(item, apart)
            if hits.any():
                found = apart[hits].tolist()
                links += [(item, other) for other in found]
                reached += found
                apart = apart[~hits]
    return links


def _edges(a: list, b: list) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _bucket_links(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the members of each bucket whose signatures agree in a share ``least`` of the minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, ids = table.column("block").to_numpy(), table.column("doc_id").to_numpy()
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            a, b = [], []
            for start, end in zip(bounds, bounds[1:]):
                own = signs[start:end]
                for i, j in grouped_links(end - start, lambda i, others: (own[others] == own[i]).mean(axis=1) >= least):
                    a.append(ids[start + i])
                    b.append(ids[start + j])
            yield _edges(a, b)

    return run


def _set_links(shingle_words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between documents of each group whose full sets are alike: 100 * shared >= percent * all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, ids = table.column("block").to_numpy(), table.column("doc_id").to_numpy()
            sets: list[np.ndarray] = []
            for _, data, starts in text_slices(table.column("text").combine_chunks()):
                sets += shingle_sets(data, starts, shingle_words)
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            a, b = [], []
            for start, end in zip(bounds, bounds[1:]):
                own = sets[start:end]
                sizes = np.array([len(s) for s in own])
                codes = np.split(np.unique(np.concatenate(own), return_inverse=True)[1], sizes.cumsum()[:-1])
                mark = np.zeros(int(sizes.sum()) + 1, bool)

                def alike(i: int, others: np.ndarray) -> np.ndarray:
                    out = (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])) & (sizes[others] > 0)
                    near = others[out]
                    if len(near):
                        mark[codes[i]] = True
                        shared = np.add.reduceat(mark[np.concatenate([codes[j] for j in near])], np.append(0, sizes[near].cumsum()[:-1]), dtype=np.int64)
                        mark[codes[i]] = False
                        out[out] = 100 * shared >= percent * (sizes[near] + sizes[i] - shared)
                    return out

                for i, j in grouped_links(end - start, alike):
                    a.append(ids[start + i])
                    b.append(ids[start + j])
            yield _edges(a, b)

    return run


def _grouping_links(members: DataFrame, limit: int, compare: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Links ``(a, b)`` that connect documents as all links within the bags of ``members(bag, doc_id, size)`` would.

    ``compare`` takes ``(doc_id, block)`` and returns the links ``(a, b)`` that
    connect each block.  The sizes in a block add up to ``limit`` or so.
    """
    spark = members.sparkSession
    bags = members.groupBy("bag").agg(F.count("*").alias("n"), F.sum("size").alias("all"), F.min("doc_id").alias("least")).where("n > 1")
    bags.select("bag", "least", F.when(F.col("all") <= limit, 1).otherwise(F.ceil(F.col("all") * 2 / limit)).cast("int").alias("parts")).write.parquet(f"{folder}/bags")
    bags = spark.read.parquet(f"{folder}/bags")
    dealt = lambda parts: F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    part = F.when(F.col("doc_id") == F.col("least"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(dealt(F.col("parts"))))
    compare(members.join(bags, "bag").select("doc_id", "bag", F.explode(part).alias("part")).select("doc_id", F.xxhash64("bag", "part").alias("block"))).write.parquet(f"{folder}/within")
    within = spark.read.parquet(f"{folder}/within")
    large = bags.where("parts > 1")
    if large.isEmpty():
        return within

    found = connected_components(within, f"{folder}/within-groups")
    own = members.join(large.select("bag"), "bag").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    own = own.select("bag", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    sizes = own.groupBy("bag", "component").agg(F.sum("size").alias("size"))
    split = sizes.groupBy("bag").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("main_size"), F.sum("size").alias("all"), F.count("*").alias("n"))
    parts = lambda size: F.ceil(size * 2 / limit).cast("int")
    split.where("n > 1").select("bag", "main", parts(F.col("main_size")).alias("main_parts"), parts(F.col("all") - F.col("main_size")).alias("rest_parts")).write.parquet(f"{folder}/split")
    own = own.join(spark.read.parquet(f"{folder}/split"), "bag").withColumn("is_main", F.col("component") == F.col("main"))
    # Parts 0 to rest_parts - 1 hold the rest.  They meet one another and the main component's parts, which do not meet.
    own = own.withColumn("part", F.when(F.col("is_main"), F.col("rest_parts") + dealt(F.col("main_parts"))).otherwise(dealt(F.col("rest_parts"))))
    others = F.sequence(F.lit(0), F.col("rest_parts") - 1 + F.when(F.col("is_main"), 0).otherwise(F.col("main_parts")))
    across = own.select("doc_id", "bag", "part", F.explode(others).alias("other"))
    across = compare(across.select("doc_id", F.xxhash64("bag", F.least("part", "other"), F.greatest("part", "other")).alias("block")))
    return across.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are alike: ``percent`` of the shingles of both are shared.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id`` (smallest doc_id reachable over links, itself
    included) and ``kept`` (it is that document).  Other columns of ``docs``
    are not read.

    * Null, empty and blank texts have no shingles and no links.
    * A text of fewer than ``shingle_words`` words is one shingle.
    * Rows that repeat a doc_id count as one document with the links of all.
    * A row without doc_id has no component and is kept.
    * ``folder`` must be new and on storage that all executors share.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs.mapInArrow(
        tidy(_signed(shingle_words)),
        "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, signature binary",
    ).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    prints = ["n_shingles", "print_a", "print_b"]
    # Written, so that Spark can split the join below where one text has very many copies.
    known.groupBy(*prints).agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    copies = known.select("doc_id", *prints).join(firsts, prints).select("doc_id", "first_id")

    single = known.join(firsts.select(F.col("first_id").alias("doc_id"), *prints), ["doc_id", *prints], "left_semi")

    def alike_signatures(blocks: DataFrame) -> DataFrame:
        signatures = blocks.join(single.select("doc_id", "signature"), "doc_id").repartition("block").sortWithinPartitions("block", "doc_id")
        return signatures.mapInArrow(tidy(_bucket_links(percent / 100 - MARGIN)), "a long, b long")

    def alike_sets(blocks: DataFrame) -> DataFrame:
        # Most documents are like no other, so their texts are left out before any shuffle.
        table = bit_table(blocks.select(F.xxhash64("doc_id")))
        listed = F.pandas_udf(lambda hashes: pd.Series(maybe_in(table, hashes.to_numpy().view(np.uint64))), "boolean")
        texts = docs.where("doc_id IS NOT NULL").where(listed(F.xxhash64("doc_id"))).join(blocks, "doc_id").repartition("block").sortWithinPartitions("block", "doc_id")
        return texts.mapInArrow(tidy(_set_links(shingle_words, percent)), "a long, b long")

    buckets = single.select(F.explode("bands").alias("bag"), "doc_id", F.lit(1).alias("size"))
    groups = connected_components(_grouping_links(buckets, BLOCK_SIGNATURES, alike_signatures, f"{folder}/likely"), f"{folder}/groups")
    sizes = single.groupBy("doc_id").agg(F.sum("n_shingles").alias("size"))
    members = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("bag")).join(sizes, "doc_id")
    links = _grouping_links(members, BLOCK_SHINGLES, alike_sets, f"{folder}/alike")
    links = links.unionByName(copies.where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    components = connected_components(links, f"{folder}/links")
    return (
        signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
