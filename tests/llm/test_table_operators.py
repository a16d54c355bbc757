"""Operators that compare rows with one another: brute-force checks on small made-up tables."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridiron.llm import contamination, near_duplicates, queries, token_files, top_k, url_trust
from gridiron.llm.components import connected_components


def _brute_components(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("shingles, signatures", [(near_duplicates.BLOCK_SHINGLES, near_duplicates.BLOCK_SIGNATURES), (300, 4)])
def test_near_duplicates_match_brute_force(spark, scratch, shingles, signatures, monkeypatch):
    """Edited copies at every distance, copies, short and empty texts; also with buckets and groups dealt into parts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", signatures)
    draw = random.Random(1)
    base = [f"w{draw.randint(0, 10**6)}" for _ in range(120)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One  TWO", 5: "two one"}
    for i in range(10, 60):
        words = list(base)
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(120)] = f"e{draw.randint(0, 10**6)}"
        texts[i] = " ".join(words)
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + [(None, texts[10], "x")], "doc_id long, text string, component_id string")
    got = near_duplicates.near_duplicates(docs, f"{scratch}/n", 5, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == _brute_components(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows) + 1
    assert near_duplicates.near_duplicates(docs.where("false"), f"{scratch}/e").count() == 0


def test_components_of_a_long_chain_and_a_star(spark, scratch):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 240)] + [(7, 7), (None, 3), (160, 100)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), scratch + "/c").collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in (5, *range(200, 240))}}


def test_reordered_benchmark_items_are_caught(spark, scratch):
    item = [f"q{i}" for i in range(40)]
    other = " ".join(f"z{i}" for i in range(3000))
    docs = [
        (1, f"{other} {' '.join(item)}, {other}"), (2, f"{' '.join(item[20:])} {other} {' '.join(item[:20])}".upper()),
        (3, other), (4, " ".join(item[:12]) + other), (5, None), (6, ""), (None, " ".join(item)), (7, other), (7, " ".join(item)),
    ]
    items = [(1, " ".join(item)), (2, "a b"), (3, None), (4, ""), (None, other)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in contamination.contaminated(docs, items, f"{scratch}/a").collect()}
    assert found == {(1, 1): 1.0, (2, 1): 1.0, (7, 1): 1.0}
    assert contamination.contaminated(docs.where("false"), items, f"{scratch}/b").count() == 0
    assert contamination.contaminated(docs, items.where("false"), f"{scratch}/c").count() == 0


def test_token_files_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(9, "the last one"), (3, None), (-4, "first words"), (5, ""), (5, "a  b \n"), (8, "long text " * 3000)]
    docs = spark.createDataFrame(rows + [(None, "no id")], "doc_id long, text string").repartition(3)
    total = token_files.write_token_files(docs, path, f"{scratch}/t")
    got = sorted(map(tuple, token_files.read_token_files(spark, f"{scratch}/t").collect()), key=lambda r: r[1])
    ids = {t: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [0] for _, t in [*rows, (None, "no id")]}
    assert [r[0] for r in got] == [None, -4, 3, 5, 5, 8, 9] and [r[1] for r in got] == np.cumsum([0] + [r[2] for r in got[:-1]]).tolist()
    assert total == sum(map(len, ids.values())) == got[-1][1] + got[-1][2]
    assert sorted(r[3] for r in got) == sorted(zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids.values())
    assert token_files.write_token_files(docs.where("false"), path, f"{scratch}/e") == 0 and token_files.read_token_files(spark, f"{scratch}/e").count() == 0


def test_top_k_matches_brute_force(spark, scratch, monkeypatch):
    """Ties, repeated vectors, nulls, non-finite components and vectors of other lengths."""
    monkeypatch.setattr(top_k, "BLOCK", 7)
    draw = np.random.default_rng(0)
    vectors = {i: draw.integers(-3, 4, 5).tolist() for i in range(1, 90)} | {90 + i: [1, 1, 1, 1, 1] for i in range(20)} | {200: [2, 2]}
    rows = [(i, [x / 1024 for x in v]) for i, v in vectors.items()] + [(300, None), (310, [1.0, None]), (320, [float("nan")]), (330, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    numbers = df.select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("numbers"))
    found = sorted(map(tuple, top_k.top_k(numbers, F.col("vec_id") % 10 == 0, f"{scratch}/k", 4).collect()))
    expected = []
    for q in (i for i in vectors if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert found == sorted(expected)
    assert top_k.top_k(numbers.where("false"), F.lit(True), f"{scratch}/e").count() == 0
    assert top_k.top_k(numbers.where("vec_id IN (10, 20)"), F.lit(True), f"{scratch}/f").count() == 2


def test_urls_rules_and_links(spark, scratch):
    link = '<a class="x" href="https://SPAM.example.com/x">go</a><a href="/own">here</a>'
    pages = [
        (1, "https://A.Example.net/en/1?x#y", None), (2, "http://b.net/de/", "<p>"), (3, "https://c.org/fr/", '<A HREF=//good.info/a>'), (4, "https://x.example.com/de/1", link),
        (5, "https://good.info", ""), (6, "https://linker.info/a", '<a href="http://b.net/q">'), (7, None, None), (8, "no scheme/de/", None), (9, "https://notnet/", None), (9, "https://notnet/", None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_trust.judge_urls(df, f"{scratch}/u").collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in got.items()} == {
        1: ("a.example.net", "/en/1", "example.net/en/"), 2: ("b.net", "/de/", "net/"), 3: ("c.org", "/fr/", "org/fr/"), 4: ("x.example.com", "/de/1", "example.com/de/"),
        5: ("good.info", "", None), 6: ("linker.info", "/a", None), 7: ("", "", None), 8: ("", "", None), 9: ("notnet", "/", None),
    }
    # good.info is linked from an allowed host; linker.info links to a blocked one.
    assert [got[i].verdict for i in range(1, 10)] == ["allow", "block", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert url_trust.judge_urls(df.where("false"), f"{scratch}/e").count() == 0


def test_pipeline_keeps_clean_documents(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        if name == "quality":
            good = labels.where("quality = 1").join(docs, "doc_id", "left_semi")
            assert kept.join(good, "doc_id", "left_semi").count() >= 0.97 * good.count()
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    odd = spark.createDataFrame([(1, None, None, None, None), (None, "a text", "en", None, 3), (None, "a text", "en", None, 3)], docs.schema)
    names = {"lang": "spans", "source": "redacted"}  # columns that operators add under the same names
    for df in (odd, odd.withColumnsRenamed(names).withColumns({"key": F.lit(7), "row": F.lit(8), "quality_score": F.lit("x")}), odd.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, df, small)
            copies = 1 if name == "near_duplicates" and not df.isEmpty() else 0  # one of two equal texts goes, also without ids
            assert kept.count() == df.count() - copies
            if name != "tokens":
                assert kept.columns == df.columns and not kept.drop("n_chars").exceptAll(df.drop("n_chars")).count()


def _plain_tiling(item: list[int], text: list[int], least: int) -> int:
    """Greedy string tiling word by word."""
    item, text, covered = list(item), list(text), 0
    while True:
        size, runs = least, []
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n] is not None:
                    n += 1
                if n >= size:
                    runs = (runs if n == size else []) + [(a, b)]
                    size = n
        if not runs:
            return covered
        for a, b in runs:
            if None not in item[a : a + size] and None not in text[b : b + size]:
                item[a : a + size] = text[b : b + size] = [None] * size
                covered += size


def test_tiling_equals_plain_greedy_tiling():
    draw = random.Random(4)
    for _ in range(150):
        item, text = ([draw.randint(1, 30) for _ in range(size)] for size in (24, 40))
        for _ in range(3):
            at, to, size = draw.randrange(16), draw.randrange(30), draw.randint(3, 8)
            text[to : to + size] = item[at : at + size]
        # Distinct words make the order in which equal tiles are taken irrelevant.
        item = list(dict.fromkeys(item))
        words = [np.array(w, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1 << 40) for w in (item, text)]
        found = contamination.tiled_words(*words)
        assert found == _plain_tiling(item, text, contamination.TILE_WORDS)
        assert contamination.most_tiled(words[0], np.unique(contamination._rolling(words[1], 3)), 3) >= found


def test_a_common_opening_and_short_items(spark, scratch):
    opening = "which of the following is true about"
    items = [(i, f"{opening} " + " ".join(f"i{i}w{k}" for k in range(20))) for i in range(300)] + [(900, "Snow fell."), (901, "yes no maybe so")]
    docs = [(i, f"{opening} " + " ".join(f"d{i}w{k}" for k in range(50))) for i in range(600)] + [(1000, "and then " + items[5][1]), (1001, "the snow, fell!"), (1002, "snow had fell")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated(docs, items, f"{scratch}/a").collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(1000, 5, 1.0), (1001, 900, 1.0)}


def test_alike_vectors_share_blocks_that_others_skip(monkeypatch, spark, scratch):
    """Queries beside one of many clusters read few of the blocks; results stay exact."""
    monkeypatch.setattr(top_k, "BLOCK", 16)
    draw = np.random.default_rng(3)
    vectors = (np.repeat(draw.standard_normal((40, 24)) * 1000, 32, axis=0) + draw.standard_normal((1280, 24)) * 20).astype(int)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, numbers array<long>").repartition(3)
    found = {(r.query_id, r["rank"]): r.score for r in top_k.top_k(rows, F.col("vec_id") % 100 == 0, f"{scratch}/k", 5).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, np.iinfo(np.int64).min)
    assert found == {(q, r + 1): s for q in range(0, 1280, 100) for r, s in enumerate(sorted(scores[q].tolist(), reverse=True)[:5])}

    read, product = [], top_k._product
    monkeypatch.setattr(top_k, "_product", lambda a, b: read.append(len(b)) or product(a, b))
    parts = [int(name[5:10]) for name in os.listdir(f"{scratch}/k") if name.endswith(".ids")]
    query = pa.record_batch({"vec_id": pa.array([0]), "numbers": pa.array([vectors[0].tolist()])})
    list(top_k._search(f"{scratch}/k", sorted(parts), 24, 5)(iter([query])))
    assert len(read) - 2 * len(parts) < 1280 / 16 / 2


def test_names_under_a_registry_do_not_share_distrust(spark, scratch):
    rules = (("block", "shop.co.uk", "/"), ("block", "bad.com", "/"))
    hosts = ["shop.co.uk", "good.co.uk", "news.co.uk", "bad.com", "sub.news.co.uk"]
    pages = spark.createDataFrame([(i, f"http://{h}/", None) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    got = {r.host: r.verdict for r in url_trust.judge_urls(pages, f"{scratch}/u", rules).collect()}
    assert got == {"shop.co.uk": "block", "good.co.uk": "allow", "news.co.uk": "allow", "bad.com": "block", "sub.news.co.uk": "allow"}


def test_trust_equals_plain_pagerank(spark, scratch):
    draw = random.Random(9)
    names = [f"h{i}.com" for i in range(12)]
    links = {name: [draw.choice(names) for _ in range(4)] for name in names}
    pages = [(name, "".join(f'<a href="http://{to}/">x</a>' for to in links[name]), {0: "allow", 1: "block"}.get(i)) for i, name in enumerate(names)]
    got = {r.host: (r.trust, r.distrust) for r in url_trust.host_trust(spark.createDataFrame(pages, "host string, html string, ruled string"), f"{scratch}/h").collect()}
    step = np.array([[sum(to == b for to in links[a]) * (a != b) for b in names] for a in names], float)
    for kind, matrix, seed in ((0, step, 0), (1, step.T, 1)):
        out = matrix.sum(axis=1, keepdims=True)
        matrix = matrix / np.where(out > 0, out, 1)
        start = np.eye(12)[seed]
        score = start
        for _ in range(60):
            score = url_trust.DAMPING * score @ matrix + (1 - url_trust.DAMPING) * start
        assert np.allclose([got.get(name, (0, 0))[kind] for name in names], score, atol=2 * url_trust.TOLERANCE)


def test_one_row_of_probabilities_for_each_document(spark, scratch):
    """Repeated ids, repeated rows and rows without an id or text."""
    rows = [(1, "one two"), (1, "one three"), (1, "one three"), (None, "one two"), (None, None), (2, ""), (3, "two two two")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.document_probabilities(spark, scratch).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 3), (1, 3), (1, 3), (1, 3), (2, 1), (3, 4)]
    assert all(r.score < 0 and r.base_score < 0 for r in got)
