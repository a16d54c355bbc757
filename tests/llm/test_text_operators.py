"""Operators over whole texts: exact results on odd rows, and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridiron.llm import bpe, context_model, language_id, personal_data, quality, queries, word_model
from gridiron.llm.text import word_hashes, flat_text
from gridiron.llm.word_pool import WordPool, load_tokenizer, word_pool

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "A b  c", "é x ü 12.5", "x" * 9000, "word " * 5000, "word " * 5000, "1 2 3 !!"]
SCHEMA = "doc_id long, text string, lang string, lang_pred int, quality_score string, ids int, spans int, log10_probability int"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, very long and repeated texts, repeated and null ids, and columns named like results."""
    rows = [(i, t, None, 1, "x", 2, 3, 4) for i, t in enumerate(ODD_TEXTS)] + [(1, "again", "en", 1, "x", 2, 3, 4), (None, "no id", "en", 1, "x", 2, 3, 4)]
    return spark.createDataFrame(rows, SCHEMA)


def test_word_hashes_tell_words_apart_and_do_not_depend_on_blocks():
    texts = pa.array(ODD_TEXTS + ["The cat  THE\tcat\x0bend"])
    data, offsets = flat_text(texts)
    hashes, first, _ = word_hashes(data, offsets)
    words = [w.lower() for t in texts.to_pylist() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert len(set(zip(hashes.tolist(), words))) == len(set(words)) == len(set(hashes.tolist())) and first[-1] == len(words)
    assert (word_hashes(data, offsets, block=50)[0] == hashes).all()


@pytest.mark.parametrize("add", [
    lambda df: language_id.identify_languages(df, language_id.train_language_model(df)),
    lambda df: quality.score_quality(df, quality.train_quality_model(df, df.select("doc_id", F.lit(1).alias("quality")))),
    lambda df: bpe.encode_texts(df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda df: personal_data.find_personal_data(df, personal_data.train_secret_model(steps=20)),
])
def test_every_row_is_kept_and_clashing_columns_are_replaced(odd, add):
    for df in (odd, odd.where("false")):
        result = add(df)
        assert len(set(result.columns)) == len(result.columns) and set(odd.columns) <= set(result.columns)
        assert sorted(map(str, (r.text for r in result.collect()))) == sorted(map(str, (r.text for r in df.collect())))


def test_languages_without_letters_are_unknown(odd):
    labelled = odd.sparkSession.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    found = {r.text: r for r in language_id.identify_languages(odd, language_id.train_language_model(labelled)).collect()}
    assert all(found[t].lang_pred == "und" and found[t].lang_score == 0 for t in (None, "", " ", "1 2 3 !!"))
    assert found["word " * 5000].lang_pred in ("en", "de") and 0 <= found["a"].lang_score <= 1


def test_codewords_differ():
    for n in (2, 3, 4, 5, 6, 20):
        codes = language_id.codewords(n)
        assert len(np.unique(codes, axis=0)) == n and (abs(codes.sum(axis=0)) < n).all()


def test_held_out_languages_and_quality(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    langs = queries.document_languages(spark, medium).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    marks = queries.document_quality(spark, medium).where("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    assert marks.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_joined_parts_encode_as_the_whole(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, pool = load_tokenizer(path), word_pool(path)
    draw = random.Random(5)
    bits = ["a", "the", "'s", "'", "!!", "<|endoftext|>", "<|", " ", " ", "  ", "\n", "é", "́", "23", "ñ", "日本", "😀", "ing", " "]
    texts = ODD_TEXTS + ["".join(draw.choices(bits, k=draw.randint(1, 300))) for _ in range(300)] + ["ab" * 3000]
    for part in (9, 64, 4096):
        ids = bpe.encode_array(pool, pa.array(texts), part)
        whole = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert ids.to_pylist() == whole
    assert bpe.decode_array(path, ids).to_pylist() == [tokenizer.decode(i, skip_special_tokens=False) for i in whole]


def test_a_full_pool_starts_anew(monkeypatch):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr("gridiron.llm.word_pool.POOL_CHARS", 10)
    pool = WordPool(tokenizer, spaced=True)
    for text in ("some longer words here", "other words here", "some longer words here"):
        assert pool.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_patterns_match_plain_expressions():
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    plain = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    )
    draw = random.Random(2)
    bits = ["1", "12", "4111111111111111", ".", "-", " ", "@", "a", "b_", "+", "(", "é", "x.y", "255", "@a.b", "%", "\n", "0"]
    for _ in range(3000):
        text = "".join(draw.choices(bits, k=draw.randint(1, 30)))
        assert personal_data.pattern_spans(text) == [(k, *m.span()) for k, r, ok in plain for m in re.finditer(r, text) if ok(m[0])]


def test_secrets_are_found_and_redacted(spark):
    # An invented address and invented secrets.
    texts = ['é api token = "a81bc7d0e9f24c6610bb" and on', "the password=zk41x09fq7 for it", "write to ann@mail.example.org now", "a plain line = nothing", None]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), personal_data.train_secret_model()).collect()
    assert {r.text: r.redacted for r in found} == {
        texts[0]: 'é api token = "[SECRET]" and on', texts[1]: "the password=[SECRET] for it", texts[2]: "write to [EMAIL] now", texts[3]: texts[3], None: None,
    }


def test_labelled_secrets_are_never_dropped():
    # Invented secrets.
    value = "a81bc7d0e9f24c6610bb"
    for word, secret in ((f'"{value}"###', value), (f'key="{value}")]}}>', value), (f"{value}.", value), (f'"{value}"</b>', f'"{value}"</b>'), ("zk4x", "zk4x")):
        start, end = personal_data._secret_span(f"é {word}", 2, 2 + len(word))
        assert f"é {word}"[start:end] == secret


def test_settled_words_do_not_change_the_best_path():
    """Decoding only unsettled stretches gives the labels of decoding every word."""
    model = personal_data.train_secret_model(steps=60)
    shapes = np.random.default_rng(0).integers(0, personal_data.SHAPES, 4000)
    first = np.array([0, 0, 7, 1500, 4000])
    scores = model.scores(shapes, first)
    whole = np.concatenate([personal_data._decode(scores[a:b][None], model.moves)[0] for a, b in zip(first, first[1:]) if b > a])
    assert (personal_data.label_secrets(model, shapes, first) == whole.astype(bool)).all()


def test_context_chances_add_up_to_one(spark, small, scratch):
    model = context_model.train_context_model(spark.read.parquet(f"{small}/documents.parquet"), scratch)
    for context in (b"\0\0\0\0\0", b" the ", b"qqqqq", b"\0\0 th"):
        every = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context, "big") << 8)
        assert math.isclose((10 ** model.log10(every)).sum(), 1, rel_tol=1e-9)
    empty = context_model.train_context_model(spark.createDataFrame([], "text string"), f"{scratch}/empty")
    assert math.isclose(empty.log10(np.array([97], np.uint64))[0], -math.log10(256))


def test_rare_contexts_stay_known_in_a_large_corpus(spark, scratch):
    texts = spark.range(400).select(F.lit("ab" * 1000).alias("text")).union(spark.createDataFrame([("xquiz",)], "text string"))
    model = context_model.train_context_model(texts, scratch)
    once = np.array([int.from_bytes(b"xquiz\0", "big")], np.uint64)
    assert math.isclose(model.log10(once)[0], math.log10(0.5))


def test_texts_have_the_chances_of_their_bytes(odd, scratch):
    model = context_model.train_context_model(odd.where("doc_id > 3"), scratch)
    padded = {r.text: b"\0" * 5 + (r.text or "").encode().lower() + b"\0" for r in odd.collect()}
    paths = {t: [int.from_bytes(p[i : i + 6], "big") for i in range(len(p) - 5)] for t, p in padded.items()}
    every = np.unique(np.array([p for own in paths.values() for p in own], np.uint64))
    chance = dict(zip(every.tolist(), model.log10(every)))
    for keep_text in (True, False):
        scored = context_model.score_texts(odd, model, keep_text)
        assert set(scored.columns) == set(odd.columns) - (set() if keep_text else {"text"})
        expected = sorted((str(r.doc_id), sum(chance[p] for p in paths[r.text])) for r in odd.collect())
        got = sorted((str(r.doc_id), r.log10_probability) for r in scored.collect())
        assert [i for i, _ in got] == [i for i, _ in expected] and np.allclose([x for _, x in got], [x for _, x in expected], rtol=1e-5)
    assert context_model.score_texts(odd.where("false"), model).count() == 0


def test_word_scores_match_plain_counting(odd, scratch):
    trained = F.col("doc_id") % 2 == 0
    rows = odd.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained")).collect()
    tokens = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")] + [None] for r in rows]
    counts: dict = {}
    for r, words in zip(rows, tokens):
        for w in words if r.trained else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    score = lambda words: sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
    expected = sorted((str(r.doc_id), len(w), sum(x in counts for x in w), total, round(score(w), 4)) for r, w in zip(rows, tokens))
    got = word_model.word_scores(odd, trained, scratch + "/w").collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == expected
    assert word_model.word_scores(odd.where("false"), trained, scratch + "/e").count() == 0


def test_long_texts_full_of_secrets_take_seconds(spark):
    # Invented secrets.
    secrets = " ".join(f'token = "{i:032x}"' for i in range(0x9F3B1C77A0DE, 0x9F3B1C77A0DE + 20_000))
    texts = [secrets, "token = 4be01d93c7f85a22" + "_" * 100_000, "_" * 100_000, "a@b.co " * 20_000 + secrets[:100_000]]
    started = time.monotonic()
    found = personal_data._spans(personal_data.train_secret_model(), pa.array(texts))
    assert time.monotonic() - started < 20
    assert len(found[0]) > 19_000 and all(texts[0][a:b].isalnum() for kind, a, b in found[0] if kind == "secret")
