"""Language identification by error-correcting output codes.

Each learned language has a codeword.  For every bit a binary n-gram
classifier tells the languages whose codeword has the bit from the others.
Its weights are log-odds of hashed byte trigrams, counted over all training
texts by one aggregation.  A text's bits are decoded to the codeword with the
least loss, each bit weighted by how well its classifier separates; a text
whose two best codewords are about as near is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.text import add_from_text, text_slices, tidy

GRAMS = 1 << 16
UNKNOWN = "und"
#: Codewords of up to this many languages are exhaustive (2^(n-1) - 1 bits); beyond it they are random.
EXHAUSTIVE = 5

#: Bytes as trigrams see them: letters in small type, all other ASCII as a space.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` (languages x bits, -1 or 1), ``weights`` (bits x trigrams) and each bit's ``trust``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed trigram that starts at each byte; GRAMS (no trigram) for the last two bytes of a text."""
    grams = np.full(len(data), GRAMS, np.uint32)
    if len(data) > 2:
        b = _LETTERS[data]
        grams[:-2] = ((b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))) >> np.uint32(16)
        ends = offsets[1:][np.diff(offsets) > 0]
        grams[ends - 1] = GRAMS
        grams[np.maximum(ends - 2, 0)] = GRAMS
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for row, data, offsets in text_slices(batch.column("text")):
            grams = _trigrams(data, offsets)
            for i in range(len(offsets) - 1):
                own = seen.setdefault(langs[row + i], np.zeros(GRAMS + 1, np.int64))
                np.add.at(own, grams[offsets[i] : offsets[i + 1]], 1)
    for lang, counts in seen.items():
        at = np.flatnonzero(counts[:GRAMS])
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "gram": pa.array(at, pa.int64()), "n": pa.array(counts[at])})


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; every column splits the languages, and rows lie far apart."""
    if languages <= EXHAUSTIVE:
        numbers = np.arange(1, 2 ** max(languages - 1, 0))
        return np.array([(numbers >> i & 1) * 2 - 1 for i in range(languages)]).reshape(languages, len(numbers))
    bits, best, distance = 12 * int(np.ceil(np.log2(languages))), None, -1
    for seed in range(50):
        codes = np.random.default_rng(seed).integers(0, 2, (languages, bits)) * 2 - 1
        apart = ((bits - codes @ codes.T) // 2 + np.eye(languages, dtype=int) * bits).min()
        if apart > distance and (abs(codes.sum(axis=0)) < languages).all():
            best, distance = codes, apart
    return best


def train_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled(text, lang)`` with a language; null or empty texts teach nothing.

    The driver gets one count per language and trigram hash, however many texts there are.
    """
    rows = labelled.where("lang IS NOT NULL").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = rows.mapInArrow(tidy(_count), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts.column("lang").to_pylist()))
    table = np.zeros((len(languages), GRAMS))
    if languages:
        place = np.searchsorted(languages, counts.column("lang").to_pylist())
        table[place, counts.column("gram").to_numpy()] = counts.column("n").to_numpy()
    share = (table + smoothing) / (table.sum(axis=1, keepdims=True) + smoothing * GRAMS)
    codes = codewords(len(languages))
    weights, trust = np.zeros((codes.shape[1], GRAMS + 1), np.float32), np.zeros(codes.shape[1])
    for bit, code in enumerate(codes.T):
        one, other = share[code > 0].mean(axis=0), share[code < 0].mean(axis=0)
        weights[bit, :GRAMS] = np.log(one / other)
        trust[bit] = ((one - other) * weights[bit, :GRAMS]).sum()
    return LanguageModel(languages, codes, weights, trust / trust.sum() if len(trust) else trust)


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest language of each row of bit margins, and the probabilities of all languages."""
    loss = (np.logaddexp(0, -margins[:, None, :] * model.codes[None]) * model.trust).sum(axis=2) * model.codes.shape[1]
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), likely / likely.sum(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` to every row of ``docs``.

    Only ``text`` is looked at, all of it.  A null text, a text without any
    letter, and every text when no language was learned get ``und`` with score
    0.  Columns of ``docs`` with these three names are replaced; others stay.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for row, data, offsets in text_slices(texts) if model.languages else ():
            grams, size = _trigrams(data, offsets), np.diff(offsets)
            full = np.flatnonzero(size)
            if len(full):
                sums = np.zeros((len(full), len(model.weights)))
                for bit, weights in enumerate(model.weights):
                    sums[:, bit] = np.add.reduceat(weights[grams], offsets[full], dtype=np.float64)
                best, likely = decode(model, sums / np.sqrt(size[full])[:, None])
                names[row + full] = np.array(model.languages, object)[best]
                scores[row + full] = likely.max(axis=1)
        letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        names[~letters], scores[~letters] = UNKNOWN, 0
        return {"lang_pred": pa.array(names, pa.string()), "lang_score": pa.array(scores), "lang_ambiguous": pa.array(scores < ambiguous_below)}

    return add_from_text(docs, "lang_pred string, lang_score double, lang_ambiguous boolean", compute, keep_text)
