"""Byte-pair encoding and decoding of texts of any length, by tree concatenation.

A long text is halved until its parts are short.  All parts of a batch are
encoded together, and then joined in pairs, up the tree.  At each join a
window of text around it is encoded anew; it grows until the window has a
token in common with the encoding on either side of the join.  The tokens up to there,
the window's own and those after it are then exactly the encoding of the whole:
every two neighbours among them also stand together in some encoding of a part.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridiron.llm.text import add_from_text
from gridiron.llm.word_pool import WordPool, load_tokenizer, word_pool

#: Characters of a part that is not halved further, and of text on each side of a join that the first window holds.
PART_CHARS, WINDOW_CHARS = 4096, 24


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many tokens two encodings have in common from their start."""
    size = min(len(one), len(other))
    differ = np.flatnonzero(one[:size] != other[:size])
    return int(differ[0]) if len(differ) else size


def join(tokenizer: Tokenizer, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of ``text`` from those of ``text[:middle]`` and ``text[middle:]``."""
    reach = WINDOW_CHARS
    while True:
        start, end = max(0, middle - reach), min(len(text), middle + reach)
        # Whole words agree at once, so the window begins and ends at blanks if there are any near.
        start = 0 if not start else max(text.rfind(" ", max(0, start - reach), start), start - reach, 0) if " " in text[max(0, start - reach) : start] else start
        end = text.find(" ", end, end + reach) if " " in text[end : end + reach] else end
        before, across, after = (tokenizer.encode(t, add_special_tokens=False) for t in (text[start:middle], text[start:end], text[middle:end]))
        window = np.array(across.ids, np.int32)
        places = {(a + start, i): n for n, ((a, _), i) in enumerate(zip(across.offsets, across.ids))}
        # On the left: the first token that the left part, its tail alone and the window have at the same place.
        from_left, keep_left = (0, 0) if not start else (None, 0)
        if start:
            tail = np.array(before.ids, np.int32)
            same = _agreeing(tail[::-1], left[::-1])
            for n in range(len(tail) - same, len(tail)):
                at = places.get((before.offsets[n][0] + start, before.ids[n]))
                if at is not None:
                    from_left, keep_left = at, len(left) - len(tail) + n
                    break
        # On the right: the last such token.
        to_right, skip_right = (len(window), len(right)) if end == len(text) else (None, 0)
        if end < len(text):
            for n in range(_agreeing(np.array(after.ids, np.int32), right) - 1, -1, -1):
                at = places.get((after.offsets[n][0] + middle, after.ids[n]))
                if at is not None:
                    to_right, skip_right = at + 1, n + 1
                    break
        if from_left is not None and to_right is not None and from_left < to_right or (not start and end == len(text)):
            return np.concatenate([left[:keep_left], window[from_left:to_right], right[skip_right:]])
        reach *= 2


def _halves(start: int, end: int, part: int) -> list[int]:
    """Ends of the parts into which halving cuts a text."""
    if end - start <= part:
        return [end]
    middle = (start + end) // 2
    return _halves(start, middle, part) + _halves(middle, end, part)


def _tree(tokenizer: Tokenizer, text: str, start: int, end: int, parts: list[np.ndarray], part: int) -> np.ndarray:
    """Join the encoded parts of ``text[start:end]``, taken from the front of ``parts``."""
    if end - start <= part:
        return parts.pop(0)
    middle = (start + end) // 2
    left, right = _tree(tokenizer, text, start, middle, parts, part), _tree(tokenizer, text, middle, end, parts, part)
    return join(tokenizer, text[start:end], middle - start, left, right)


def encode_array(pool: WordPool, texts: pa.Array, part: int = PART_CHARS) -> pa.ListArray:
    """Each text's ids; null and empty texts have none."""
    long = np.flatnonzero(pc.greater(pc.utf8_length(texts), part).fill_null(False).to_numpy(zero_copy_only=False))
    if not len(long):
        ids, starts = pool.encode(texts)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
    whole = {int(i): texts[int(i)].as_py() for i in long}
    cuts = {i: _halves(0, len(t), part) for i, t in whole.items()}
    pieces = [t[a:b] for i, t in whole.items() for a, b in zip([0, *cuts[i]], cuts[i])]
    short = pc.if_else(pa.array(np.isin(np.arange(len(texts)), long)), "", texts)
    ids, starts = pool.encode(pa.concat_arrays([short, pa.array(pieces, short.type)]))
    encoded, at = [ids[a:b] for a, b in zip(starts, starts[1:])], len(texts)
    for i, text in whole.items():
        encoded[i] = _tree(pool.tokenizer, text, 0, len(text), encoded[at : at + len(cuts[i])], part)
        at += len(cuts[i])
    encoded = encoded[: len(texts)]
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(e) for e in encoded])), pa.int32()), pa.array(np.concatenate(encoded)))


@cache
def _tokens(path: str) -> pa.Array:
    tokenizer = load_tokenizer(path)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])


def decode_array(path: str, ids: pa.ListArray) -> pa.Array:
    """Each list of ids as the tokenizer's own ``decode`` with special tokens gives it; null is null.

    A tokenizer without a decoder puts its tokens side by side with a blank between.
    """
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        return pa.array([None if i is None else tokenizer.decode(i, skip_special_tokens=False) for i in ids.to_pylist()], pa.string())
    words = pa.ListArray.from_arrays(ids.offsets, _tokens(path).take(ids.values))
    return pc.if_else(ids.is_valid(), pc.binary_join(words, " "), None)


def encode_texts(docs: DataFrame, tokenizer: str, keep_text: bool = True) -> DataFrame:
    """Add ``ids`` (the tokens of the whole text) and ``decoded`` (the text they stand for) to every row.

    ``tokenizer`` is a file of the ``tokenizers`` library at a path that all
    executors have.  Special tokens written out in a text count as such; none
    are added.  Null and empty texts have no ids and decode to empty text.
    Columns named ``ids`` or ``decoded`` are replaced; others stay.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        ids = encode_array(word_pool(tokenizer), texts)
        return {"ids": ids, "decoded": decode_array(tokenizer, ids)}

    return add_from_text(docs, "ids array<int>, decoded string", compute, keep_text)
