"""Personal data in texts: four fixed patterns, and secrets found by a conditional random field.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed
patterns.  Passwords, keys and tokens have none, so a linear-chain conditional
random field labels them from the shapes of words and of their neighbours.  It
is trained on a small labelled table, and decodes many stretches of words at
once by the Viterbi algorithm.

A word whose shape speaks so clearly against a secret that no neighbour could
change its label is settled without decoding; only the stretches between such
words are decoded.  The labels are those of decoding every word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.text import SPACE, add_from_text, text_slices, word_hashes

KINDS = ("email", "ip", "card", "phone", "secret")

#: Labelled lines for training, all invented: secrets stand in double square brackets.
EXAMPLES = (
    'api token = "[[9f3b1c77a0de4481b6f2]]" in the file',
    'token = "[[4be01d93c7f85a2264d0913bb7ae5c1f]]" here',
    "token: [[ghx_8Kd02mPq71LsVb93Tz]] expires soon",
    "the password=[[a91f0c3d77be]] was sent",
    "password=[[Summer2019xK]] and more",
    'password = "[[tr0ub4dor77x]]" for the account',
    "secret_key=[[77ab01ce99d4f0b2a6]] never share",
    'key = "[[0011aa22bb33cc44dd55]]" in settings',
    "set auth=[[Zx81kq0P55vLm2]] before the call",
    "run with secret: [[5f4dcc3b5aa765d61d83]] now",
    "apikey=[[AKQ7T2M9X4B1C8D3]] is old",
    "a = b and c = d for all x",
    "the answer = 42 in this case",
    'name = "value" as before',
    'he said "well then" and left',
    "call +1 (555) 010-4477 after 9 or before 17",
    "write to ann.lee42@mail.example.org today",
    "card 4111111111111111 or 4000 0000 0000 0002 was used",
    "host 10.20.30.40 port 8080 on 2024-05-17 at 12:30",
    "order 404189497460 of item B2 costs 19.99 in 1999",
    "a plain line of words, with a comma and a stop.",
    "ANOTHER LINE!! IN CAPITALS!! AND MARKS!!",
    "words### with*** marks%%% after$$$ them&&&",
    "col | another | third | 12 | 1,204",
    "see https://www.example.org/a/b2c?id=77&x=1 for more",
    "Über den Wäldern liegt Nebel, così è la vità",
    "room 12b of the 3rd floor, 2nd door, A4 paper",
)

#: Kinds of characters that a word's shape tells apart.
_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "=:", "\"'", "@", "./", "|!#$%&*")
_KINDS = np.zeros(256, np.uint16)
_KINDS[~SPACE] = 1 << len(_GROUPS)
for _bit, _group in enumerate(_GROUPS):
    _KINDS[list(_group.encode())] = 1 << _bit
_LENGTHS = np.array([4, 8, 12])
SHAPES = (2 << len(_GROUPS)) * (len(_LENGTHS) + 1)


def _shape_features() -> np.ndarray:
    """What each shape says: kinds of characters, length, and letters mixed with digits by length."""
    shape = np.arange(SHAPES)
    kinds, length = np.divmod(shape, len(_LENGTHS) + 1)
    bits = (kinds[:, None] >> np.arange(len(_GROUPS) + 1)) & 1
    lengths = length[:, None] == np.arange(len(_LENGTHS) + 1)
    mixed = ((kinds & 4) > 0) & ((kinds & 3) > 0)
    return np.concatenate([bits, lengths, lengths & mixed[:, None], np.ones((SHAPES, 1))], axis=1).astype(float)


def word_shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's shape, each text's first word, and the words' first bytes and ends."""
    _, first, starts = word_hashes(data, offsets)
    if not len(starts):
        return np.empty(0, np.int64), first, starts, starts
    inside = np.add.reduceat(~SPACE[data[starts[0] :]], starts - starts[0], dtype=np.int64)
    kinds = np.bitwise_or.reduceat(_KINDS[data[starts[0] :]], starts - starts[0]).astype(np.int64)
    return kinds * (len(_LENGTHS) + 1) + np.searchsorted(_LENGTHS, inside, "right"), first, starts, starts + inside


@dataclass(frozen=True)
class SecretModel:
    """Scores of the label "secret" against "other": by own, previous and next shape (3 x shapes), and by the last label."""

    shapes: np.ndarray
    moves: np.ndarray

    def scores(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How much each word's shape and its neighbours' speak for a secret; texts end where their words do."""
        total = self.shapes[0][shapes]
        before, after = self.shapes[1][np.roll(shapes, 1)], self.shapes[2][np.roll(shapes, -1)]
        full = np.diff(first) > 0
        before[first[:-1][full]] = after[first[1:][full] - 1] = 0
        return total + before + after


def _decode(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi over rows of scores for label 1 (label 0 has 0) between neighbours labelled 0; NaN pads short rows."""
    count, length = scores.shape
    best, back = np.stack([np.zeros(count), np.full(count, -np.inf)], axis=1), np.zeros((length + 1, count, 2), np.int8)
    for t in range(length + 1):
        own = scores[:, t] if t < length else np.zeros(count)
        steps = best[:, :, None] + moves[None]
        back[t], top = steps.argmax(axis=1), steps.max(axis=1)
        live = ~np.isnan(own)
        best = np.where(live[:, None], top + np.stack([np.zeros(count), np.nan_to_num(own)], axis=1), best)
        back[t][~live] = [0, 1]
    labels, label = np.zeros((count, length), np.int8), back[length, :, 0]
    for t in range(length - 1, -1, -1):
        labels[:, t] = label
        label = back[t][np.arange(count), label]
    return labels


def label_secrets(model: SecretModel, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each word is (part of) a secret, on the best path of labels through its text."""
    secret = np.zeros(len(shapes), bool)
    if not len(shapes):
        return secret
    scores, m = model.scores(shapes, first), model.moves
    gain = max(m[a, 1] + m[1, b] - m[a, 0] - m[0, b] for a in (0, 1) for b in (0, 1))
    at = np.flatnonzero(scores > -gain)  # all others are no secret whatever stands beside them
    if not len(at):
        return secret
    text = np.searchsorted(first, at, "right")
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
    starts, ends = np.append(0, breaks), np.append(breaks, len(at))
    order = np.argsort(ends - starts, kind="stable")
    while len(order):
        longest = (ends - starts)[order[-1]]
        some, order = order[-max(1, 500_000 // longest) :], order[: -max(1, 500_000 // longest)]
        places = starts[some][:, None] + np.arange(longest)
        inside = places < ends[some][:, None]
        places = at[np.minimum(places, len(at) - 1)]
        labels = _decode(np.where(inside, scores[places], np.nan), m)
        secret[places[inside]] = labels[inside] > 0
    return secret


def train_secret_model(examples: tuple[str, ...] = EXAMPLES, steps: int = 300, penalty: float = 0.02) -> SecretModel:
    """Fit the field to labelled lines by gradient ascent on their likelihood (forward-backward)."""
    features, lines = _shape_features(), []
    for line in examples:
        plain = re.sub(r"\[\[|\]\]", "", line).encode()
        shapes, first, _, _ = word_shapes(np.frombuffer(plain, np.uint8), np.array([0, len(plain)]))
        marked = [int("[[" in w) for w in line.split()]
        own = features[shapes]
        empty = np.zeros((1, own.shape[1]))
        lines.append((np.concatenate([own, np.append(empty, own[:-1], axis=0), np.append(own[1:], empty, axis=0)], axis=1), np.array(marked)))
    weights, moves = np.zeros(features.shape[1] * 3), np.zeros((2, 2))
    for _ in range(steps):
        slope, turns = -penalty * weights, -penalty * moves
        for rows, labels in lines:
            scores = np.exp(np.stack([np.zeros(len(rows)), rows @ weights], axis=1))
            step = np.exp(moves)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            state = np.array([1.0, 0.0])
            for t in range(len(rows)):
                state = (state @ step) * scores[t]
                forward[t] = state = state / state.sum()
            state = step[:, 0]
            for t in range(len(rows) - 1, -1, -1):
                backward[t] = state = state / state.sum()
                state = step @ (scores[t] * state)
            chance = forward * backward
            chance /= chance.sum(axis=1, keepdims=True)
            slope = slope + (labels - chance[:, 1]) @ rows
            path = np.concatenate([[0], labels, [0]])
            np.add.at(turns, (path[:-1], path[1:]), 1)
            ends = np.concatenate([[[1.0, 0.0]], forward]), np.concatenate([scores * backward, [[1.0, 0.0]]])
            pairs = ends[0][:, :, None] * step * ends[1][:, None, :]
            turns = turns - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        weights, moves = weights + 0.05 * slope, moves + 0.05 * turns
    return SecretModel(np.stack([features @ part for part in np.split(weights, 3)]), moves)


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# No match can begin inside a run of digits whose start did not match, so each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, each from its sign outwards, so long runs of letters are read once."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, sign + 1) if start < sign else None
        if found:
            free = found.end()
            yield start, free
        sign = text.find("@", max(sign + 1, free))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the four fixed patterns, by kind and start; ends are exclusive."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checked: tuple[tuple[str, re.Pattern, Callable[[re.Match], bool]], ...] = (
        ("ip", _IP, lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))),
        ("card", _CARD, lambda m: 16 <= len(digits(m)) <= 19 and _passes_luhn(digits(m))),
        ("phone", _PHONE, lambda m: 8 <= len(digits(m)) <= 15),
    )
    found = [("email", a, b) for a, b in _emails(text)]
    return found + [(kind, *m.span()) for kind, pattern, valid in checked for m in pattern.finditer(text) if valid(m)]


_AROUND = frozenset("\"'=:,;.()")


def _secret_span(text: str, start: int, end: int) -> tuple[int, int]:
    """The value alone, without a name before it and quotes around it; the whole word if less than six characters are left.

    The value is found from its last letter or digit outwards, in one pass.
    """
    last = end
    while last > start and not text[last - 1].isalnum():
        last -= 1
    first = last
    while first > start and text[first - 1] not in _AROUND:
        first -= 1
    while last < end and text[last] not in _AROUND:
        last += 1
    return (first, last) if last - first >= 6 else (start, end)


def _add_secrets(text: str, words: list[tuple[int, int]], spans: list[tuple[str, int, int]]) -> None:
    """Add the secret in each labelled word, but where it overlaps one of the ``spans`` so far."""
    taken = sorted((a, b) for _, a, b in spans)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for word in words:
        start, end = _secret_span(text, *word)
        before = bisect_left(starts, end)
        if not before or ends[before - 1] <= start:
            spans.append(("secret", start, end))


def _spans(model: SecretModel, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """All spans of each text."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").fill_null(False).to_numpy(zero_copy_only=False)):
        found[row] = pattern_spans(texts[int(row)].as_py())
    for row, data, offsets in text_slices(texts):
        shapes, first, starts, ends = word_shapes(data, offsets)
        words = np.flatnonzero(label_secrets(model, shapes, first))
        owners = np.searchsorted(first, words, "right") - 1
        for own in np.unique(owners):
            text, some = data[offsets[own] : offsets[own + 1]], words[owners == own]
            characters = np.append(0, np.cumsum((text & 0xC0) != 0x80))  # before each byte; the others continue one
            places = zip(*(characters[at[some] - offsets[own]].tolist() for at in (starts, ends)))
            _add_secrets(text.tobytes().decode(), list(places), found[row + int(own)])
    return found


def find_personal_data(docs: DataFrame, model: SecretModel, keep_text: bool = True) -> DataFrame:
    """Add ``spans`` and ``redacted`` to every row of ``docs``, from its whole text.

    ``spans`` lists ``(kind, start, end)`` in code points, end exclusive, by kind
    (email, ip, card, phone, secret) and start.  Secrets never overlap the
    others.  ``redacted`` is the text with each span replaced by its kind in
    square brackets; spans that overlap are replaced together.  A null text has
    no spans and stays null.  Columns with these two names are replaced.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        spans = _spans(model, texts)
        redacted = texts.to_pylist() if any(spans) else None
        for row, own in enumerate(spans):
            if own:
                parts, at = [], 0
                for kind, start, end in sorted(own, key=lambda s: s[1:]):
                    if start >= at:
                        parts += [redacted[row][at:start], f"[{kind.upper()}]"]
                    at = max(at, end)
                redacted[row] = "".join([*parts, redacted[row][at:]])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        listed = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans], kind)
        return {"spans": listed, "redacted": texts if redacted is None else pa.array(redacted, pa.string())}

    return add_from_text(docs, "spans array<struct<kind:string,start:int,end:int>>, redacted string", compute, keep_text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
