"""Fast exact encoding with a ``tokenizers`` file: each distinct word is encoded once.

Texts are cut at blanks, where the tokenizer itself always cuts, so the ids of
a text are those of its words end to end.  The library encodes each new word;
a pool keeps the result.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: Characters of all pooled words at which the rarer ones are forgotten, which bounds the pool's memory (about 250 MB).
POOL_CHARS = 12_000_000

#: Blanks that are at an end or beside other white space: a tokenizer that keeps blanks may not cut there.
_RUNS = r"^ |[\s\p{Z}\p{C}] | [\s\p{Z}\p{C}]| $"


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding.

    It also goes without the library's own memory of words, which costs more than it saves beside a pool.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    if model.pop("type", None) == "BPE":
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model.pop("merges")]
        tokenizer.model = BPE(merges=merges, cache_capacity=0, **{name: value for name, value in model.items() if value is not None})
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def joined_lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and lengths, end to end."""
    ends = lengths.cumsum()
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class WordPool:
    """Encoded words by word.

    ``spaced``: the tokenizer joins a blank to the word after it; else it drops blanks.
    """

    def __init__(self, tokenizer: Tokenizer, spaced: bool):
        self.tokenizer, self.blank = tokenizer, " " if spaced else ""
        mark = tokenizer.encode(" b", add_special_tokens=False).tokens[0][:1]
        self.after_blank = np.array([(tokenizer.id_to_token(i) or "").startswith(mark) for i in range(tokenizer.get_vocab_size())])
        self.places: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next place
        self.chars = 0
        self.ids, self.starts, self.uses = np.empty(1 << 16, np.int32), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def forget_rare_words(self) -> None:
        """Keep the quarter of the words that was used most."""
        words = list(self.places)
        kept = np.sort(np.argsort(-self.uses[: len(words)], kind="stable")[: len(words) // 4])
        lengths = self.starts[kept + 1] - self.starts[kept]
        ids = joined_lists(self.ids, self.starts[kept], lengths)
        self.ids[: len(ids)], self.starts[1 : len(kept) + 1] = ids, lengths.cumsum()
        self.uses[:] = 0
        self.places = defaultdict(count(len(kept)).__next__, {words[old]: new for new, old in enumerate(kept.tolist())})
        self.chars = sum(map(len, self.places))

    def _encode(self, words: list[str], after_blank: bool) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids end to end, and where each word's ids end."""
        if after_blank:  # All at once: a word begins at each token that begins with a blank.
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.int32)
            starts = np.flatnonzero(self.after_blank[ids])
            if len(starts) == len(words):
                return ids, np.append(starts[1:], len(ids))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in encoded for i in ids], np.int32), np.cumsum([len(i) for i in encoded])

    def _find(self, words: list[str], after_blank: bool = False) -> np.ndarray:
        """Each word's place in the pool, after encoding those that are new.

        ``after_blank``: each begins with a blank and has no other.
        """
        known = len(self.places)
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        at = np.flatnonzero(places >= known)
        new = [words[i] for i in at[np.unique(places[at], return_index=True)[1]]]
        while len(self.starts) <= known + len(new):
            self.starts, self.uses = np.append(self.starts, np.zeros_like(self.starts)), np.append(self.uses, np.zeros_like(self.uses))
        for first in range(0, len(new), 4096):
            some = new[first : first + 4096]
            ids, ends = self._encode(some, after_blank)
            start = self.starts[known + first]
            while len(self.ids) < start + len(ids):
                self.ids = np.append(self.ids, np.empty_like(self.ids))
            self.ids[start : start + len(ids)] = ids
            self.starts[known + first + 1 : known + first + 1 + len(some)] = start + ends
        self.chars += sum(map(len, new))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and each text's start (one more entry than texts); null is empty.

        The ids are those of the tokenizer's own ``encode`` without special tokens added.
        """
        if self.chars > POOL_CHARS:
            self.forget_rare_words()
        texts = texts.fill_null("") if texts.null_count else texts
        whole = pc.match_substring_regex(texts, _RUNS).to_numpy(zero_copy_only=False) if self.blank else np.zeros(len(texts), bool)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts, " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds, words = bounds - bounds[0], split.flatten().dictionary_encode()
        distinct, places = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        at = self._find([self.blank + w for w in distinct], bool(self.blank))[places]
        if self.blank:  # a text's first word has no blank before it
            first = [distinct[place] for place in places[bounds[:-1]]]
            for text in np.flatnonzero(whole):
                first[text] = texts[int(text)].as_py()
            at[bounds[:-1]] = self._find(first)
        used = np.bincount(at)
        self.uses[: len(used)] += used
        lengths = self.starts[at + 1] - self.starts[at]
        ends = np.append(0, lengths.cumsum())
        return joined_lists(self.ids, self.starts[at], lengths), ends[bounds]


@cache
def word_pool(path: str) -> WordPool:
    """This process's pool for a tokenizer file."""
    tokenizer = load_tokenizer(path)
    alone, after_blank = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("b", " b"))
    return WordPool(tokenizer, spaced=alone != after_blank)
