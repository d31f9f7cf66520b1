"""Token ids of whole texts from the token ids of their words.

A byte-level tokenizer never joins text across the start of a space that
precedes a visible character, so a text can be cut there and each distinct word
encoded once.  Running text repeats its words, which makes this several times
faster than encoding it letter by letter.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Tokens are written as characters from here on, in the order of their ids.  No
#: surrogates follow, so every id up to a million has a character.
FIRST_TOKEN = 0xE000

#: White space around a space: there the tokenizer looks at the whole run.
_SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
_WORD_START = re.compile(r"(?= \S)")
#: Marks the text before the first cut.  No text holds it: it can't be encoded.
_FIRST = "\udcff"


class WordIds:
    """Encodes texts, remembering words between calls.

    `encode` turns a list of text pieces into the tokens of each, written as
    characters.  When more than `max_words` words have come up, they are set aside,
    and those that don't come up again are forgotten the next time.  That costs time
    but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[str]], max_words: int = 400_000) -> None:
        self.encode, self.max_words = encode, max_words
        self.known: dict[str, str] = {}
        self.aside: dict[str, str] = {}

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one text after another, and the number of ids of each text."""
        if len(self.known) > self.max_words:
            self.known, self.aside = {}, self.known
        # The words after the first, as Arrow tells them apart without a Python object for each.
        starts, rests = zip(*map(_cut, texts)) if texts else ((), ())
        words = pc.split_pattern(pa.array(rests, pa.string()), " ")
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        self._learn({*distinct, *chain.from_iterable(starts)}.difference(self.known))
        tokens = pa.array([self.known[w] for w in distinct], pa.string()).take(found.indices)
        lengths = words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), "").to_pylist()
        tokens = ["".join([*map(self.known.__getitem__, ws), rest]) for ws, rest in zip(starts, joined)]
        ids = np.frombuffer("".join(tokens).encode("utf-32-le"), dtype="<i4") - np.int32(FIRST_TOKEN)
        return ids, np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))

    def _learn(self, words: set[str]) -> None:
        self.known.update((w, self.aside[w]) for w in words if w in self.aside)
        new = [w for w in words if w not in self.aside]
        if new:
            self.known.update(zip(new, self.encode([w[1:] if w.startswith(_FIRST) else " " + w for w in new])))


def _cut(text: str) -> tuple[list[str], str | None]:
    """The first words of a text, and the rest if each of its spaces starts a word."""
    if _SPACE_RUN.search(text):
        first, *rest = _WORD_START.split(text)
        return [_FIRST + first, *(w[1:] for w in rest)], None
    first, space, rest = text.partition(" ")
    return [_FIRST + first], rest if space else None
