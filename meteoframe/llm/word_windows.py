"""Hashes of all windows of consecutive words in a batch of texts (Rabin-Karp).

Each distinct word gets 64 bits of a cryptographic hash, because texts can be built
whose polynomial hashes are equal.  Windows are short, and their hashes are
differences of running sums of a polynomial over the words' numbers, so the cost
doesn't depend on the window size and NumPy does the work.  Two different windows
have equal hashes with a chance of about 2^-54 at most.
"""

from __future__ import annotations

import hashlib

import numpy as np

_U64 = np.uint64
_WORD = 0xD6E8FEB86659FD93
#: Words whose hashes a process remembers.
_KNOWN_WORDS = 400_000


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one mapping that spreads every bit over all others."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=_U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=_U64)


def span_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial hash of values[start:end] for each span."""
    sums = np.concatenate([np.zeros(1, dtype=_U64), np.cumsum(values * _powers(base, len(values))[:-1], dtype=_U64)])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(values))[starts]


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


_known = _Hashes()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, one text after another, and the number of words of each text."""
    if len(_known) > _KNOWN_WORDS:
        _known.clear()
    found = []
    for text in texts:
        words = text.split()  # at space and the control characters from tab to carriage return
        found.append(np.fromiter(map(_known.__getitem__, words), dtype=_U64, count=len(words)))
    return np.concatenate(found) if found else np.zeros(0, dtype=_U64), np.array([len(f) for f in found], dtype=np.int64)


def window_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of `size` words within one text: its hash, its text's index and its first word's index."""
    last = np.repeat(np.cumsum(counts), counts) - size
    starts = np.flatnonzero(np.arange(len(words)) <= last)
    text = np.repeat(np.arange(len(counts)), counts)[starts]
    return mixed(span_hashes(words, _WORD, starts, starts + size)), text, starts
