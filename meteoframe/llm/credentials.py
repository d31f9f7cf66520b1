"""Find credentials in texts: by fixed patterns, and by formats learned from what those find.

The patterns know three kinds of credentials.  What they find is a labelled
sample, and from it the format of each kind is learned by grammar inference
(ALERGIA, Carrasco and Oncina 1994): the examples form a prefix tree, and states
of the tree whose successors are statistically alike are merged into a small
probabilistic automaton.  So a key that was assigned to a `token` in one document
is also recognised where it stands alone, and so are others of its format.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.arrow import text_slices, texts_of
from meteoframe.llm.storage import stored

#: Kind, pattern and the least length of the group that holds the credential.
PATTERNS = [
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    # The same as runs of any length of which short ones are dropped, but faster.
    ("hex", re.compile(r"([0-9a-f]{16,})"), 16),
]
KINDS = [kind for kind, _, _ in PATTERNS]
#: The kind of spans that only a learned format finds.
LEARNED = "learned"
_KEYWORD = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
#: What a learned format may be looked for in: longer runs of the characters of credentials.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: The most examples of each kind, and of ordinary runs, that formats are learned from, and their greatest length.
EXAMPLES, EXAMPLE_LENGTH = 2_000, 200
#: A run that suits a learned format is a credential if it is 2^20 times likelier there than as ordinary text.
LEAST_BITS = 20.0
#: The chance that the test for merging takes two states of one distribution apart.
ALPHA = 0.01

_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_SYMBOL = np.zeros(128, dtype=np.int64)
_SYMBOL[[ord(c) for c in _SYMBOLS]] = np.arange(len(_SYMBOLS))
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


class Automaton:
    """A probabilistic automaton over strings, inferred from examples."""

    def __init__(self, examples: list[str]) -> None:
        # A state has the number of strings that reach it and end in it, and for each symbol its next state and uses.
        self.reached, self.ended, self.next, self.uses = [0], [0], [{}], [{}]
        for example in examples:
            state = 0
            self.reached[0] += 1
            for symbol in example:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.reached)
                    for column, value in ((self.reached, 0), (self.ended, 0), (self.next, {}), (self.uses, {})):
                        column.append(value)
                self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
                state = self.next[state][symbol]
                self.reached[state] += 1
            self.ended[state] += 1
        self._tabulate(self._merge_states())
        self.least_mean = np.quantile(self.log_likelihood(examples) / [len(e) + 1 for e in examples], 0.01)

    def _alike(self, one: int, other: int) -> bool:
        """Whether two states, and all that follows on them, may have the same distribution (Hoeffding's bound)."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.reached[a], self.reached[b]
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(symbol, 0) / n - self.uses[b].get(symbol, 0) / m) > bound:
                    return False
            # Where few strings pass, any two distributions are alike.
            pairs += [(self.next[a][s], after) for s, after in self.next[b].items() if s in self.next[a] and bound < 1]
        return True

    def _fold(self, state: int, tree: int) -> None:
        """Add the counts of a tree of states to a state and what follows on it."""
        pairs = [(state, tree)]
        while pairs:
            a, b = pairs.pop()
            self.reached[a] += self.reached[b]
            self.ended[a] += self.ended[b]
            for symbol, after in self.next[b].items():
                self.uses[a][symbol] = self.uses[a].get(symbol, 0) + self.uses[b][symbol]
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], after))
                else:
                    self.next[a][symbol] = after

    def _merge_states(self) -> list[int]:
        """Merge from the root outwards; what is returned are the states that are left."""
        final = [0]
        while True:
            border = [(self.reached[after], -after, state, symbol) for state in final
                      for symbol, after in self.next[state].items() if after not in final]
            if not border:
                return final
            _, tree, state, symbol = max(border)
            for candidate in final:
                if self._alike(candidate, -tree):
                    self.next[state][symbol] = candidate
                    self._fold(candidate, -tree)
                    break
            else:
                final.append(-tree)

    def _tabulate(self, states: list[int]) -> None:
        """Next states and chances in bits as arrays.

        Each state's counts are joined by a few that follow the distribution over all
        states, so what no example did in a state has a chance, and leaves the state as it is.
        """
        place = {state: i for i, state in enumerate(states)}
        n = np.array([self.reached[s] for s in states], dtype=np.float64)[:, None]
        uses, self.table = np.zeros((len(states), len(_SYMBOLS) + 1)), np.repeat(np.arange(len(states))[:, None], len(_SYMBOLS), axis=1)
        for state, i in place.items():
            uses[i, -1] = self.ended[state]
            for symbol, after in self.next[state].items():
                uses[i, _SYMBOL[ord(symbol)]] = self.uses[state][symbol]
                self.table[i, _SYMBOL[ord(symbol)]] = place[after]
        overall = uses.sum(axis=0) + 0.02
        self.bits = np.log2((uses + 4 * overall / overall.sum()) / (n + 4))
        del self.reached, self.ended, self.next, self.uses

    def log_likelihood(self, strings: list[str]) -> np.ndarray:
        """The logarithm to base 2 of each string's probability."""
        order = np.argsort([-len(s) for s in strings], kind="stable")
        symbols = _SYMBOL[np.frombuffer("".join(strings).encode("ascii"), dtype=np.uint8)]
        lengths = np.array([len(s) for s in strings], dtype=np.int64)
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        state, total = np.zeros(len(strings), dtype=np.int64), np.zeros(len(strings))
        going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(going.tolist()):  # all strings advance together, the longest go on to the end
            symbol = symbols[starts[:n] + i]
            total[:n] += self.bits[state[:n], symbol]
            state[:n] = self.table[state[:n], symbol]
        total += self.bits[state, -1]
        result = np.empty(len(strings))
        result[order] = total
        return result

    def support(self, strings: list[str]) -> np.ndarray:
        """The log likelihood of strings that are as likely, for their length, as 99% of the examples; minus infinity for others."""
        likelihood = self.log_likelihood(strings)
        return np.where(likelihood >= self.least_mean * np.array([len(s) + 1 for s in strings]), likelihood, -np.inf)


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of all that the patterns find, in order of their starts."""
    found = []
    for kind, pattern, least in PATTERNS:
        if kind == "assign" and not _KEYWORD.search(text):
            continue
        found += [(kind, m.start(), m.end(), m.group(1)) for m in pattern.finditer(text) if len(m.group(1)) >= least]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def other_runs(text: str, spans: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Longer runs of the characters of credentials that no span touches."""
    taken = sorted((start, end) for _, start, end, _ in spans)
    found, i, reach = [], 0, 0
    for match in _CANDIDATE.finditer(text):
        value = match.group().rstrip(".")
        start, end = match.start(), match.start() + len(value)
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if len(value) >= 12 and reach <= start:
            found.append(("", start, end, value))
    return found


def learn_formats(scanned: DataFrame, most: int = EXAMPLES) -> dict[str, Automaton]:
    """An automaton for each kind of credential with 20 different examples, and for ordinary runs under ``""``.

    At most `most` examples of each are brought together, the same ones in every run.
    """
    formats = {}
    for kind in ["", *KINDS]:
        column = "spans" if kind else "others"
        one = scanned.select(F.explode(column).alias("s")).where((F.col("s.kind") == kind) & (F.length("s.value") <= EXAMPLE_LENGTH))
        # Credentials count once each, ordinary runs as often as they occur.
        values = one.select("s.value").distinct() if kind else one.select("s.value", "s.start")
        examples = [r[0] for r in values.orderBy(F.xxhash64(*values.columns), "value").limit(most).collect()]
        if len(examples) >= 20 or not kind:
            formats[kind] = Automaton(examples or [_SYMBOLS])
    return formats


def find_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text", most_examples: int = EXAMPLES) -> DataFrame:
    """One row per document: `key` and `spans`, all credentials in order of their starts.

    A span has its `kind` (see `PATTERNS`), `start` and `end` in characters, the end
    not included, and `value`, the credential itself.  Spans of kind `learned` touch
    no others.  Spans of different patterns may overlap.  Null and empty texts have no
    spans; rows that share a key are kept apart.  With fewer than 20 examples of a
    kind, no format is learned for it.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        named = lambda spans: [dict(zip(("kind", "start", "end", "value"), s)) for s in spans]
        for batch in text_slices(batches, text):
            spans, others = [], []
            for t in texts_of(batch, text):
                found = pattern_spans(t)
                spans.append(named(found))
                others.append(named(other_runs(t, found)))
            yield pa.record_batch({key: batch.column(key), "spans": pa.array(spans, entry), "others": pa.array(others, entry)})

    kind = docs.schema[key].dataType.simpleString()
    scanned = stored(docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, spans {_SPANS}, others {_SPANS}"), "credential-spans")
    formats = learn_formats(scanned, most_examples)
    ordinary = formats.pop("")

    def add_learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column("others")
            values = others.flatten().field("value").to_pylist()
            gain = np.full(len(values), -np.inf)
            for known in formats.values():
                gain = np.maximum(gain, known.support(values))
            likely = gain - ordinary.log_likelihood(values) >= LEAST_BITS
            spans = batch.column("spans").to_pylist()
            owner = np.repeat(np.arange(batch.num_rows), others.value_lengths().to_numpy())
            flat = others.flatten()
            for i in np.flatnonzero(likely).tolist():
                spans[owner[i]].append(flat[i].as_py() | {"kind": LEARNED})
            ordered = [sorted(s, key=lambda span: (span["start"], [*KINDS, LEARNED].index(span["kind"]))) for s in spans]
            yield pa.record_batch({key: batch.column(key), "spans": pa.array(ordered, batch.column("spans").type)})

    return scanned.mapInArrow(add_learned, f"`{key}` {kind}, spans {_SPANS}")
