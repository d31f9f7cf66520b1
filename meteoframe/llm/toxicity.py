"""Score texts for toxicity by their nearest labelled examples.

A text is a TF-IDF vector over terms that go with the label: words and the first
letters of words, so that inflected forms count too.  Its score is the vote of
the labelled examples with the largest cosine, weighted by it and drawn towards
the overall rate when little evidence is near; these examples are returned as
evidence.

The examples lie in an inverted index whose lists are cut into blocks.  The
largest weights of a block bound the cosine of everything in it, so the search
skips blocks that can't hold a near example, and the result is still exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.llm.arrow import text_slices, texts_of, with_columns
from meteoframe.llm.columns import shingle_hashes
from meteoframe.llm.storage import stored

_WORD = re.compile(r"\w+")
BLOCK = 64
#: Stems differ in length: a short one is shared with other words, a long one leaves out inflected forms.
PREFIXES = range(4, 10)


def terms_of(text: str, heads: set[str] | None = None) -> Counter[str]:
    """How often a text has each word, in lower case, and each word's first 4 to 9 letters.

    With `heads`, only words that start with one of these four letters count.
    """
    words = Counter(_WORD.findall(text.lower()))
    if heads is not None:
        words = Counter({w: c for w, c in words.items() if w[:4] in heads})
    terms = words.copy()
    for w, c in words.items():
        for n in PREFIXES:
            if len(w) >= n:
                terms[w[:n] + "*"] += c
    return terms


def _weight(count: int, idf: float) -> float:
    """TF-IDF with the logarithm of the frequency, so that one word said over and over doesn't hide the others."""
    return (1 + math.log(count)) * idf


def _heads(terms: Iterable[str]) -> set[str]:
    return {t.removesuffix("*")[:4] for t in terms}


@dataclass
class Examples:
    """Labelled examples as an inverted index; `rate` is the share of toxic ones with no known term."""

    idf: dict[str, tuple[int, float]]
    heads: set[str]
    keys: np.ndarray
    toxic: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]
    block_max: np.ndarray
    rate: float

    @classmethod
    def build(cls, idf: dict[str, float], keys: list, toxic: list[int], terms: list[list[str]]) -> "Examples":
        """`terms` has a term as often as the example has it."""
        numbered = {t: (i, w) for i, (t, w) in enumerate(idf.items())}
        rows = [(k, y, Counter(ts)) for k, y, ts in zip(keys, toxic, terms) if ts]
        rows.sort(key=lambda r: (max(r[2], key=lambda t: (idf[t], t)), r[0]))  # alike examples share a block
        none = [y for y, ts in zip(toxic, terms) if not ts]
        found: list[tuple[list, list]] = [([], []) for _ in idf]
        for e, (_, _, ts) in enumerate(rows):
            weights = {t: _weight(c, idf[t]) for t, c in ts.items()}
            norm = math.sqrt(sum(w ** 2 for w in weights.values()))
            for t, w in weights.items():
                found[numbered[t][0]][0].append(e)
                found[numbered[t][0]][1].append(w / norm)
        postings = [(np.array(e, dtype=np.int32), np.array(w)) for e, w in found]
        block_max = np.zeros((len(idf), -(-len(rows) // BLOCK) or 1))
        for t, (e, w) in enumerate(postings):
            np.maximum.at(block_max[t], e // BLOCK, w)
        return cls(numbered, _heads(idf), np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=float),
                   postings, block_max, (sum(none) + 0.5) / (len(none) + 1))

    def nearest(self, terms: Counter[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine, ties to the earlier one, and their cosines."""
        known = [(self.idf[t][0], _weight(terms[t], self.idf[t][1])) for t in terms.keys() & self.idf.keys()]
        if not known or not len(self.keys):
            return np.zeros(0, dtype=int), np.zeros(0)
        known.sort()  # equal texts add up in one order
        ids, weights = np.array([i for i, _ in known]), np.array([w for _, w in known])
        weights = weights / np.linalg.norm(weights)
        bound = weights @ self.block_max[ids]
        order = np.argsort(-bound, kind="stable")
        best, cosines = np.zeros(0, dtype=int), np.zeros(0)
        for some in np.split(order, np.arange(4, len(order), 4)):
            if not bound[some[0]] or (len(best) == k and bound[some[0]] < cosines[-1] - 1e-9):
                break
            scores = np.zeros((len(some), BLOCK))
            for t, w in zip(ids, weights):
                at, held = self.postings[t]
                for row, block in enumerate(some):
                    lo, hi = np.searchsorted(at, (block * BLOCK, (block + 1) * BLOCK))
                    scores[row, at[lo:hi] - block * BLOCK] += w * held[lo:hi]
            row, column = np.nonzero(scores)
            best = np.concatenate([best, some[row] * BLOCK + column])
            cosines = np.concatenate([cosines, scores[row, column]])
            keep = np.lexsort((best, -cosines))[:k]
            best, cosines = best[keep], cosines[keep]
        return best, cosines

    def score(self, terms: Counter[str], k: int, prior: float) -> tuple[float, list[int]]:
        best, cosines = self.nearest(terms, k)
        vote = (cosines @ self.toxic[best] + prior * self.rate) / (cosines.sum() + prior)
        return float(min(max(vote, 0.0), 1.0)), self.keys[best].tolist()


def fit_examples(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_examples: int = 12_000, max_terms: int = 10_000,
                 min_strength: float = 8.0, min_share: float = 0.9) -> Examples:
    """Choose terms and build the index from a sample of labelled rows.

    The sample has the `max_examples` rows of smallest key hash, or all if there
    are fewer.  Near copies among them count once: a text that was copied a
    thousand times would otherwise make all its words look telling.  A term is
    kept if more than `min_share` of the examples with it have the label and chance
    explains that with a likelihood of e^-min_strength at most, which hardly a term
    reaches by luck; the strongest come first.  Rows without a label are ignored.  Unless there are
    examples with and without the label, every score is 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, text, F.col(label).cast("int").alias(label))
    chosen = stored(rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(max_examples), "example-keys")
    shingles = rows.join(chosen, key).withColumn("_shingles", shingle_hashes(F.col(text)))
    for seed in range(3):
        least = F.array_min(F.transform("_shingles", lambda h, s=seed: F.xxhash64(h, F.lit(s))))
        shingles = shingles.withColumn(f"_least{seed}", F.coalesce(least, F.xxhash64(key)))
    for seed in range(3):
        first = F.min_by(F.struct(*[c for c in shingles.columns if c != "_shingles"]), F.xxhash64(key))
        shingles = shingles.drop("_shingles").groupBy(F.col(f"_least{seed}").alias("_group")).agg(first.alias("_row")).select("_row.*")
    examples = stored(shingles.select(key, text, label), "examples")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            every, toxic = Counter(), Counter()
            for t, y in zip(texts_of(batch, text), batch.column(label).to_pylist()):
                found = terms_of(t)
                every.update(found.keys())
                if y:
                    toxic.update(found.keys())
            yield pa.record_batch({"term": pa.array(every, pa.string()), "n": pa.array(every.values(), pa.int64()),
                                   "toxic": pa.array([toxic[t] for t in every], pa.int64())})

    n, n_toxic = examples.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return Examples.build({}, [], [], [])
    rate = n_toxic / n
    share = F.col("toxic") / F.col("n")
    divergence = share * F.log(share / rate) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    terms = (examples.mapInArrow(counted, "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .withColumn("strength", F.col("n") * divergence).where((share > min_share) & (F.col("strength") >= min_strength))
             .orderBy(F.col("strength").desc(), "term").limit(max_terms).toPandas())
    idf = {t: math.log(1 + n / c) for t, c in zip(terms["term"], terms["n"])}
    heads = _heads(idf)

    def known_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = [sorted(w for w in terms_of(t, heads).elements() if w in idf) for t in texts_of(batch, text)]
            yield pa.record_batch({"key": batch.column(key).cast(pa.int64()), "toxic": batch.column(label).cast(pa.int64()),
                                   "terms": pa.array(found, pa.list_(pa.string()))})

    rows = examples.mapInArrow(known_terms, "key long, toxic long, terms array<string>").toPandas()
    return Examples.build(idf, rows["key"].tolist(), rows["toxic"].tolist(), [list(t) for t in rows["terms"]])


def score_toxicity(docs: DataFrame, examples: Examples, text: str = "text", k: int = 15, prior: float = 1.0) -> DataFrame:
    """Add `score`, from 0 to 1, and `evidence`, the keys of the examples that voted.

    `prior` is the weight of the overall rate beside the cosines.  A null or empty
    text, or one without any known term, gets the rate of such examples and no
    evidence.  Columns of these names are replaced.
    """
    fields = {f.name: f for f in docs.schema.fields}
    fields |= {"score": T.StructField("score", T.DoubleType()), "evidence": T.StructField("evidence", T.ArrayType(T.LongType()))}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = [examples.score(terms_of(t, examples.heads), k, prior) for t in texts_of(batch, text)]
            yield with_columns(batch, {"score": pa.array([s for s, _ in found], pa.float64()),
                                       "evidence": pa.array([e for _, e in found], pa.list_(pa.int64()))})

    return docs.mapInArrow(scored, T.StructType(list(fields.values())))
