"""Phrases whose words go together, found by growing frequent phrases word by word (SETM).

After Houtsma and Swami (1995): a relation holds the occurrences of all frequent
phrases of one length, sorted by piece of text and position.  Two occurrences at
adjacent positions of a piece join to one of the next length; these are counted,
and only occurrences of frequent ones stay in the next relation.

The relations are Parquet tables whose rows hold stretches of text with the phrases
in order.  So the merge join is a comparison of neighbours in an array, and Spark
counts what each batch of rows has summed up before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.llm.arrow import text_slices
from meteoframe.llm.storage import stored
from meteoframe.llm.word_windows import mixed

#: What ends a piece becomes a byte that no text holds, and a tab a space.
_BREAK = b"\xff"
_PIECES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b for b in range(256))
#: Texts whose words are counted together.
SLICE_BYTES = 8 << 20
#: A row of a relation ends with the first gap behind so many phrases.
ROW_PHRASES = 1_024
#: Rows of a relation that a task joins at a time: about a million phrases.
JOINED_ROWS = 1_024
#: The id of the empty text between two spaces.
_NO_WORD = -1
#: Words whose ids a task remembers.
_KNOWN_WORDS = 400_000
#: Bits of the filter that says which phrases may be frequent: 8 MB, however many there are.
FILTER_BITS = 1 << 26


class _Words(dict):
    """The ids of a language's words: 64 bits of a cryptographic hash, so that no text can bring about equal ones."""

    def __init__(self, lang: str, spelled: dict[int, tuple[str, bytes]]) -> None:
        super().__init__({_BREAK: 0, b"": _NO_WORD})
        self.lang, self.spelled = lang, spelled

    def __missing__(self, word: bytes) -> int:
        digest = hashlib.blake2b(word, digest_size=8, key=hashlib.blake2b(self.lang.encode(), digest_size=32).digest()).digest()
        found = int.from_bytes(digest, "little", signed=True)
        self[word] = found = found if found not in (0, _NO_WORD) else 1
        self.spelled[found] = (self.lang, word)
        return found


def _word_ids(docs: DataFrame, text: str, lang: str, result: Callable, schema: str) -> DataFrame:
    """Rows that `result` makes of the ids of all words of some texts in order, with 0 between pieces, and of the words' spelling."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _Words] = {}
        spelled: dict[int, tuple[str, bytes]] = {}
        for batch in text_slices(batches, text, SLICE_BYTES):
            if len(spelled) > _KNOWN_WORDS:
                known, spelled = {}, {}
            ids = [np.zeros(1, dtype=np.int64)]
            for t, language in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column(lang).to_pylist()):
                language = "und" if language is None else language
                if language not in known:
                    known[language] = _Words(language, spelled)
                words = (t or b"").lower().translate(_PIECES).replace(_BREAK, b" \xff ").split(b" ")
                found = np.fromiter(map(known[language].__getitem__, words), dtype=np.int64, count=len(words))
                ids += [found[found != _NO_WORD], ids[0]]
            yield result(np.concatenate(ids), spelled)

    return docs.select(F.col(text).cast("string"), F.col(lang).cast("string")).mapInArrow(scan, schema)


def _word_counts(ids: np.ndarray, spelled: dict[int, tuple[str, bytes]]) -> pa.RecordBatch:
    distinct, counts = np.unique(ids[ids != 0], return_counts=True)
    langs, words = ([spelled[i][column] for i in distinct.tolist()] for column in (0, 1))
    return pa.record_batch({"id": distinct, "lang": pa.array(langs, pa.string()), "word": pa.array(words, pa.binary()).cast(pa.string()),
                            "n": counts.astype(np.int64)})


def _rows(ids: np.ndarray) -> pa.RecordBatch:
    """A sequence of ids as rows of a relation; they end at gaps, of which only one is kept in a row."""
    ids = np.append(ids, 0)
    ids = ids[(ids != 0) | (np.append(0, ids[:-1]) != 0)]
    gaps = np.flatnonzero(ids == 0) + 1
    ends = np.unique(gaps[np.minimum(np.searchsorted(gaps, np.arange(ROW_PHRASES, len(ids) + ROW_PHRASES, ROW_PHRASES)), len(gaps) - 1)]) if len(ids) else gaps
    return pa.record_batch({"ids": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))})


def joined_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of phrases from the ids of their parts without the last and without the first word."""
    return mixed(mixed(left.view(np.uint64)) * np.uint64(3) + right.view(np.uint64)).view(np.int64)


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each residue of the frequent phrases' ids."""
    bit = F.col("id").bitwiseAND(FILTER_BITS - 1)
    found = frequent.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _may_be_frequent(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids & (FILTER_BITS - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def _joined(relation: DataFrame, result: Callable, schema: str) -> DataFrame:
    """Rows that `result` makes of the occurrences in order, and of those at the next positions."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # No phrase goes beyond a row, so a batch can be cut between any two.
            for i in range(0, batch.num_rows, JOINED_ROWS):
                ids = batch.column("ids").slice(i, JOINED_ROWS).flatten().to_numpy()
                yield result(ids[:-1], ids[1:])
    return relation.mapInArrow(join, schema)


def _counted(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    both = (left != 0) & (right != 0)
    ids, counts = np.unique(joined_ids(left[both], right[both]), return_counts=True)
    return pa.record_batch({"id": ids, "n": counts.astype(np.int64)})


def _frequent_ids(bits: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of the joined phrases, 0 where one isn't frequent."""
    ids = joined_ids(left, right)
    return np.where((left != 0) & (right != 0) & _may_be_frequent(bits, ids), ids, 0)


def _parts(relation: DataFrame, longer: DataFrame) -> DataFrame:
    """The parts `left` and `right` by which longer phrases are spelled, some of other phrases among them.

    One occurrence tells them.  Nearly all frequent phrases have one in a sixteenth of
    the rows, so all rows are only searched for what is missing there.
    """
    def within(rows: DataFrame, phrases: DataFrame) -> DataFrame:
        bits = _filter(phrases)

        def spell(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
            ids = _frequent_ids(bits, left, right)
            distinct, first = np.unique(ids[ids != 0], return_index=True)
            first = np.flatnonzero(ids)[first]
            return pa.record_batch({"id": distinct, "left": left[first], "right": right[first]})
        return _joined(rows, spell, "id long, left long, right long").distinct()

    some = F.pmod(F.xxhash64(F.get("ids", F.lit(0)), F.size("ids")), F.lit(16)) == 0
    found = stored(within(relation.where(some), longer), "parts")
    return found.unionByName(within(relation, longer.join(found, "id", "left_anti"))).distinct()


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", most_words: int = 5, least_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `most_words` words that occur `least_count` times, and the number of words by language.

    The first table has `lang`, `phrase`, `n_words` and `n`, the second `lang` and `n`.
    See `collocations` for what words and pieces are.
    """
    words = stored(_word_ids(docs, text, lang, _word_counts, "id long, lang string, word string, n long")
                   .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
    frequent = stored(words.where(F.col("n") >= least_count).select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n"), "frequent-words")
    found = [frequent.withColumn("n_words", F.lit(1))]
    bits = _filter(frequent)
    relation = _word_ids(docs, text, lang, lambda ids, _: _rows(np.where(_may_be_frequent(bits, ids), ids, 0)), "ids array<long>")
    for n_words in range(2, most_words + 1):
        relation = stored(relation, "occurrences")
        longer = _joined(relation, _counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
        longer = stored(longer, "longer-phrases")
        bits = _filter(longer)
        parts = _parts(relation, longer)
        before, after = frequent.select(F.col("id").alias("left"), "lang", "phrase"), frequent.select(F.col("id").alias("right"), "last")
        frequent = stored(longer.join(parts, "id").join(before, "left").join(after, "right").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n"), "frequent-phrases")
        found.append(frequent.withColumn("n_words", F.lit(n_words)))
        relation = _joined(relation, lambda left, right, bits=bits: _rows(_frequent_ids(bits, left, right)), "ids array<long>")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("lang", "phrase", "n_words", "n"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", most_words: int = 5, least_count: int = 100, top: int = 2_000) -> DataFrame:
    """The `top` phrases of each language whose words occur together most above chance.

    Texts are lower-cased (A-Z only) and cut into pieces at ``.,;:!?`` and line ends, and
    pieces into words at spaces and tabs.  Phrases are runs of 2 to `most_words` words in
    a piece that occur at least `least_count` times in a language.  Cut into two parts
    that occur l and r times, a phrase that occurs a times among n words has the score
    1000·a·n / (l·r), rounded down; its weakest cut counts, and of equal ones the first.
    A phrase that occurs only within one longer phrase is left out.

    Columns: `lang` (null: `und`), `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.  Ties in score go to
    the more frequent phrase, then the smaller one.  Null and empty texts have no words.
    """
    frequent, totals = frequent_phrases(docs, text, lang, most_words, least_count)
    frequent = stored(frequent, "all-frequent-phrases")
    phrases = frequent.where("n_words > 1")

    parts = F.split("phrase", " ")
    inner = F.expr("explode(flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), at -> array_join(slice(w, at, size), ' ')))))")
    within = phrases.where("n_words > 2").select("lang", "n_words", "n", parts.alias("w")).select("lang", inner.alias("phrase"), "n")
    covered = within.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    free = phrases.join(covered, ["lang", "phrase"], "left").where("within is null or within < n")

    cut = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    sides = [frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)) for side, count in (("first", "l"), ("rest", "r"))]
    exact = lambda column: F.col(column).cast("decimal(18,0)")
    scored = cut.join(sides[0], ["lang", "first"]).join(sides[1], ["lang", "rest"]).join(F.broadcast(totals), "lang").withColumns(
        {"over": exact("a") * exact("n") * 1000, "under": exact("l") * exact("r")}).withColumn("score", F.expr("over div under"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
