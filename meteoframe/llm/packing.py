"""Pack token ids of documents into sequences of equal length, with the sources well mixed.

Every source is a queue of documents.  A deficit round-robin goes around the
queues: in each round a source may send its share of the round's tokens, and what
its next document exceeds that by is carried to the following rounds.  So any
stretch of the packed corpus has the target proportions, and the sequences hold
no padding but in the last one.

No queue is walked through.  A document leaves in the first round whose total
allowance reaches the end of that document, so its round follows from a running
total over its queue, and its place from a running total over all rounds.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.arrow import text_slices, texts_of
from meteoframe.llm.byte_pairs import SPLIT_PATTERN
from meteoframe.llm.ordering import with_running_total
from meteoframe.llm.storage import stored

SEQUENCE = 2048
#: Tokens of one round: each sequence is a window that gets the target proportions.
ROUND = SEQUENCE


@functools.lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer, built once in each Python worker."""
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})


def tokenized(docs: DataFrame, ranks: bytes, key: str, text: str, source: str, end_id: int) -> DataFrame:
    """Columns `row` (unique), `key`, `source` and `ids`: the text's ids, then `end_id`."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = _tokenizer(ranks), TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, text):
            found = [np.array([*model.encode_ordinary(t), end_id], dtype=np.int32) for t in texts_of(batch, text)]
            offsets = np.cumsum([0, *map(len, found)])
            yield pa.record_batch({
                "row": pa.array(np.arange(row, row + batch.num_rows)), "key": batch.column(key).cast(pa.int64()),
                "source": batch.column(source).cast(pa.string()),
                "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))})
            row += batch.num_rows

    return docs.select(key, text, source).mapInArrow(encode, "row long, key long, source string, ids array<int>")


def placed(documents: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """Where the tokens of each document go: `row`, `start`, `length`, `sequence_id` and `offset`.

    `documents` has `row`, `source` and `n`, the number of tokens.
    """
    # Long documents take turns in sections, so that they don't crowd out a round.
    sections = documents.where("n > 0").select("row", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64("row").alias("turn"), "n",
                                               F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(SEQUENCE).cast("long"))).alias("start"))
    sections = sections.select("row", "source", "turn", "start", F.least(F.lit(SEQUENCE), F.col("n") - F.col("start")).alias("length"))
    queued = with_running_total(sections, ["source"], ["turn", "row", "start"], "length", "queued")

    sizes = sections.groupBy("source").agg(F.sum("length").alias("size"))
    if shares is None:
        sizes = sizes.withColumn("weight", F.col("size").cast("double"))
    else:
        weights = documents.sparkSession.createDataFrame(list(shares.items()), "source string, weight double")
        sizes = sizes.join(weights, "source", "left").fillna(min(shares.values()), "weight")
    sizes = stored(sizes, "source-sizes")
    total = sizes.agg(F.sum("weight")).first()[0] or 1.0
    allowance = F.col("weight") * (ROUND / total)
    in_rounds = queued.join(sizes, "source").withColumn("round", F.ceil((F.col("queued") + F.col("length")) / allowance))

    lined_up = with_running_total(in_rounds.select("row", "source", "start", "length", "queued", "round"), [],
                                  ["round", "source", "queued"], "length", "at")
    pieces = lined_up.select("row", "start", "length", "at", F.explode(F.sequence(F.expr(f"at div {SEQUENCE}"), F.expr(f"(at + length - 1) div {SEQUENCE}"))).alias("sequence_id"))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * SEQUENCE)
    end = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * SEQUENCE)
    return pieces.select("row", (F.col("start") + begin - F.col("at")).alias("start"), (end - begin).alias("length"), "sequence_id",
                         (begin - F.col("sequence_id") * SEQUENCE).alias("offset"))


def pack_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", source: str = "source",
                   end_id: int = 1, shares: dict[str, float] | None = None, checksums: bool = False) -> DataFrame:
    """Pack every document and return the pieces it was cut into.

    `ranks` is a vocabulary file of byte-level BPE ranks (see `byte_pairs.read_ranks`).
    A piece has the document's key, `start` (its tokens before the piece), `length`,
    `ids`, `doc_tokens` (all of its tokens), and its place: `sequence_id` and `offset`.
    Each document ends with `end_id`, so a null or empty text has one token.  With
    `checksums` there is `ids_crc32`, of the ids as little-endian 32-bit integers,
    instead of `ids`.  `shares` gives the target proportions by source; by default
    they are those of the corpus.  Sources without a share get the smallest one, and
    once a source is used up the others fill its part.  A null source is one of its own.
    """
    tokens = stored(tokenized(docs, ranks, key, text, source, end_id), "tokens")
    places = placed(tokens.select("row", "source", F.size("ids").cast("long").alias("n")), shares)
    by_row = places.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch.column("ids"), batch.column("pieces")
            values, first = ids.values.to_numpy(), ids.offsets.to_numpy()[:-1]
            owner = np.repeat(np.arange(batch.num_rows), pieces.value_lengths().to_numpy())
            part = pieces.flatten()
            start, length = part.field("start").to_numpy(), part.field("length").to_numpy()
            begin = first[owner] + start
            spans = [values[b:b + n] for b, n in zip(begin, length)]
            content = {"ids_crc32": pa.array([zlib.crc32(s.astype("<u4").tobytes()) for s in spans], pa.int64())} if checksums else {
                "ids": pa.array(spans, pa.list_(pa.int32()))}
            yield pa.record_batch({
                key: batch.column("key").take(pa.array(owner)), "start": part.field("start"), "length": part.field("length"), **content,
                "doc_tokens": pa.array(ids.value_lengths().to_numpy()[owner].astype(np.int64)),
                "sequence_id": part.field("sequence_id"), "offset": part.field("offset")})

    content = "ids_crc32 long" if checksums else "ids array<int>"
    return tokens.select("row", "key", "ids").join(by_row, "row").select("key", "ids", "pieces").mapInArrow(
        cut, f"`{key}` long, start long, length long, {content}, doc_tokens long, sequence_id long, offset long")
