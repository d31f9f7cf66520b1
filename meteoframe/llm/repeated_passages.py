"""Remove passages that stand earlier in the corpus.

Every window of consecutive words is hashed, and a window that occurred before
marks its words for removal; overlapping windows merge into maximal passages.

Documents are dealt into blocks of a few megabytes.  Each block sends every
distinct hash once, with the first document that has it, to the hash's bucket.
There the earliest document of all blocks is found, and only the other blocks
hear about it.  So a passage that a million documents share costs a row per
block, and no step holds more than a block or a bucket.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.llm.columns import free_name
from meteoframe.llm.word_windows import window_hashes, word_hashes

#: A word with the blanks behind it.
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
BLOCK_BYTES = 8 << 20
BUCKET_WINDOWS = 1 << 20
_LAST = np.iinfo(np.int64).max


def _packed(values: np.ndarray) -> bytes:
    """Sorted or alike numbers in little space: equal bytes lie together and compress."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, n * 8, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


class _Block:
    """The documents of a block in the order of their keys, and all their windows."""

    def __init__(self, table: pa.Table, key: str, text: str, size: int) -> None:
        keys = table.column(key).fill_null(_LAST).to_numpy().astype(np.int64)
        self.table = table.take(pa.array(np.argsort(keys, kind="stable")))
        self.keys = np.sort(keys)
        self.texts = [(t or "").encode() for t in self.table.column(text).to_pylist()]
        words, self.counts = word_hashes(self.texts)
        self.n_words = len(words)
        self.hashes, self.documents, self.starts = window_hashes(words, self.counts, size)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Remove each word that lies in a window of `size` words which also starts earlier.

    Earlier means in a document of smaller key, or before in the same one; windows
    are judged on the texts as given.  `text` becomes the words that are left,
    joined by single spaces; `n_words` and `n_removed` count words before and
    removed.  Words are separated by ASCII white space only.  Texts that are null,
    empty or removed as a whole become empty.  Rows with a null key come after all
    others; of rows that share a key, only one keeps a common passage.
    """
    given = docs.drop("n_words", "n_removed")
    n_bytes = given.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks, n_buckets = n_bytes // BLOCK_BYTES + 1, n_bytes // (6 * BUCKET_WINDOWS) + 1
    part = free_name(given, "_block")
    blocked = given.withColumn(part, F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int"))

    def first_in_block(table: pa.Table) -> pa.Table:
        block = _Block(table, key, text, size)
        hashes, first = np.unique(block.hashes, return_index=True)
        keys = block.keys[block.documents[first]]
        bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(n_buckets + 1, dtype=np.uint64))
        own = table.column(part)[0].as_py()
        rows = [{"bucket": b, "block": own, "n": int(hi - lo), "hashes": _packed(np.diff(hashes[lo:hi], prepend=np.uint64(0))),
                 "keys": _packed(keys[lo:hi])} for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if hi > lo]
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("n", pa.int32()),
                                                     ("hashes", pa.binary()), ("keys", pa.binary())]))

    def seen_before(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = np.concatenate([np.cumsum(_unpacked(r["hashes"], r["n"], np.uint64), dtype=np.uint64) for r in rows])
        keys = np.concatenate([_unpacked(r["keys"], r["n"], np.int64) for r in rows])
        blocks = np.repeat([r["block"] for r in rows], [r["n"] for r in rows])
        order = np.lexsort((blocks, keys, hashes))
        later = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        found = [(b, np.sort(hashes[later[blocks[later] == b]])) for b in np.unique(blocks[later])]
        return pa.table({"_block": pa.array([b for b, _ in found], pa.int32()), "n": pa.array([len(h) for _, h in found], pa.int32()),
                         "hashes": pa.array([_packed(np.diff(h, prepend=np.uint64(0))) for _, h in found], pa.binary())})

    def without_repeats(table: pa.Table, repeats: pa.Table) -> pa.Table:
        block = _Block(table, key, text, size)
        repeated = np.ones(len(block.hashes), dtype=bool)
        repeated[np.unique(block.hashes, return_index=True)[1]] = False
        elsewhere = [np.cumsum(_unpacked(r["hashes"], r["n"], np.uint64), dtype=np.uint64) for r in repeats.to_pylist()]
        if elsewhere:
            repeated |= np.isin(block.hashes, np.concatenate(elsewhere))
        # +1 where a repeated window starts, -1 behind its end: a word is covered while the sum is positive.
        change = np.zeros(block.n_words + 1, dtype=np.int64)
        change[block.starts[repeated]] += 1
        change[block.starts[repeated] + size] -= 1
        kept = np.cumsum(change)[:-1] == 0
        ends = np.cumsum(block.counts)
        n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])])
        left = [t if n == k else b"".join(compress(_WORD.findall(t), kept[e - n:e]))
                for t, n, k, e in zip(block.texts, block.counts, n_kept, ends)]
        out = block.table.drop_columns([part])
        out = out.set_column(out.schema.get_field_index(text), text, pa.array(left, pa.binary()).cast(pa.string()))
        return out.append_column("n_words", pa.array(block.counts, pa.int64())).append_column(
            "n_removed", pa.array(block.counts - n_kept, pa.int64()))

    schema = T.StructType([*given.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    firsts = blocked.groupBy(part).applyInArrow(first_in_block, "bucket int, block int, n int, hashes binary, keys binary")
    repeats = firsts.groupBy("bucket").applyInArrow(seen_before, "_block int, n int, hashes binary")
    return blocked.groupBy(part).cogroup(repeats.groupBy("_block")).applyInArrow(without_repeats, schema)
