"""Byte-level BPE encoding and decoding with relational queries.

Each task holds the vocabulary in an in-process DuckDB database.  Encoding is a
recursive query: a table with one row per word, whose tokens are written as
characters, joins its pairs of neighbours with the table of merges, every word
replaces its pair of lowest rank, from left to right, and drops out once no pair
of it can merge.  All words of a batch go through the same rounds together.
Decoding joins tokens with their bytes and puts them in order.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from itertools import batched, chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meteoframe.llm.arrow import text_slices, texts_of, with_columns
from meteoframe.llm.word_ids import FIRST_TOKEN, WordIds

#: Cuts text into the pieces that are encoded separately.  White space is named
#: by its Unicode property, as `\s` differs between regular expression engines.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Every way to join two tokens into a third, as the pair and as a step: the third
#: token, then the pair.  Steps sort by the rank of the third token.  A pair that could
#: only form after the token it would make never gets its turn, so it is left out.
MERGES_SQL = f"""
CREATE TABLE merges AS
SELECT chr(l.id + {FIRST_TOKEN}) || chr(r.id + {FIRST_TOKEN}) AS pair, chr(t.id + {FIRST_TOKEN}) || pair AS step
FROM (SELECT id, hex, unnest(range(1, length(hex) // 2)) AS cut FROM vocabulary) t
JOIN vocabulary l ON l.hex = substr(t.hex, 1, 2 * cut)
JOIN vocabulary r ON r.hex = substr(t.hex, 2 * cut + 1)
WHERE t.id > l.id AND t.id > r.id
"""

#: One round per recursion.  Of overlapping equal pairs (as in "aaa") every other one
#: merges, counted from the left, as `replace` does.  Each merge shortens a word, so
#: its shortest row is its last.
ENCODE_SQL = """
WITH RECURSIVE state(word, tokens) AS (
  SELECT word, tokens FROM letters
  UNION ALL
  SELECT word, replace(tokens, substring(step, 2), substring(step, 1, 1))
  FROM (
    SELECT word, any_value(tokens) AS tokens, min(step) AS step
    FROM (
      SELECT word, tokens, unnest(parts[:-2]) || unnest(parts[2:]) AS pair
      FROM (SELECT word, tokens, string_split(tokens, '') AS parts FROM state)
    ) JOIN merges USING (pair)
    GROUP BY word
  )
)
SELECT arg_min(tokens, length(tokens)) AS tokens FROM state GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT coalesce(bytes, ''::BLOB) AS bytes
FROM tokens LEFT JOIN vocabulary ON vocabulary.id = tokens.id
ORDER BY pos
"""


class BytePairs:
    """A vocabulary as a database: `encode` pieces of text, `decode` ids."""

    def __init__(self, ranks: bytes, max_pieces: int = 100_000) -> None:
        entries = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.max_pieces = max_pieces
        #: Tokens that are text by themselves; the others can't equal a piece.
        self.whole = {t.decode(): chr(FIRST_TOKEN + rank) for t, rank in self.ranks.items() if _is_text(t)}
        self.letters = np.array([FIRST_TOKEN + self.ranks[bytes([b])] for b in range(256)], dtype="<u4")
        self.letters[0xFF] = ord(" ")  # UTF-8 has no such byte, so it can separate words.
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        self.db.register("given", pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "hex": [t.hex() for t in self.ranks],
                                            "bytes": pa.array(self.ranks, pa.binary())}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.execute(MERGES_SQL)
        self.word_ids = WordIds(self.encode)

    def encode(self, texts: list[str]) -> list[str]:
        """The tokens of each text as characters, piece by piece of the split pattern."""
        # Most words are plain letters, which the pattern never splits.
        pieces = [[t] if t.isascii() and t.removeprefix(" ").isalpha() else self.pattern.findall(t) for t in texts]
        distinct = set(chain.from_iterable(pieces))
        tokens = {p: self.whole[p] for p in distinct if p in self.whole}
        for part in batched(distinct.difference(tokens), self.max_pieces):
            tokens.update(zip(part, self._contract([p.encode() for p in part])))
        return ["".join([tokens[p] for p in ps]) for ps in pieces]

    def _contract(self, words: list[bytes]) -> list[str]:
        letters = self.letters[np.frombuffer(b"\xff".join(words), dtype=np.uint8)].tobytes().decode("utf-32-le").split(" ")
        self.db.register("letters", pa.table({"word": np.arange(len(words), dtype=np.int32), "tokens": letters}))
        return self.db.sql(ENCODE_SQL).to_arrow_table().column("tokens").to_pylist()

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The bytes of texts whose ids follow one another in `ids`; ids outside the vocabulary have none."""
        self.db.register("tokens", pa.table({"pos": np.arange(len(ids), dtype=np.int32), "id": ids}))
        found = self.db.sql(DECODE_SQL).to_arrow_table().column("bytes").combine_chunks()
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, found), b"")


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


@functools.lru_cache(maxsize=1)
def vocabulary(ranks: bytes) -> BytePairs:
    """The database of this vocabulary, built once in each Python worker."""
    return BytePairs(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file, by default `byte_bpe_50k.tiktoken` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text):
        flat, lengths = vocabulary(ranks).word_ids(texts_of(batch, text))
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        yield with_columns(batch, {ids: pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))})


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, ids: str, decoded: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(ids)
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        yield with_columns(batch, {decoded: vocabulary(ranks).decode(flat, lengths)})


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text, without special tokens.

    Null and empty texts get an empty array.  Rows and other columns stay as
    they are; a column that already has the name of the new one is replaced.
    """
    schema = _with_field(df, ids, T.ArrayType(T.IntegerType()))
    return df.mapInArrow(lambda batches: encode_batches(batches, ranks, text, ids), schema)


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for.

    A null or empty array gives no bytes, and so does an id that isn't in the
    vocabulary.  The bytes are UTF-8 text if the ids came from whole texts.
    """
    schema = _with_field(df, decoded, T.BinaryType())
    return df.mapInArrow(lambda batches: decode_batches(batches, ranks, ids, decoded), schema)


def _with_field(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields} | {name: T.StructField(name, kind)}
    return T.StructType(list(fields.values()))
