"""Fingerprints of texts that reflect the order of their words (Order MinHash).

Plain MinHash sees a set of shingles, so a text and the same text with its
sentences shuffled look alike.  Order MinHash (Marcais et al., "Locality-sensitive
hashing for the edit distance", 2019) numbers the occurrences of each shingle,
selects the smallest hashes, and hashes them as tuples in text order: a tuple is
only equal in two texts that hold its shingles in the same order.

Instead of one hash function per tuple, the hashes are dealt into equal ranges
and each range gives one tuple, so a text is hashed once.  Everything is a column
expression that Spark evaluates in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoframe.llm.columns import let, shingle_hashes

#: 64 ranges, numbered by the highest bits of a hash.
RANGE_BITS = 6
TUPLE = 2
#: Each number of a fingerprint has 32 bits: its range and a hash.
NUMBER_BITS = 32


def _range_of(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - RANGE_BITS)


def _occurrence(sorted_shingles: Column, h: Column, at: Column) -> Column:
    """How many equal shingles stand before position `at` of the sorted array, by steps that halve."""
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (at >= found + step) & (F.get(sorted_shingles, at - found - step)["h"] == h), found + step).otherwise(found))


def fingerprint(text: Column, n_words: int = 5) -> Column:
    """The text's fingerprint: at most 64 numbers, each hashing two shingles in text order.

    Equal texts have equal fingerprints.  A null, empty or blank text has an
    empty one.  A text of fewer than `n_words` words counts as one shingle.
    """
    by_hash = F.sort_array(F.transform(shingle_hashes(text, n_words), lambda h, i: F.struct(h.alias("h"), i.alias("pos"))))
    numbered = let(by_hash, lambda s: F.transform(s, lambda x, i: F.struct(
        F.when((i > 0) & (F.get(s, i - 1)["h"] == x["h"]), F.xxhash64(x["h"], _occurrence(s, x["h"], i)))
        .otherwise(x["h"]).alias("h"), x["pos"].alias("pos"))))
    smallest = let(F.sort_array(numbered), lambda s: F.filter(s, lambda x, i: (i < TUPLE) | (
        _range_of(F.get(s, i - TUPLE)["h"]) != _range_of(x["h"]))))
    return let(smallest, lambda s: F.transform(
        F.filter(F.transform(s, lambda x, i: F.struct(x["h"].alias("h"), i.alias("i"))),
                 lambda x: (x["i"] == 0) | (_range_of(F.get(s, x["i"] - 1)["h"]) != _range_of(x["h"]))),
        lambda x: _numbered_tuple(x["h"], F.filter(F.slice(s, x["i"] + 1, TUPLE), lambda y: _range_of(y["h"]) == _range_of(x["h"])))))


def _numbered_tuple(h: Column, members: Column) -> Column:
    """The range, followed by the hash of its shingles in text order."""
    in_order = F.transform(F.sort_array(F.transform(members, lambda y: F.struct(y["pos"], y["h"]))), lambda y: y["h"])
    hash_bits = NUMBER_BITS - RANGE_BITS
    return F.shiftleft(_range_of(h), hash_bits).bitwiseOR(F.shiftrightunsigned(F.xxhash64(in_order), 64 - hash_bits))


def likeness(a: Column, b: Column) -> Column:
    """The share of ranges with equal tuples, from 0 to 1; two empty fingerprints are alike."""
    own_range = lambda number: F.shiftrightunsigned(number, NUMBER_BITS - RANGE_BITS)
    ranges = F.size(F.array_union(F.transform(a, own_range), F.transform(b, own_range)))
    return F.when(ranges == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / ranges)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, 8 for each number."""
    return F.concat_ws("", F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 8, "0")))
