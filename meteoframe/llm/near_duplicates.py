"""Group texts that share most of their word shingles.

Texts with the same set of shingles are one class from the start.  Classes whose
MinHash signatures agree in a band are candidates.  Their signatures are compared
in batches, and a pair is dropped as soon as its similarity is unlikely to reach
the threshold (BayesLSH, Satuluri and Parthasarathy, 2012); the pairs left are
verified on their full sets.

Large groups don't need all their pairs.  First each class of a band is compared
with the most central one there, its hub, which joins most groups.  Then classes
that share a band and still lie in different groups may be linked with each other.
What two of them have in common lies either in a third text too, and its size is
bounded by what each shares with that text, or beside it.  The most central text of
the hub's group serves for that.  So only those are compared that share a shingle
beside it, or share so much with it that they need none.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.arrow import text_slices, texts_of
from meteoframe.llm.storage import stored
from meteoframe.llm.word_windows import mixed, span_hashes, window_hashes, word_hashes
from meteoframe.operators.graph import connected_components

SHINGLE = 5
#: Two sets of similarity 0.75 differ in all bands one time in 9,000.
BANDS, ROWS = 24, 4
BATCH = 16
_MULTIPLIERS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one text after another, and their numbers.

    Case counts for letters other than A-Z.  A text with fewer than five words is
    one shingle, a text without words has none.
    """
    words, counts = word_hashes([t.encode().lower() for t in texts])  # bytes.lower() changes A-Z only
    hashes, owner, _ = window_hashes(words, counts, SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        ends = np.cumsum(counts)[short]
        whole = mixed(span_hashes(words, int(_MULTIPLIERS[0]), ends - counts[short], ends) + counts[short].astype(np.uint64))
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def _signed(batches: Iterator[pa.RecordBatch], key: str, text: str) -> Iterator[pa.RecordBatch]:
    """For each text the size of its set, 128 bits that identify it, its signature and its bands."""
    for batch in text_slices(batches, text):
        hashes, sizes = shingle_sets(texts_of(batch, text))
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        signature = np.zeros((len(sizes), BANDS * ROWS), dtype=np.uint32)
        content = np.zeros((2, len(sizes)), dtype=np.uint64)
        if len(full):
            for i, m in enumerate(_MULTIPLIERS):
                signature[full, i] = np.minimum.reduceat(hashes * m, starts) >> np.uint64(32)
            content[0, full] = np.add.reduceat(hashes, starts)
            content[1, full] = np.add.reduceat(mixed(hashes), starts)
        rows = signature.reshape(len(sizes), BANDS, ROWS).astype(np.uint64)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for r in range(ROWS):
            bands = mixed(bands * _MULTIPLIERS[1] + rows[:, :, r])
        offsets = pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32())
        yield pa.record_batch({
            "id": batch.column(key).cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
            "content_a": content[0].view(np.int64), "content_b": content[1].view(np.int64),
            "signature": pa.array([s.tobytes() for s in signature], pa.binary()),
            "bands": pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))})


@functools.cache
def fewest_matches(n: int, similarity: float, miss: float) -> int:
    """The fewest equal values among `n` that leave a chance of `miss` for `similarity` or more.

    With every similarity as likely beforehand, that chance after m of n matches is
    the chance of at most m hits in n + 1 trials that succeed with `similarity`.
    """
    total = 0.0
    for m in range(n + 1):
        total += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        if total >= miss:
            return m
    return n


def likely(a: np.ndarray, b: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Which rows of two signature matrices may belong to sets that similar."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for end in range(BATCH, a.shape[1] + 1, BATCH):
        matches[alive] += (a[alive, end - BATCH:end] == b[alive, end - BATCH:end]).sum(axis=1)
        alive = alive[matches[alive] >= fewest_matches(end, similarity, miss)]
    return alive


def _sets(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    """The shingle sets of the texts `text_a` and `text_b` by their ids `a` and `b`."""
    own = dict(zip(batch.column("a").to_pylist() + batch.column("b").to_pylist(), texts_of(batch, "text_a") + texts_of(batch, "text_b")))
    hashes, sizes = shingle_sets(list(own.values()))
    return dict(zip(own, np.split(hashes, np.cumsum(sizes)[:-1])))


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with a column of each side's row in `values`."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _links(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int, miss: float, name: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar: first by signature, then exactly."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(batch.num_rows, -1)
                        for c in ("signature_a", "signature_b"))
                yield batch.select(["a", "b"]).take(pa.array(likely(a, b, percent / 100, miss)))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, ["text_a", "text_b"]):
            a, b, sets = batch.column("a").to_pylist(), batch.column("b").to_pylist(), _sets(batch)
            common = [len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(a, b)]
            similar = [100 * n >= percent * (len(sets[x]) + len(sets[y]) - n) for n, x, y in zip(common, a, b)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    near = stored(_with_both(pairs, signatures, "signature").mapInArrow(compared, "a long, b long"), f"{name}-candidates")
    exact = _with_both(near, texts, "text").mapInArrow(verified, "a long, b long")
    return stored(exact, f"{name}-links")


def _pairs_around_hubs(around: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of texts around the same hub that may be linked though their groups differ.

    `around` has `hub`, `id`, the text's `group` and `apart`, whether that isn't the
    hub's group.  No pair that is similar enough is left out.  A set of n shingles
    needs percent * n of them in common with a partner.  Those that the hub can't
    provide stand beside it, and of these all but the last few, in the order of
    their hashes, must hold one that the partner has too (prefix filtering).  From the
    first one that both have, enough must be left on either side (positional filtering,
    Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, ["text_a", "text_b"]):
            hubs, ids, sets = batch.column("a").to_pylist(), batch.column("b").to_pylist(), _sets(batch)
            rest = [np.setdiff1d(sets[x], sets[hub], assume_unique=True) for hub, x in zip(hubs, ids)]
            sizes = [len(sets[x]) for x in ids]
            common = [n - len(r) for n, r in zip(sizes, rest)]
            needed = [max(-(-percent * n // 100) - c, 1) for n, c in zip(sizes, common)]
            yield pa.record_batch({"hub": batch.column("a"), "id": batch.column("b"), "size": pa.array(sizes, pa.int64()), "common": pa.array(common, pa.int64()),
                                   "beside": pa.array([r[:max(len(r) - n + 1, 0)].view(np.int64) for r, n in zip(rest, needed)], pa.list_(pa.int64()))})

    shared = _with_both(around.select(F.col("hub").alias("a"), F.col("id").alias("b")), texts, "text").mapInArrow(
        beside, "hub long, id long, size long, common long, beside array<long>")
    shared = stored(around.join(shared, ["hub", "id"]), "around-hubs")

    def met(rows: DataFrame, partners: DataFrame, on: list[str]) -> DataFrame:
        renamed = partners.select(*on, *[F.col(c).alias(f"other_{c}") for c in ("id", "group", "apart", "size", "common", "left")])
        # Two texts apart meet twice, once is enough.
        once = "group != other_group AND (NOT other_apart OR other_id < id)"
        fits = f"{100 + percent} * (least(common, other_common) + least(left, other_left)) >= {percent} * (size + other_size)"
        return rows.where("apart").join(renamed, on).where(f"{once} AND {fits}").select(
            F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))

    # `left` counts the shingles beside the hub from this one on.
    by_shingle = shared.select("*", F.posexplode("beside").alias("place", "shingle")).withColumn("left", F.expr("size - common - place"))
    # Without a shingle beside the hub, a partner's size is limited; sizes within 2% are looked up together.
    step = lambda size: F.floor(F.log(size) / math.log(1.02)).cast("int")
    enough = shared.where(F.col("common") * 100 >= F.col("size") * percent).withColumn("left", F.lit(0))
    largest = F.col("common") * ((100 + percent) / percent) - F.col("size")
    reach = enough.withColumn("step", F.explode(F.sequence(step(F.col("size") * (percent / 100)) - 1, step(largest) + 1)))
    return met(by_shingle, by_shingle, ["hub", "shingle"]).union(
        met(reach, enough.withColumn("step", step(F.col("size"))), ["hub", "step"])).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75,
                          miss: float = 1e-4) -> DataFrame:
    """The group of every text: `key`, `n_shingles` and `component_id`, the smallest key in its group.

    Two texts are linked if their sets of five-word shingles have a similarity
    (intersection by union) of at least `percent`; a group is everything connected
    by links.  `miss` is the chance at which a candidate may be dropped by its
    signature alone.  Texts without words, or null, are linked with nothing, and
    neither are rows with a null key.  Keys are integers; rows that share one count
    as the same text only if they are equal.
    """
    rows = docs.select(key, F.col(text).alias("text"))
    signed = stored(rows.mapInArrow(lambda batches: _signed(batches, key, "text"), "id long, n_shingles long, "
                                    "content_a long, content_b long, signature binary, bands array<long>"), "signatures")
    content = ["content_a", "content_b"]
    classes = stored(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*content).agg(F.min("id").alias("class")), "text-classes")

    one_each = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    bands = one_each.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band"), "band-members")
    # The more company a text has in its bands, the more central it is; the most central one comes first.
    ranked = stored(members.groupBy("id").agg((-F.sum("n")).alias("rank")), "centrality")
    central = lambda id: F.min(F.struct("rank", F.col(id).alias("id")))["id"]
    hubs = stored(members.join(ranked, "id").groupBy("band").agg(central("id").alias("hub")), "hubs")
    involved = members.select("id").distinct()
    signatures = stored(one_each.select("id", "signature").join(involved, "id", "left_semi"), "candidate-signatures")
    texts = stored(rows.withColumnRenamed(key, "id").join(involved, "id", "left_semi"), "candidate-texts")

    stars = stored(members.join(hubs, "band").where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "stars")
    links = _links(stars, signatures, texts, percent, miss, "stars")
    groups = stored(connected_components(links), "star-groups")

    group_of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    centres = stored(groups.join(ranked.withColumnRenamed("id", "node"), "node").groupBy("component").agg(central("node").alias("centre")), "centres")
    placed = stored(stars.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
                    .join(centres.withColumnRenamed("component", "group_a"), "group_a", "left")
                    .select(F.coalesce("centre", "a").alias("hub"), F.col("b").alias("id"), F.coalesce("group_b", "b").alias("group"),
                            (F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).alias("apart")).distinct(), "group-members")
    open_hubs = stored(placed.where("apart").select("hub").distinct(), "open-hubs")
    around = stored(placed.join(open_hubs, "hub", "left_semi"), "around-open-hubs")
    rest = _pairs_around_hubs(around, texts, percent)
    late = _links(rest, signatures, texts, percent, miss, "rest")
    merged = connected_components(late.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))

    final = (classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class"))
             .join(merged.toDF("component", "larger"), "component", "left")
             .select(*content, F.coalesce("larger", "component").alias("component_id")))
    # Stored, so that Spark can split a class that holds a large share of all rows.
    return signed.select("id", "n_shingles", *content).join(stored(final, "groups"), content, "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id"))
