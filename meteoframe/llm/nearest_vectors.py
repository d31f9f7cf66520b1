"""Nearest neighbours by inner product, with balanced posting lists and bounds.

After SPANN (Chen et al., 2021): vectors are clustered into lists of like size, whose
centroids are few enough for the memory of every task.  There a graph of neighbouring
centroids finds the near ones of each vector.  A query first reads its nearest lists;
what ranks last there is its bar for all others.

How near a list's members can come to a query follows from its centroid and radius.
Lists that can't reach the bar are passed over, and all others are read, so the result
is exact for vectors of any distribution.  Where clusters are blurred, as with many
dimensions, few lists can be passed over.  So lists next to each other are read together
in blocks, as products of matrices: a query is sent once to a block of thousands of vectors.

Inner products become distances by one more dimension: it brings all vectors to
the same length, and the query has zero there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.llm.storage import stored

#: Vectors in a list.
LIST_SIZE = 128
#: The most vectors that the centroids are fitted on, and the most centroids.
SAMPLE, MAX_LISTS = 40_000, 8_192
#: The lists that are read first.
FIRST_LISTS = 8
#: Centroids from which every walk over the graph starts.
ENTRIES = 64
#: About the most members and queries of a list that are compared in one group.
GROUP_MEMBERS, GROUP_QUERIES = 8 * LIST_SIZE, 4_096
#: The same for a block of lists.
BLOCK_MEMBERS, BLOCK_QUERIES = 16_384, 16_384
_ROWS = 1_024


def balanced_centroids(vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Halve the vectors again and again, between two centres but into equal parts."""
    parts = [vectors]
    while len(parts) < n_lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            one, other = part[0], part[np.argmax(((part - part[0]) ** 2).sum(axis=1))]
            for _ in range(6):
                order = np.argsort(part @ (other - one), kind="stable")
                near, far = part[order[:len(part) // 2]], part[order[len(part) // 2:]]
                one, other = near.mean(axis=0), far.mean(axis=0)
            halves += [near, far]
        parts = halves
    return np.array([p.mean(axis=0) for p in parts])


class CentroidGraph:
    """Centroids, each linked to near ones; `nearest` walks the links for many vectors at once."""

    def __init__(self, centroids: np.ndarray, links: int = 16) -> None:
        self.centroids, n = centroids.astype(np.float32), len(centroids)
        self.links = np.zeros((n, min(links, n)), dtype=np.int64)
        for i in range(0, n, _ROWS):
            self.links[i:i + _ROWS] = np.argsort(self._distances(self.centroids[i:i + _ROWS], np.arange(n)[None]), axis=1)[:, :links]
        self.entries = np.linspace(0, n - 1, min(n, ENTRIES)).astype(np.int64)

    def _distances(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if len(ids) == 1:
            near = self.centroids[ids[0]]
            products = vectors @ near.T
        else:
            near = self.centroids[ids]
            products = np.einsum("vd,vnd->vn", vectors, near)
        return np.maximum((vectors ** 2).sum(axis=1)[:, None] + (near ** 2).sum(axis=-1) - 2 * products, 0)

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of about the k nearest centroids of each vector, nearest first."""
        vectors = vectors.astype(np.float32)
        found = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        distances = self._distances(vectors, self.entries[None])
        keep = min(2 * k, len(self.centroids))
        expanded = np.zeros((len(vectors), 0), dtype=np.int64)
        while True:
            order = np.argsort(distances, axis=1, kind="stable")[:, :keep]
            found, distances = np.take_along_axis(found, order, 1), np.take_along_axis(distances, order, 1)
            fresh = ~(found[:, :, None] == expanded[:, None, :]).any(axis=2) & np.isfinite(distances)
            if not fresh.any():
                return found[:, :k], np.sqrt(distances[:, :k])
            # The four nearest centroids whose links haven't been followed.
            turn = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
            follow = np.where(np.take_along_axis(fresh, turn, 1), np.take_along_axis(found, turn, 1), -1)
            expanded = np.concatenate([expanded, follow], axis=1)
            new = self.links[follow].reshape(len(vectors), -1)
            found = np.concatenate([found, new], axis=1)
            distances = np.concatenate([distances, self._distances(vectors, new)], axis=1)
            by_id = np.argsort(found, axis=1, kind="stable")
            found, distances = np.take_along_axis(found, by_id, 1), np.take_along_axis(distances, by_id, 1)
            distances[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or undefined components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def in_groups(postings: DataFrame, reads: DataFrame, name: str = "list-parts", most_members: int = GROUP_MEMBERS,
              most_queries: int = GROUP_QUERIES) -> tuple[DataFrame, DataFrame]:
    """Both with `part` and `query_part`, so that each member and query of a list meet in one group.

    A list that outgrew the others, by vectors much alike say, has many members
    and many queries, so both are split.  Lists that no query reads are left out.
    """
    counted = lambda df, most, parts: df.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(parts))
    parts = stored(counted(postings, most_members, "parts").join(counted(reads, most_queries, "query_parts"), "list"), name)
    one = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return (postings.join(parts, "list").select("list", one("parts").alias("part"), each("query_parts").alias("query_part"), "id", "v"),
            reads.join(parts, "list").select("list", each("parts").alias("part"), one("query_parts").alias("query_part"), *[c for c in reads.columns if c != "list"]))


def _taken(batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Some rows of a batch, repeated as `rows` tells, beside new columns; in small batches, however many rows there are."""
    for i in range(0, len(rows), _ROWS):
        taken = batch.take(pa.array(rows[i:i + _ROWS]))
        yield pa.record_batch({name: pa.array(column[i:i + _ROWS]) for name, column in columns.items()} | {name: taken.column(name) for name in batch.schema.names})


def _best_members(k: int, slack: float):
    """A function that finds for each of a group's queries its `k` best members, among those that reach its bar.

    Products of matrices single out who can be among them.  Their rounding depends on
    the place in the matrix and stays below `slack`, so scores are summed up again in
    one order for every pair: equal vectors have equal scores.
    """
    def best(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if queries.num_rows and members.num_rows:
            members = members.sort_by("id").combine_chunks()
            ids, v = members.column("id").to_numpy(), _matrix(members.column("v").combine_chunks())
            q, asking, bars = _matrix(queries.column("v").combine_chunks()), queries.column("id").to_pylist(), queries.column("bar").to_pylist()
            for i in range(0, len(q), 128):
                for query, vector, bar, near in zip(asking[i:i + 128], q[i:i + 128], bars[i:i + 128], q[i:i + 128] @ v.T):
                    above = np.flatnonzero(near >= bar - slack)
                    if len(above) > k + 1:
                        above = above[near[above] >= np.partition(near[above], -k - 1)[-k - 1] - 2 * slack]
                    scores = np.cumsum(v[above] * vector, axis=1)[:, -1]
                    top = np.argsort(-scores, kind="stable")[:k + 1]
                    top = top[ids[above[top]] != query][:k]
                    found["query_id"] += [query] * len(top)
                    found["id"] += ids[above[top]].tolist()
                    found["score"] += scores[top].tolist()
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))
    return best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query its `k` nearest of all vectors: `query_id`, `rank`, `key` and `score`.

    `score` is the exact inner product in double precision; ties go to the smaller
    key.  The vector with the query's own key is left out.  Null, zero, infinite and
    incomplete vectors take no part, so such queries have no rows.  All vectors
    need the same number of components; of rows that share a key, one counts.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))
        return rows.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("v"))).where("nth = 1").drop("nth")

    # Of equal vectors, only the k + 1 smallest keys can be among anyone's nearest.
    copies = Window.partitionBy("v").orderBy("id")
    rows = stored(clean(vectors).withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).drop("nth"), "vectors")
    asked = stored(clean(queries), "queries")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    n, longest = rows.agg(F.count("*"), F.max(square)).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")

    # A bounded sample, the same in every run, whatever the number of vectors.
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow().column("v").combine_chunks())
    length = lambda v: np.sqrt((v ** 2).sum(axis=1))

    def lifted(v: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(v)) if query else np.sqrt(np.maximum(longest - (v ** 2).sum(axis=1), 0))
        return np.column_stack([v, rest])

    graph = CentroidGraph(balanced_centroids(lifted(sample), min(-(-n // LIST_SIZE), MAX_LISTS)))
    centres = graph.centroids[:, :-1].astype(np.float64)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                part = batch.slice(i, _ROWS)
                v = _matrix(part.column("v"))
                lists = graph.nearest(lifted(v), 4)[0][:, 0]
                yield from _taken(part, np.arange(len(v)), list=lists.astype(np.int32), away=length(v - centres[lists]))

    def first_reads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                part = batch.slice(i, _ROWS)
                lists = graph.nearest(lifted(_matrix(part.column("v")), True), FIRST_LISTS)[0]
                yield from _taken(part, np.repeat(np.arange(len(lists)), lists.shape[1]), list=lists.ravel().astype(np.int32))

    postings = stored(rows.mapInArrow(listed, "list int, away double, id long, v array<double>"), "posting-lists")
    radii = np.full(len(centres), -np.inf)
    for found, away in postings.groupBy("list").agg(F.max("away")).collect():
        radii[found] = away

    # Rounding errors of a product are far smaller than this.
    slack = 1e-11 * np.sqrt(longest * (asked.agg(F.max(square)).first()[0] or 0))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")

    def best_of(members: DataFrame, queries: DataFrame) -> DataFrame:
        on = ["list", "part", "query_part"]
        found = queries.groupBy(*on).cogroup(members.groupBy(*on)).applyInArrow(_best_members(k, slack), "query_id long, id long, score double")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = asked.mapInArrow(first_reads, "list int, id long, v array<double>").withColumn("bar", F.lit(float("-inf")))
    bars = best_of(*in_groups(postings, stored(near, "first-reads"), "near-parts")).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bar"))
    barred = stored(asked.join(bars, "id", "left").fillna(float("-inf"), "bar"), "bars")

    # Lists that came from one half of the vectors have neighbouring numbers.
    lists_in_block = max(1, BLOCK_MEMBERS * len(centres) // n)
    starts = np.arange(0, len(centres), lists_in_block)

    def block_reads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS // 4):
                part = batch.slice(i, _ROWS // 4)
                q = _matrix(part.column("v"))
                reach = np.maximum.reduceat(q @ centres.T + length(q)[:, None] * radii, starts, axis=1)
                row, block = np.nonzero(reach >= part.column("bar").to_numpy()[:, None] - 2 * slack)
                yield from _taken(part, row, list=block.astype(np.int32))

    blocks = postings.select(F.floor(F.col("list") / lists_in_block).cast("int").alias("list"), "id", "v")
    reads = stored(barred.mapInArrow(block_reads, "list int, id long, v array<double>, bar double"), "block-reads")
    return best_of(*in_groups(blocks, reads, "block-parts", BLOCK_MEMBERS, BLOCK_QUERIES)).select("query_id", "rank", F.col("id").alias(key), "score")
