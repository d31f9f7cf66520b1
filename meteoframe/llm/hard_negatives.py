"""Hard negatives for contrastive training: what lies near an anchor but has another label.

Anchors are dealt into groups, and each group becomes a spanning tree of short
edges.  Candidates are scored at the root.  At every other anchor a candidate's
score can't differ from that at the anchor's parent by more than the edge's length
times the candidate's norm.  So only candidates whose bounds overlap the range of
scores that is asked for are scored again; between copies of an anchor none are.

Ranges are narrowed before the search: a sixteenth of the candidates is searched
first, and what ranks last there can't be beaten by anything lower.  That leaves
out no result, and it keeps the number of finds in proportion to the anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.llm.storage import stored

#: About the most anchors in a tree, and the most candidates that meet them in one group.
GROUP_ANCHORS, GROUP_CANDIDATES = 2_048, 16_384
#: Candidates scored in one step, and anchors whose bounds are looked at together.
_ROWS, _ANCHORS = 1_024, 128
_LEAST, _MOST = -(1 << 63) + 1, (1 << 63) - 1
#: Scaled components stay below this size, so that scores fit into 64 bits for up to 128 components.
LARGEST = 1 << 28


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down; null if a component is null, infinite or undefined, or too large."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when(F.coalesce(fits, F.lit(False)), scaled)


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("v").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors and each one's parent, earlier in it, along a minimum spanning tree (Prim)."""
    n, squares = len(vectors), (vectors ** 2).sum(axis=1)
    nearest, parent = np.full(n, np.inf), np.full(n, -1)
    order, waiting, last = [0], np.ones(n, dtype=bool), 0
    for _ in range(n - 1):
        waiting[last] = False
        distance = squares + squares[last] - 2 * (vectors @ vectors[last])
        closer = waiting & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], last
        last = int(np.argmin(np.where(waiting, nearest, np.inf)))
        order.append(last)
    return np.array(order), parent


def tree_levels(order: np.ndarray, parent: np.ndarray) -> list[np.ndarray]:
    """The vectors by their distance from the root in edges, in parts of bounded size."""
    depth = np.zeros(len(order), dtype=np.int64)
    for i in order[1:].tolist():
        depth[i] = depth[parent[i]] + 1
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    return [part[i:i + _ANCHORS] for part in levels for i in range(0, len(part), _ANCHORS)]


def scores_in_range(anchors: np.ndarray, candidates: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, candidate and exact score of all pairs whose score lies between the anchor's `low` and `high`."""
    a, c = anchors.astype(np.float64), candidates.astype(np.float64)
    order, parent = spanning_tree(a)
    levels = tree_levels(order, parent)
    edge = np.sqrt(((a - a[parent]) ** 2).sum(axis=1))
    largest = a.shape[1] * np.abs(a).max(initial=0) * np.abs(c).max(initial=0)
    exact = largest < 1 << 53  # then products of doubles are exact, and fast
    slack = 1 + largest * 1e-12
    for begin in range(0, len(c), _ROWS):
        some, whole = c[begin:begin + _ROWS], candidates[begin:begin + _ROWS]
        norm = np.sqrt((some ** 2).sum(axis=1))
        # The score at each anchor, or the middle of its bounds and their distance from it.
        middle, reach = np.zeros((len(a), len(some))), np.zeros((len(a), len(some)))
        for level in levels:
            if parent[level[0]] < 0:
                needed = np.ones((len(level), len(some)), dtype=bool)
            else:
                middle[level] = middle[parent[level]]
                reach[level] = reach[parent[level]] + edge[level, None] * norm + slack * (edge[level, None] > 0)
                needed = (middle[level] + reach[level] >= low[level, None]) & (middle[level] - reach[level] <= high[level, None])
                needed &= reach[level] > 0
            columns = np.flatnonzero(needed.any(axis=0))
            if len(columns):
                place = np.ix_(level, columns)
                middle[place], reach[place] = a[level] @ some[columns].T, 0 if exact else slack
            known = reach[level] <= slack
            row, column = np.nonzero(known & (middle[level] + reach[level] >= low[level, None]) & (middle[level] - reach[level] <= high[level, None]))
            row = level[row]
            score = middle[row, column].astype(np.int64) if exact else (anchors[row] * whole[column]).sum(axis=1)
            within = (score >= low[row]) & (score <= high[row])
            yield row[within], begin + column[within], score[within]


def _best(candidates: DataFrame, ranges: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The `k` best candidates of each range of an anchor: `anchor`, `slot`, `id` and `score`.

    `ranges` has `anchor`, `label`, `v` and `ranges`, structs of `slot`, `low` and `high`.
    """
    n_anchors, n_candidates = ranges.count(), candidates.count()
    groups, parts = n_anchors // GROUP_ANCHORS + 1, n_candidates // GROUP_CANDIDATES + 1
    one = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = ranges.select(one("anchor", groups).alias("group"), each(parts).alias("part"), "anchor", "label", "v", "ranges")
    right = candidates.select(each(groups).alias("group"), one("id", parts).alias("part"), "id", "label", "v")

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            keys, ids = anchors.column("anchor").to_numpy(), rows.column("id").to_numpy()
            labels, label = (t.column("label").to_numpy() for t in (anchors, rows))
            asked = anchors.column("ranges").combine_chunks()
            owner = np.repeat(np.arange(len(keys)), asked.value_lengths().to_numpy())
            slot, low, high = (asked.flatten().field(name).to_numpy() for name in ("slot", "low", "high"))
            least, most = np.full(len(keys), _MOST), np.full(len(keys), _LEAST)
            np.minimum.at(least, owner, low)
            np.maximum.at(most, owner, high)
            by_slot = {s: np.full((2, len(keys)), [[_MOST], [_LEAST]]) for s in np.unique(slot).tolist()}
            for s, bounds in by_slot.items():
                bounds[:, owner[slot == s]] = low[slot == s], high[slot == s]
            for a, c, score in scores_in_range(_matrix(anchors), _matrix(rows), least, most):
                fits = ((labels[a] == label[c]) == same_label) & (keys[a] != ids[c])
                a, c, score = a[fits], c[fits], score[fits]
                order = np.lexsort((ids[c], -score, a))
                a, c, score = a[order], c[order], score[order]
                for s, (lower, upper) in by_slot.items():
                    inside = np.flatnonzero((score >= lower[a]) & (score <= upper[a]))
                    rank = np.arange(len(inside)) - np.searchsorted(a[inside], a[inside])
                    top = inside[rank < k]
                    found.append((keys[a[top]], np.full(len(top), s), ids[c[top]], score[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 4
        # Each step found k at most for a range; of all steps together only the best k are sent on.
        order = np.lexsort((columns[2], -columns[3], columns[1], columns[0]))
        anchor, slots, near, score = (c[order] for c in columns)
        first = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1) | np.diff(slots, prepend=slots[:1]))
        rank = np.arange(len(anchor)) - np.repeat(first, np.diff(np.append(first, len(anchor))))
        return pa.table({name: pa.array(c[rank < k], pa.int64()) for name, c in zip(("anchor", "slot", "id", "score"), (anchor, slots, near, score))})

    found = left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInArrow(search, "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_in_two_steps(candidates: DataFrame, ranges: DataFrame, k: int, same_label: bool, name: str) -> DataFrame:
    """As `_best`, after a search of some candidates has raised the lower ends of the ranges."""
    some = candidates.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(16)) == 0)
    floors = _best(some, ranges, k, same_label).where(F.col("rank") == k).groupBy("anchor").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("floors"))
    raised = F.transform("ranges", lambda r: F.struct(
        r["slot"].alias("slot"), F.greatest(r["low"], F.try_element_at("floors", r["slot"])).alias("low"), r["high"].alias("high")))
    narrowed = stored(ranges.join(floors, "anchor", "left").select("anchor", "label", "v", raised.alias("ranges")), f"{name}-ranges")
    return stored(_best(candidates, narrowed, k, same_label), name)


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
                   n_positives: int = 5, n_negatives: int = 5, least_share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as one of its positives.

    `anchors` says which rows are anchors.  Vectors are turned into whole numbers
    (`scale` times each component, rounded down), so that scores, their inner
    products, are exact.  An anchor's positives are the `n_positives` rows of its
    label that score highest.  For each of them the `n_negatives` highest scores of
    other labels are returned that don't exceed the positive's, but reach
    `least_share` of it (numerator and denominator): `anchor_id`, `positive_id`,
    `rank`, `negative_id`, `positive_score` and `negative_score`.  Ties go to the
    smaller key.  There are none for positives of a negative score.

    Rows take no part if their key, label or vector is null, if a component is null,
    infinite, undefined or 2^28 and more when scaled, or if the vector has fewer
    components than the longest.  Of rows that share a key, the one of smallest label
    and vector counts.
    """
    # The condition reads the rows as they were given.
    clean = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_numbers(F.col(vector), scale).alias("v"),
                        F.coalesce(anchors, F.lit(False)).alias("asks")).dropna(subset=["id", "label", "v"])
    first = clean.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("r")).select("id", "r.*")
    unique = stored(first, "whole-vectors")
    length = unique.agg(F.max(F.size("v"))).first()[0] or 0
    usable = unique.where((F.size("v") == length) & (F.size("v") > 0))

    asking = stored(usable.where("asks").select(F.col("id").alias("anchor"), "label", "v"), "anchors")
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("slot"), F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high")))
    positives = _best_in_two_steps(usable, asking.withColumn("ranges", anywhere), n_positives, True, "positives")

    over, under = least_share
    # The least whole score that reaches the share, without products that pass 64 bits.
    least = F.col("score") - F.expr(f"score div {under}") * (under - over) - F.expr(f"((score % {under}) * {under - over}) div {under}")
    near = positives.where("score >= 0").groupBy("anchor").agg(F.collect_list(F.struct(
        F.col("rank").cast("long").alias("slot"), least.alias("low"), F.col("score").alias("high"))).alias("ranges"))
    negatives = _best_in_two_steps(usable, asking.join(near, "anchor"), n_negatives, False, "negatives")
    return negatives.select("anchor", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        positives.select("anchor", F.col("rank").cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor", "slot"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
