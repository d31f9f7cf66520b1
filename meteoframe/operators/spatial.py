"""Neighbourhoods on the sphere without comparing all pairs of points.

Points are placed on the unit sphere in 3-D and binned into cubic cells whose
diagonal equals the straight-line chord of the search radius.  Two points in
one cell are therefore always within the radius: a cell is a clique and its
pairs are never listed.  Two points within the radius lie at most two cells
apart on every axis, so links are only sought between a cell and its 124
surrounding cells.

Each cell is further split into 4 x 4 x 4 fine cells, and links between two
cells are first decided from the occupied fine cells alone (at most 64 per
cell, however many points it holds): if the farthest points of two fine boxes
are within the radius, the cells are certainly linked; if their nearest points
are beyond it, that fine pair can be dropped.  Only the remaining, undecided
fine pairs of cells not already linked compare actual points, confirmed with
the haversine distance.

Points may also carry a day.  Then a cell holds the points of one day, and links
are sought between cells that are few days apart.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.geo import chord_for_distance, haversine_km, unit_xyz

# Fine cells per cell edge.
FINE = 4
# Cell coordinates are packed into one bigint, 21 bits per axis.
_BITS = 21
_OFFSET = 1 << (_BITS - 1)
# Safety factor on the cell size, so floating point never puts two points of
# one cell just beyond the radius.
_SHRINK = 1.0 - 1e-9


def cell_size(radius_km: float) -> float:
    side = chord_for_distance(radius_km) / math.sqrt(3.0) * _SHRINK
    return max(side, 2.0 / (1 << _BITS))


def with_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Adds x, y, z (unit-sphere position), fx, fy, fz (fine cell), cx, cy, cz
    (cell) and cell (packed bigint)."""
    fine = cell_size(radius_km) / FINE
    x, y, z = unit_xyz(F.col("lat"), F.col("lon"))
    placed = points.select("*", x.alias("x"), y.alias("y"), z.alias("z")).select(
        "*", *[F.floor(F.col(a) / F.lit(fine)).cast("long").alias(f"f{a}") for a in ("x", "y", "z")])
    placed = placed.select("*", *[F.floor(F.col(f"f{a}") / F.lit(FINE)).cast("long").alias(f"c{a}")
                                  for a in ("x", "y", "z")])
    return placed.withColumn("cell", pack(F.col("cx"), F.col("cy"), F.col("cz")))


def pack(cx, cy, cz):
    k = F.lit(1 << _BITS)
    o = F.lit(_OFFSET)
    return ((cx + o) * k + (cy + o)) * k + (cz + o)


def neighbour_offsets(days_apart: int = 0) -> list[tuple[int, int, int, int]]:
    """Offsets to the cells, and days, that can hold a neighbour, each unordered pair of cells once."""
    axes = [range(-2, 3)] * 3 + [range(-days_apart, days_apart + 1)]
    return [d for d in itertools.product(*axes) if d > (0, 0, 0, 0)]


def _box_distance_sq(fine: float, span) -> Column:
    """Squared distance bound between two fine boxes given per-axis index gaps."""
    return sum(((g * F.lit(fine)) ** 2 for g in span), F.lit(0.0))


def cell_node(cell: Column, day: Column | None) -> Column:
    """What links connect: a cell, or a cell on one day."""
    return cell if day is None else F.named_struct(F.lit("day"), day, F.lit("cell"), cell)


def linked_cells(points: DataFrame, radius_km: float, days_apart: int | None = None) -> DataFrame:
    """(a, b) pairs of distinct cells holding at least one pair of points within radius_km.

    `points` carries lat, lon and the columns added by `with_cells`.  Stations
    at the same position are compared once.  With `days_apart`, `points` also has
    an integer `day`, the cells are those of `cell_node`, and the points of a pair
    are at most that many days apart.

    All sides of the joins grow with the points, so none is broadcast: the driver
    would have to hold it, and a table that is small when shuffled may be large there.
    """
    node = cell_node(F.col("cell"), None if days_apart is None else F.col("day"))
    points = points.withColumn("day", F.lit(0)) if days_apart is None else points
    fine = cell_size(radius_km) / FINE
    chord = chord_for_distance(radius_km)
    # Widened or narrowed slightly so rounding never changes a decision at the radius.
    reach_sq, sure_sq = (chord * (1.0 + 1e-9)) ** 2, (chord * (1.0 - 1e-9)) ** 2
    places = points.select(node.alias("cell"), "cx", "cy", "cz", "fx", "fy", "fz", "day", "lat", "lon").distinct()
    occupied = places.select("cell", "cx", "cy", "cz", "fx", "fy", "fz", "day").distinct()

    offsets = F.explode(F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"), F.lit(days).alias("days"))
        for dx, dy, dz, days in neighbour_offsets(days_apart or 0)]))
    probes = occupied.select(
        F.col("cell").alias("a"), F.col("fx").alias("ax"), F.col("fy").alias("ay"), F.col("fz").alias("az"),
        cell_node(pack(*[F.col(f"c{c}") + F.col(f"d.d{c}") for c in ("x", "y", "z")]),
                  None if days_apart is None else F.col("day") + F.col("d.days")).alias("b"),
        *[(F.col(f"c{c}") + F.col(f"d.d{c}")).alias(f"t{c}") for c in ("x", "y", "z")],
        offsets.alias("d"),
    )
    # Keep a probe only if some point of the target cell could be within reach.
    to_cell = [F.greatest(F.lit(0), F.col(f"t{c}") * FINE - F.col(f"a{c}") - 1,
                          F.col(f"a{c}") - (F.col(f"t{c}") * FINE + FINE - 1) - 1) for c in ("x", "y", "z")]
    probes = probes.where(_box_distance_sq(fine, to_cell) <= F.lit(reach_sq)).select("a", "ax", "ay", "az", "b")
    targets = occupied.select(F.col("cell").alias("b"), F.col("fx").alias("bx"), F.col("fy").alias("by"),
                              F.col("fz").alias("bz"))
    gaps = [F.abs(F.col(f"b{c}") - F.col(f"a{c}")) for c in ("x", "y", "z")]
    fine_pairs = (
        probes.join(targets.hint("merge"), "b")
        .withColumn("far_sq", _box_distance_sq(fine, [g + 1 for g in gaps]))
        .withColumn("near_sq", _box_distance_sq(fine, [F.greatest(F.lit(0), g - 1) for g in gaps]))
        .where(F.col("near_sq") <= F.lit(reach_sq))
    )
    certain = fine_pairs.where(F.col("far_sq") <= F.lit(sure_sq)).select("a", "b").distinct()
    undecided = (
        fine_pairs.where(F.col("far_sq") > F.lit(sure_sq))
        .join(certain.hint("merge"), ["a", "b"], "left_anti")
        .select("a", "ax", "ay", "az", "b", "bx", "by", "bz")
    )
    left = places.select(F.col("cell").alias("a"), F.col("fx").alias("ax"), F.col("fy").alias("ay"),
                         F.col("fz").alias("az"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    right = places.select(F.col("cell").alias("b"), F.col("fx").alias("bx"), F.col("fy").alias("by"),
                          F.col("fz").alias("bz"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    near = haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")) <= F.lit(float(radius_km))
    checked = (
        undecided.join(left.hint("merge"), ["a", "ax", "ay", "az"]).join(right.hint("merge"), ["b", "bx", "by", "bz"])
        .where(near).select("a", "b")
    )
    return certain.unionByName(checked).distinct()
