"""Arg-max selections: the whole row holding the largest value.

Ties are broken deterministically so that the answer never depends on how the
input was split into partitions: the largest value wins, then the earliest
date, then the smallest station id, then the smallest file position.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reading_rank_key(value: str = "value") -> Column:
    """Ascending key whose minimum is the winning reading.

    The value is widened to bigint before negation so the smallest 32-bit value
    cannot overflow.
    """
    return F.struct(
        (-F.col(value).cast("long")).alias("neg_value"),
        F.col("obs_date"), F.col("station_id"), F.col("seq"),
    )


def highest_reading(df: DataFrame, value: str = "value") -> DataFrame:
    """The single winning row of `df`, or no row when it is empty.

    Planned as a distributed top-1 (TakeOrderedAndProject): every partition keeps
    its best row and the few winners are merged, with no shuffle or full sort.
    """
    return df.orderBy(F.desc(value), "obs_date", "station_id", "seq").limit(1)


def highest_per_group(df: DataFrame, by: Sequence[str], columns: Iterable[str],
                      value: str = "value") -> DataFrame:
    """One winning row per group, holding `columns` (group columns first).

    An aggregate, not a window: each map task keeps one candidate per group
    before the shuffle, so a group holding a third of all rows costs no more
    than any other.
    """
    columns = [c for c in columns if c not in by]
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), reading_rank_key(value))
    return df.groupBy(*by).agg(best.alias("w")).select(*by, *[F.col(f"w.{c}").alias(c) for c in columns])


def on_record_days(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """The readings that equal their group's largest value, on the first day that it was reached.

    For a few groups with many readings each.  The days are found by hash aggregates
    and broadcast, so that `highest_per_group` has only a few rows left to sort.
    """
    days = df.groupBy(*by, "obs_date").agg(F.max(value).alias("_value"))
    first = F.min(F.struct((-F.col("_value").cast("long")).alias("neg_value"), F.col("obs_date"))).alias("_first")
    records = days.groupBy(*by).agg(first).select(*[F.col(c).alias(f"_{c}") for c in by], "_first")
    same = (-F.col(value).cast("long")).eqNullSafe(F.col("_first.neg_value")) & F.col("obs_date").eqNullSafe(F.col("_first.obs_date"))
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.join(F.broadcast(records), same, "left_semi")


def largest_increase(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The largest strictly positive change, earliest from_date on a tie.

    Without `by` it is one row for the whole input (none when nothing rises);
    with `by` it is one row per group that rises.
    """
    rising = changes.where(F.col("change") > 0)
    if not by:
        return rising.orderBy(F.desc("change"), "from_date").limit(1)
    rest = [c for c in changes.columns if c not in by]
    key = F.struct((-F.col("change")).alias("neg_change"), F.col("from_date"))
    return (
        rising.groupBy(*by)
        .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), key).alias("w"))
        .select(*by, *[F.col(f"w.{c}").alias(c) for c in rest])
    )
