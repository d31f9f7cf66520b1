"""Neighbours and running totals in a global order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.llm.storage import stored


def in_ordered_parts(df: DataFrame, *order: Column) -> DataFrame:
    """The rows with a column `part`: every row of a part comes before all rows of the next."""
    return stored(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered-parts")


def next_in_circle(df: DataFrame, key: str, next_key: str) -> DataFrame:
    """Add the key that follows in descending order; after the smallest comes the largest.

    Keys must be unique and not null.  Give few columns: all rows are sorted.
    """
    parts = in_ordered_parts(df, F.col(key).desc())
    firsts = parts.groupBy("part").agg(F.max(key).alias("first"))
    # One row per part.
    every = Window.orderBy("part")
    circle = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(every), F.first("first").over(circle)).alias("first_after"))
    inside = Window.partitionBy("part").orderBy(F.col(key).desc())
    return (parts.withColumn(next_key, F.lead(key).over(inside)).join(after, "part")
            .withColumn(next_key, F.coalesce(next_key, "first_after")).drop("part", "first_after"))


def with_running_total(df: DataFrame, group: list[str], order: list[str], amount: str, total: str) -> DataFrame:
    """Add the sum of `amount` over the group's earlier rows, the row itself left out.

    The order must be unique within a group.  A group may hold most rows: it is
    summed by parts, and only one row per group and part is summed in turn.
    """
    parts = in_ordered_parts(df, *[F.col(c) for c in [*group, *order]])
    sums = parts.groupBy(*group, "part").agg(F.sum(amount).alias("_part_sum"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sums.select(*group, "part", F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0)).alias("_before")), "part-starts")
    inside = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(starts, [*group, "part"])
            .withColumn(total, F.col("_before") + F.col("_inside")).drop("part", "_before", "_inside"))
