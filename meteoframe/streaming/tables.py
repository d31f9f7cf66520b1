"""Tables that streaming jobs write batch by batch, and their compaction.

A table is a folder with one subfolder per batch.  A snapshot holds what all
batches up to one come to.  It is written beside the table under a name of its
own, and only then entered into a small table of snapshots.  Readers take the
latest entry and the batches after it, so they never see half a snapshot, and one
that is being read is never replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Batches between two snapshots.
COMPACT_EVERY = 50
_ENTRIES = "last_batch long, path string"


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/batch_id={batch_id}"


def _entries_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}-snapshots"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _latest_snapshot(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    entries = f"{_entries_path(table_path)}/entries"
    if not table_exists(spark, entries):
        return None
    found = spark.read.schema(_ENTRIES).parquet(entries).orderBy(F.col("last_batch").desc(), "path").first()
    return (found.last_batch, found.path) if found else None


def read_batches(spark: SparkSession, table_path: str, schema: StructType | str, last_batch: int | None = None) -> DataFrame:
    """The latest snapshot and all batches after it, or up to `last_batch`."""
    empty = spark.createDataFrame([], schema)
    with_id = StructType([*empty.schema.fields]).add("batch_id", "long")
    batches = spark.read.schema(with_id).parquet(table_path)
    snapshot = _latest_snapshot(spark, table_path)
    if last_batch is not None:
        batches = batches.where(F.col("batch_id") <= last_batch)
    if snapshot is None:
        return batches.drop("batch_id")
    later = batches.where(F.col("batch_id") > snapshot[0]).drop("batch_id")
    return spark.read.schema(empty.schema).parquet(snapshot[1]).unionByName(later)


def compact(spark: SparkSession, table_path: str, schema: StructType | str, last_batch: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write what `merge` makes of all batches up to `last_batch` as a snapshot; done before, it does nothing.

    `merge` must give the same result whether it is applied at once or in steps.
    Batches and earlier snapshots stay, so running reads go on; they may be deleted
    once no read needs them.
    """
    latest = _latest_snapshot(spark, table_path)
    if latest and latest[0] >= last_batch:
        return
    path = f"{_entries_path(table_path)}/rows-{uuid.uuid4().hex}"
    merge(read_batches(spark, table_path, schema, last_batch)).write.parquet(path)
    spark.createDataFrame([(last_batch, path)], _ENTRIES).coalesce(1).write.mode("append").parquet(f"{_entries_path(table_path)}/entries")
