"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoframe.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet and read back.

    This cuts the lineage, so that a lost executor costs one step, and gives
    Spark the table's true size for choosing joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
