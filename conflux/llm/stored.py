"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from conflux.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet where every executor can read it, and return the written table.

    This cuts the lineage like a checkpoint, survives lost executors, and lets later steps read
    only the columns they need.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
