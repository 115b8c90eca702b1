"""Step profiles and previews, computed only on request.

A profile is a table of ``(step, position, column_name, data_type,
row_count)``. All steps are counted in one Spark job, in which steps that
build on others read what these left: no data leaves the executors except
one number per step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@contextmanager
def computed_once(frames: Iterable[DataFrame]) -> Iterator[None]:
    """Keep what is computed of ``frames`` until the block ends, for all that read them or build on them.

    Metrics observed during a write would need no storage, but they count the rows that the plan happened to
    read: a join can leave part of a side unread, and a task that runs again counts twice.
    """
    kept = [frame.persist(StorageLevel.MEMORY_AND_DISK) for frame in frames]
    try:
        yield
    finally:
        for frame in kept:
            frame.unpersist()


def profile(frames: dict) -> DataFrame:
    """One row per (step, column) with the step's row count, steps in the given order; each step runs once."""
    with computed_once(frames.values()):
        counts = {row["name"]: row["row_count"] for row in count_rows(frames).collect()}
    rows = [
        (step, position, field.name, field.dataType.simpleString(), counts[step])
        for step, df in frames.items() for position, field in enumerate(df.schema.fields, start=1)
    ]
    spark = next(iter(frames.values())).sparkSession
    return spark.createDataFrame(rows, "step string, position int, column_name string, data_type string, row_count bigint")


def count_rows(frames: dict, stage_of: dict | None = None) -> DataFrame:
    """One row per named frame with its row count, as ``(stage, name, row_count)``; one Spark job."""
    parts = []
    for name, df in frames.items():
        stage = (stage_of or {}).get(name, "")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(stage).alias("stage"), F.lit(name).alias("name"), F.col("row_count")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k, so no full sort is shuffled)."""
    if order_by is None:
        return df.limit(n)
    cols = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    return df.orderBy(*cols).limit(n) if cols else df.limit(n)
