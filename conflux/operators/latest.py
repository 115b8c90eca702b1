"""Latest row per key, and merges that keep the latest version of each key.

The winner of each key is the greatest of an ordering struct, taken with one
aggregate: rows are combined map-side before the shuffle, so a key carried
by a large share of the rows costs one partial row per task, not one task
holding all of them. This is also how a change feed is merged into a current
table: union the current rows with the changes and keep the latest per key.
Merging the same changes twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key, order, columns=None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (a list of columns, compared in turn).

    NULLs in an order column sort lowest. ``columns`` (default: all others)
    are taken from the winning row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    ordering = []
    for i, c in enumerate(order):
        ordering.append(F.col(c).isNotNull().alias(f"__has{i}"))
        ordering.append(F.col(c).alias(f"__ord{i}"))
    payload = [F.col(c).alias(f"__val_{c}") for c in columns]
    best = F.max(F.struct(*ordering, *payload)).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"__best.__val_{c}").alias(c) for c in columns]
    )


def merge_latest(current: DataFrame | None, changes: DataFrame, key, order) -> DataFrame:
    """The current table with changes applied: new keys inserted, others replaced by the latest version."""
    combined = changes if current is None else current.unionByName(changes)
    return latest_per_key(combined, key, order, [c for c in changes.columns if c not in ([key] if isinstance(key, str) else key)])
