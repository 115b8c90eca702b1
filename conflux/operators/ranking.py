"""Row numbers, previous values and group sizes within ordered groups, with hot groups split.

A window partitioned by the group key gives every row of a group to one
task, so a group holding a large share of the rows becomes a straggler.
Here each group is cut into slices by split keys that never decrease along
the ordering (for example the hour of a timestamp), so a large group spreads
over many tasks. Each slice is numbered locally (a window over key and
slice); a summary with one row per (key, slice) gives each slice its offset
and the last value of the slice before it; a join on (key, slice) completes
every row. The split keys are computed from the row itself, so every
recomputation (after a lost executor, or in the two branches that read the
slices) agrees on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(df: DataFrame, key: str, order, value: str, split_by, *,
                      rn: str = "rn", prev: str = "prev", size: str = "size") -> DataFrame:
    """``df`` plus ``rn`` (from 1), ``prev`` (``value`` of the previous row) and ``size`` per ``key``.

    ``order`` lists the ordering columns, ascending with NULLs first.
    ``split_by`` lists non-NULL Column expressions that, compared in turn,
    never decrease along that ordering within a key. ``key`` must not be
    NULL. Rows that tie on every ordering column are numbered in an
    arbitrary order.

    The caller chooses how fine the slices are: one slice of one key is one task's work, and each key
    adds one row per slice to the summary.
    """
    order = list(order)
    splits = [c if isinstance(c, Column) else F.col(c) for c in split_by]
    slice_cols = [f"__s{i}" for i in range(len(splits))]
    sliced = df.select(*df.columns, *[c.alias(n) for c, n in zip(splits, slice_cols)])
    local_w = Window.partitionBy(key, *slice_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = sliced.withColumn("__lrn", F.row_number().over(local_w)).withColumn("__lprev", F.lag(value).over(local_w))
    summary = local.groupBy(key, *slice_cols).agg(
        F.count(F.lit(1)).alias("__cnt"), F.max_by(F.col(value), F.col("__lrn")).alias("__last")
    )
    across = Window.partitionBy(key).orderBy(*[F.col(n) for n in slice_cols])
    summary = (
        summary.withColumn("__offset", F.sum("__cnt").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__cnt"))
        .withColumn("__carry", F.lag("__last").over(across))
        .withColumn("__size", F.sum("__cnt").over(Window.partitionBy(key)))
        .select(F.col(key).alias("__key"), *[F.col(n).alias(f"__j{n}") for n in slice_cols], "__offset", "__carry", "__size")
    )
    cond = [F.col(key) == F.col("__key")] + [F.col(n) == F.col(f"__j{n}") for n in slice_cols]
    joined = local.join(summary, cond)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__lrn") + F.col("__offset")).cast("bigint").alias(rn),
        F.when(F.col("__lrn") == 1, F.col("__carry")).otherwise(F.col("__lprev")).alias(prev),
        F.col("__size").cast("bigint").alias(size),
    )
