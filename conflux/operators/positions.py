"""Ranks, counts and neighbours of rows within ordered groups of any size.

A window gives all rows of a group to one task. Here all rows are sorted into ranges of about equal size
by group, time and a tie-breaker, so that even one time of one group can spread over several ranges.
Rows are numbered within their range; a summary with one row for each range of a group then tells every
range how many rows and different times came before it, and what its neighbours hold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.sinks.writers import materialise


def positions(
    df: DataFrame, group: Sequence[str], time: str, tie: str,
    previous: Mapping[str, str] | None = None, following: Mapping[str, str] | None = None, ranges: int | None = None,
) -> DataFrame:
    """``df`` plus the place of each row in its group, ordered by ``time`` (NULL first), then ``tie``.

    Adds ``rn`` (from 1), ``time_rank`` (1 plus the rows with an earlier time), ``time_no`` (1 plus the
    different earlier times) and ``n_in_group``. ``previous`` and ``following`` name further columns and the
    column whose value they take from the row before or after. Group columns must not be NULL. ``ranges``
    is the number of ranges, by default that of shuffle partitions.
    """
    previous, following, group = dict(previous or {}), dict(following or {}), list(group)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that the rows and their summary agree on the ranges.
    placed = materialise(df.repartitionByRange(ranges, *group, time, tie).withColumn("__range", F.spark_partition_id()))

    by_row = Window.partitionBy("__range", *group).orderBy(time, tie)
    by_time = Window.partitionBy("__range", *group).orderBy(time)
    local = placed.select(
        "*", F.row_number().over(by_row).alias("__rn"), F.rank().over(by_time).alias("__rank"), F.dense_rank().over(by_time).alias("__no"),
        *[F.lag(column).over(by_row).alias(f"__{name}") for name, column in previous.items()],
        *[F.lead(column).over(by_row).alias(f"__{name}") for name, column in following.items()],
    )

    along = Window.partitionBy(*group).orderBy("__range")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        local.groupBy("__range", *group)
        .agg(
            F.count("*").alias("n"), F.max("__no").alias("n_times"), F.max("__rank").alias("last_rank"),
            F.min_by(time, "__rn").alias("first_time"), F.max_by(time, "__rn").alias("last_time"),
            *[F.max_by(column, "__rn").alias(f"last_{name}") for name, column in previous.items()],
            *[F.min_by(column, "__rn").alias(f"first_{name}") for name, column in following.items()],
        )
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        # The last time of a range may have begun some ranges earlier.
        .withColumn("last_rank", F.min(F.col("before") + F.col("last_rank")).over(Window.partitionBy(*group, "last_time")))
        .withColumn("goes_on", F.coalesce(F.lag(F.struct("last_time")).over(along) == F.struct(F.col("first_time").alias("last_time")), F.lit(False)))
        .select(
            "__range", *group, "before", "goes_on", F.lag("last_rank").over(along).alias("rank_going_on"),
            F.coalesce(F.sum(F.col("n_times") - F.col("goes_on").cast("int")).over(earlier), F.lit(0)).alias("times_before"),
            F.sum("n").over(Window.partitionBy(*group)).alias("n_in_group"), F.col("n").alias("__n"),
            *[F.lag(f"last_{name}").over(along).alias(f"__far_{name}") for name in previous],
            *[F.lead(f"first_{name}").over(along).alias(f"__far_{name}") for name in following],
        )
    )
    summary = summary.select("__range", *group, F.struct(*[c for c in summary.columns if c not in ("__range", *group)]).alias("__s"))

    def neighbour(name: str, edge: Column) -> Column:
        return F.when(edge, F.col(f"__s.__far_{name}")).otherwise(F.col(f"__{name}")).alias(name)

    return local.join(summary, ["__range", *group]).select(
        *df.columns,
        (F.col("__s.before") + F.col("__rn")).alias("rn"),
        F.when(F.col("__s.goes_on") & (F.col("__rank") == 1), F.col("__s.rank_going_on")).otherwise(F.col("__s.before") + F.col("__rank")).alias("time_rank"),
        (F.col("__s.times_before") + F.col("__no") - F.col("__s.goes_on").cast("int")).alias("time_no"),
        F.col("__s.n_in_group").alias("n_in_group"),
        *[neighbour(name, F.col("__rn") == 1) for name in previous],
        *[neighbour(name, F.col("__rn") == F.col("__s.__n")) for name in following],
    )
