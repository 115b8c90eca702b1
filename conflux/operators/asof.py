"""As-of join: for each event, the latest mark at or before its time.

Spark has no native as-of join. Events and marks (for example file deliveries) are put together and cut
into short slices of time. A running window finds the last mark within each slice. A summary with one
row per slice in use carries the last mark of earlier slices over, for events before the first mark of
their own slice. Work grows in line with events plus marks, and no task holds more than one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    events: DataFrame, event_time: str, marks: DataFrame, mark_time: str, mark_value: str, out: str,
    slice_unit: str = "minute",
) -> DataFrame:
    """``events`` plus column ``out``: the value of the latest mark with time <= the event time.

    Ties between marks at the same time go to the greatest value. Events with a NULL time, or earlier
    than every mark, get NULL. ``slice_unit`` is a unit of ``date_trunc``.
    """
    timed = events.where(F.col(event_time).isNotNull()).withColumn("__time", F.col(event_time))
    latest = marks.where(F.col(mark_time).isNotNull()).groupBy(F.col(mark_time).alias("__time")).agg(
        F.struct(F.max(mark_value).alias("value")).alias("__mark")
    )
    both = timed.unionByName(latest, allowMissingColumns=True).withColumn(
        "__slice", F.date_trunc(slice_unit, "__time")
    )
    # At equal times the mark comes first, so that the event sees it.
    running = Window.partitionBy("__slice").orderBy("__time", F.col("__mark").isNull())
    seen = both.withColumn("__own", F.last("__mark", ignorenulls=True).over(running)).where(F.col("__mark").isNull())
    slices = both.groupBy("__slice").agg(F.max(F.when(F.col("__mark").isNotNull(), F.struct("__time", "__mark"))).alias("__last"))
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("__slice", F.last("__last", ignorenulls=True).over(earlier)["__mark"].alias("__carried"))
    placed = seen.join(carried, "__slice").select(*events.columns, F.coalesce("__own", "__carried")["value"].alias(out))
    untimed = events.where(F.col(event_time).isNull())
    return placed.unionByName(untimed.withColumn(out, F.lit(None).cast(placed.schema[out].dataType)))
