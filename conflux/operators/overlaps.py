"""Join intervals with the intervals that they overlap in time.

Two intervals overlap if one of them begins within the other. All intervals are sorted into ranges of about
equal size by key and start, so one key may spread over several ranges. Within a range, the starts that lie in an
interval follow each other and are found by binary search. An interval that goes on after its range is copied
to those later ranges where intervals of the other side begin before it ends. Each copy yields a pair, so there
are never more copies than pairs, however long the intervals are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.sinks.writers import materialise

_END_OF_TIME = 253402300800000000
#: Pairs in a batch of the output.
_BATCH = 10_000


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _starting_within(outer: np.ndarray, inner: np.ndarray, begins: np.ndarray, ends: np.ndarray, at_once: bool) -> Iterator[tuple]:
    """Rows (outer, inner) where the one of ``inner`` begins within that of ``outer``, also with it if ``at_once``."""
    inner = inner[np.argsort(begins[inner], kind="stable")]
    first = np.searchsorted(begins[inner], begins[outer], "left" if at_once else "right")
    n = np.searchsorted(begins[inner], ends[outer], "left") - first
    before = np.cumsum(n) - n
    for low in range(0, int(n.sum()), _BATCH):
        place = np.arange(low, min(low + _BATCH, int(n.sum())))
        of = np.searchsorted(before + n, place, "right")
        yield outer[of], inner[first[of] + place - before[of]]


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (left, right) among the intervals of one range."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    begins, ends, is_left, copied = (table.column(name).to_numpy() for name in ("begins", "ends", "is_left", "copied"))
    key = np.zeros(len(begins), np.int64)
    for column in table.column("key").combine_chunks().flatten():
        value = column.dictionary_encode().indices.to_numpy()
        _, key = np.unique(key * (len(value) + 1) + value, return_inverse=True)
    # Each time becomes its place among all times of the range, and each key has places of its own.
    times, place = np.unique(np.concatenate([begins, ends]), return_inverse=True)
    begins, ends = key * len(times) + place[: len(key)], key * len(times) + place[len(key) :]
    left, right = (table.column(name).combine_chunks() for name in ("left", "right"))
    for outer, at_once in ((is_left, True), (~is_left, False)):
        for around, starting in _starting_within(np.flatnonzero(outer), np.flatnonzero(~outer & ~copied), begins, ends, at_once):
            rows = (around, starting) if at_once else (starting, around)
            yield pa.RecordBatch.from_arrays([left.take(pa.array(rows[0])), right.take(pa.array(rows[1]))], ["left", "right"])


def _going_on(placed: DataFrame) -> DataFrame:
    """Copies of intervals for the later ranges in which they meet starts of the other side."""
    starts = placed.groupBy("key", "range").agg(
        F.min(F.when(~F.col("is_left"), F.col("begins"))).alias("for_left"), F.min(F.when(F.col("is_left"), F.col("begins"))).alias("for_right")
    )
    along = Window.partitionBy("key").orderBy("range")
    later = along.rowsBetween(1, Window.unboundedFollowing)
    # Only keys in several ranges count. There are fewer of them than ranges, so they suit a broadcast.
    starts = materialise(
        starts.select(
            "*", F.min("for_left").over(later).alias("next_for_left"), F.min("for_right").over(later).alias("next_for_right"),
            F.count("*").over(Window.partitionBy("key")).alias("n_ranges"),
        ).where("n_ranges > 1")
    )
    goes_on = placed.join(F.broadcast(starts.select("key", "range", "next_for_left", "next_for_right")), ["key", "range"]).where(
        "ends > if(is_left, next_for_left, next_for_right)"
    )
    reached = F.broadcast(starts.select("key", F.col("range").alias("later"), "for_left", "for_right"))
    return goes_on.join(reached, "key").where("later > range AND ends > if(is_left, for_left, for_right)").select(
        "key", "left", "right", "is_left", "begins", "ends", F.col("later").alias("range"), F.lit(True).alias("copied")
    )


def overlapping(
    left: DataFrame, right: DataFrame, on: Sequence[str], start: str = "valid_from", end: str = "valid_to", ranges: int | None = None
) -> DataFrame:
    """(left, right): every pair of rows, as structs, that agree in ``on`` and share some time, once.

    Intervals include their start and exclude their end; both are timestamps without time zone. A NULL end
    is open. Rows with a NULL start or key, or that end where they start, overlap nothing. ``ranges`` is the
    number of ranges, by default that of shuffle partitions.
    """
    ranges = ranges or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*on).alias("key")

    def timed(df: DataFrame, side: str) -> DataFrame:
        return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in on)).select(
            key, F.struct(*df.columns).alias(side), F.lit(side == "left").alias("is_left"), _micros(F.col(start)).alias("begins"),
            F.coalesce(_micros(F.col(end)), F.lit(_END_OF_TIME)).alias("ends"),
        ).where("begins < ends")

    both = timed(left, "left").unionByName(timed(right, "right"), allowMissingColumns=True)
    # Stored, so that all steps agree on the ranges.
    placed = materialise(both.repartitionByRange(ranges, "key", "begins").withColumn("range", F.spark_partition_id()))
    members = placed.withColumn("copied", F.lit(False)).unionByName(_going_on(placed))
    kinds = ", ".join(f"{side} {members.schema[side].dataType.simpleString()}" for side in ("left", "right"))
    return members.groupBy("range").applyInArrow(_paired, kinds)
