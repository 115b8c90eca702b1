"""Number the lines of text files that many tasks read in splits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.sinks.writers import materialise


def _in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the place of each line (value, path, split) in its split, from 1."""
    last, n_before = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        split = [column.dictionary_encode().indices.to_numpy() for column in (batch.column(1), batch.column(2))]
        begins = np.flatnonzero(np.append(True, (np.diff(split[0]) != 0) | (np.diff(split[1]) != 0)))
        place = np.arange(1, batch.num_rows + 1) - np.repeat(begins, np.diff(np.append(begins, batch.num_rows)))
        if (batch.column(1)[0], batch.column(2)[0]) == last:
            place[: begins[1] if len(begins) > 1 else None] += n_before
        last, n_before = (batch.column(1)[-1], batch.column(2)[-1]), int(place[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, line_no, line) of text files; a line ends at a line feed only, and ``line_no`` counts from 1.

    Each split counts its own lines, and those of the splits before it in the file are added.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    placed = text.select("value", F.input_file_name().alias("path"), F.input_file_block_start().alias("split"))
    # Stored, as a second reading might divide the files in another way.
    placed = materialise(placed.mapInArrow(_in_splits, "value string, path string, split bigint, place bigint"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy("path", "split").agg(F.max("place").alias("n")).select(
        "path", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    # Stored, so that its true size is known: there are few splits, and the lines need no shuffle to meet them.
    return placed.join(materialise(splits), ["path", "split"]).select("path", (F.col("before") + F.col("place")).alias("line_no"), F.col("value").alias("line"))
