"""The fields and value types that occur in customer change files, and since when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.session import read_table

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def _refused(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Only the type of a number matters, so its digits aren't read.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_refused)


def fields_of(line: str) -> set[tuple[str, str]]:
    """Every (path, type) in a line that holds one JSON object; none for other lines.

    A line nested more deeply than Python's JSON parser can follow counts as unreadable.
    """
    try:
        value = _DECODER.decode(line.strip())
    except (ValueError, RecursionError):
        return set()
    found = set()
    open_values = [(None, value)] if isinstance(value, dict) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", each) for key, each in value.items()]
        else:
            inner = [(f"{path}[]", each) for each in value]
        found.update((name, JSON_TYPES[type(each)]) for name, each in inner)
        open_values += [each for each in inner if isinstance(each[1], (dict, list))]
    return found


def field_types(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the ``lines`` (``file_id, line``) with each field and type: ``path, json_type, lines, first_seen``.

    Keys are joined by dots and elements of an array have its path with ``[]``. ``first_seen`` is the earliest
    arrival of a delivery (``file_id, arrived_at``) with such a line. Lines are counted per batch and file, so
    what is shuffled grows with the number of fields and files, not of lines.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for file_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.update((file_id, *field) for field in fields_of(line or ""))
            # An escaped half of a character pair has no UTF-8 form.
            rows = [(file_id, path.encode("utf-8", "replace"), kind, n) for (file_id, path, kind), n in counts.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = (pa.int64(), pa.binary(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], ["file_id", "path", "json_type", "lines"]
            )

    found = lines.select(F.col("file_id").cast("long"), "line").mapInArrow(
        counted, "file_id bigint, path binary, json_type string, lines bigint"
    )
    per_file = found.groupBy("file_id", F.col("path").cast("string").alias("path"), "json_type").agg(F.sum("lines").alias("lines"))
    arrivals = deliveries.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"))
    return per_file.join(arrivals, "file_id", "left").groupBy("path", "json_type").agg(
        F.sum("lines").alias("lines"), F.min("arrived_at").alias("first_seen")
    )


def customer_change_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and value type of the customer change files."""
    return field_types(read_table(spark, tables_dir, "customer_json_lines"), read_table(spark, tables_dir, "landing_files"))
