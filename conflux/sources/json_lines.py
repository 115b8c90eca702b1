"""Read JSON Lines text so that every line gives one row.

Spark's JSON reader turns a line that holds an array into several rows and
ignores text after the first value of a line. Here a line is either one JSON
object or kept whole in a corrupt-record column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from conflux.functions.json_fields import is_object, parse_line
from conflux.functions.once import with_column_once
from conflux.sources.infer import DECIMAL_PATTERN

# SQL type of each JSON kind that has no column type of its own; mixed kinds are VARIANT.
COLUMN_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}

_QUOTED_OR_KIND = re.compile(r"`(?:[^`]|``)*`|\bDECIMAL\([0-9]+, ?[0-9]+\)|\b[A-Z]+\b(?!:)")


# What lies between two JSON numbers (whole strings are passed over), and a number.
_BEFORE_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
_NUMBER = r"([0-9.eE+-]++)"


def numbers_as_text(line: Column) -> Column:
    """A JSON line with every number in quotes, which keeps its spelling."""
    return F.regexp_replace(line, _BEFORE_NUMBER + _NUMBER, '$1"$2"')


def column_types(kinds: str) -> StructType:
    """The columns for merged JSON kinds, as ``schema_of_variant_agg`` words them."""

    def typed(found: re.Match) -> str:
        word = found.group()
        return "DOUBLE" if word.startswith("DECIMAL(") else COLUMN_TYPES.get(word, word)

    return StructType.fromDDL(f"line {_QUOTED_OR_KIND.sub(typed, kinds)}")["line"].dataType


def read_json_lines(lines: DataFrame, corrupt_column: str = "_corrupt_record") -> DataFrame:
    """One row per non-blank line (column ``value``): the union of all keys in alphabetical order.

    Types are inferred from all lines in one aggregate: whole numbers are
    bigint, other numbers double, and a key with mixed kinds is text, where a
    number keeps its spelling. A line that is not one JSON object, or that
    repeats a key, has NULL in every key and its text in ``corrupt_column``,
    which is always there and comes last.
    """
    lines = with_column_once(lines.filter(F.col("value").rlike(r"\S")), "parsed", parse_line(F.col("value")))
    good = is_object(F.col("parsed"))
    kinds = lines.filter(good).agg(F.schema_of_variant_agg("parsed")).first()[0]
    corrupt = F.when(~good, F.col("value")).alias(corrupt_column)
    if not kinds.startswith("OBJECT<") or kinds == "OBJECT<>":
        return lines.select(corrupt)
    schema = column_types(kinds)
    rows = with_column_once(lines, "line", F.when(good, F.from_json("value", schema)))
    texts = StructType([f for f in schema if f.dataType == StringType()])
    if texts.names:
        rows = with_column_once(rows, "spelled", F.when(good, F.from_json(numbers_as_text(F.col("value")), texts)))

    def column(name: str) -> Column:
        value = F.col("line").getField(name)
        if name in texts.names:
            value = F.when(value.rlike(DECIMAL_PATTERN), F.col("spelled").getField(name)).otherwise(value)
        return value.alias(name)

    return rows.select(*[column(name) for name in sorted(schema.names)], corrupt)
