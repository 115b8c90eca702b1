"""Split landed delimited-text lines into fields with column expressions.

Landed extracts are often kept as a table of physical lines ``(file_id,
line_no, line)`` next to a manifest that says each file's delimiter preset
and whether line 1 is a header. Parsing that table directly keeps the line
numbers (file readers do not expose them), applies every file's own preset in
one pass, and needs no per-file reader: the manifest (one row per file)
joins onto the lines, and the split is a regular expression per row.

Splitting follows RFC 4180: a field may be enclosed in double quotes, inside
which the delimiter is literal and a quote is doubled. One trailing carriage
return is dropped, and so is a byte-order mark at the start of line 1. An
empty line yields no row; an empty field is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.errors import ConfigError
from conflux.functions.once import with_column_once
from conflux.options import DELIMITER_PRESETS

BOM = "\ufeff"


def _java_regex_escape(ch: str) -> str:
    return "\\" + ch if ch in r"\^$.|?*+()[]{}" else ch


def field_pattern(delimiter: str) -> str:
    """Regular expression whose group 1 is each field of a line that has the delimiter prepended.

    Every match starts with the delimiter, so no match is empty and an empty
    first field is not skipped.
    """
    d = _java_regex_escape(delimiter)
    # Possessive runs take a field of any length without growing the matcher's stack.
    return f'{d}("[^"]*+(?:""[^"]*+)*+"|[^{d}]*+)'


def split_fields(line: Column, delimiter: str) -> Column:
    """array<string> of the RFC 4180 fields of ``line``."""
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(field_pattern(delimiter)), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def split_by_preset(line: Column, preset: Column) -> Column:
    """Fields of ``line`` using the delimiter of the row's preset name; NULL for an unknown preset."""
    expr = F.lit(None).cast("array<string>")
    for name, opts in DELIMITER_PRESETS.items():
        expr = F.when(preset == F.lit(name), split_fields(line, opts["delimiter"])).otherwise(expr)
    return expr


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r\\z", "")


def _strip_bom(c: Column, line_no: Column) -> Column:
    return F.when(line_no == 1, F.regexp_replace(c, "^" + BOM, "")).otherwise(c)


def parse_landed_lines(lines: DataFrame, manifest: DataFrame, columns) -> DataFrame:
    """Data lines of delimited deliveries, split into fields with each file's own preset.

    ``lines``: ``file_id, line_no, line``. ``manifest``: ``file_id, preset,
    header`` (plus any columns to carry along). Returns, per non-empty data
    line: the manifest columns, ``line_no``, the raw ``line``, ``n_fields``
    and one text column per name in ``columns`` (missing fields NULL, extra
    fields dropped). Line 1 of a file whose header flag is true is skipped.
    """
    joined = lines.join(manifest, "file_id")
    text = _strip_bom(_strip_cr(F.col("line")), F.col("line_no"))
    staged = joined.withColumn("__text", text).filter(F.col("__text") != F.lit(""))
    staged = staged.filter(~((F.col("line_no") == 1) & F.coalesce(F.col("header"), F.lit(False))))
    staged = with_column_once(staged, "__fields", split_by_preset(F.col("__text"), F.col("preset")))
    extra = [c for c in manifest.columns if c != "file_id"]
    return staged.select(
        "file_id",
        *extra,
        "line_no",
        "line",
        F.size("__fields").alias("n_fields"),
        *[F.get(F.col("__fields"), i).alias(name) for i, name in enumerate(columns)],
    )


def without_first_lines(lines: DataFrame) -> DataFrame:
    """Text-file lines (column ``value``) without line 1 of each file.

    Apply it directly to a text source. A file's first line is the first row of
    its split at byte 0, which each task can tell without seeing other splits.
    """

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path, last_start = None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            _, path, start = batch.columns
            path_before = pa.concat_arrays([pa.array([last_path], path.type), path[:-1]])
            start_before = pa.concat_arrays([pa.array([last_start], start.type), start[:-1]])
            same_split = pc.and_(pc.equal(path, path_before), pc.equal(start, start_before))
            first = pc.and_(pc.equal(start, 0), pc.invert(pc.fill_null(same_split, False)))
            last_path, last_start = path[-1].as_py(), start[-1].as_py()
            yield batch.select(["value"]).filter(pc.invert(first))

    placed = lines.select("value", F.input_file_name().alias("path"), F.input_file_block_start().alias("start"))
    return placed.mapInArrow(rest, "value string")


def split_text_lines(lines: DataFrame, delimiter: str, columns) -> DataFrame:
    """One row of text columns per non-empty line (column ``value``), lines of white space included."""
    text = _strip_cr(F.col("value"))
    fields = with_column_once(lines.filter(text != F.lit("")), "__fields", split_fields(text, delimiter))
    return fields.select(*[F.get(F.col("__fields"), i).alias(name) for i, name in enumerate(columns)])


def unknown_presets(manifest: DataFrame) -> DataFrame:
    """Deliveries that name no preset or one that is not known (names are case-sensitive)."""
    return manifest.filter(F.col("preset").isNull() | ~F.col("preset").isin(*DELIMITER_PRESETS.keys()))


def check_presets(manifest: DataFrame) -> None:
    """Fail if any delivery names a preset that is not known (names are case-sensitive)."""
    bad = unknown_presets(manifest).limit(1).collect()
    if bad:
        raise ConfigError(f"unknown delimiter preset {bad[0]['preset']!r} for file {bad[0]['file_id']}")
