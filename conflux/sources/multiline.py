"""Delimited records whose quoted fields hold line breaks, found without reading a file in one task.

A record ends at the first line end where it holds an even number of double quotes, so whether a line begins
a record depends on all quotes before it in the file. Each file is cut into chunks of lines. A chunk reports
whether its quotes are odd, and where its last record begins if the chunk itself begins between records or
within one. These few rows, in order, tell every chunk which of the two holds and which record it continues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.functions.once import with_column_once
from conflux.options import DELIMITER_PRESETS
from conflux.sources.delimited import BOM

CHUNK_LINES = 10_000


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Join the lines (``file_id, line_no, text``) of each file to records.

    Returns ``file_id``, ``line_no`` of the first line, ``lines``, the ``text`` with line feeds between lines and
    ``closed``, false for a record that the end of the file cuts off inside quotes. Empty lines between
    records are left out. One record is one row, so it must fit into a task's memory.
    """
    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    local = (
        lines.select("file_id", "line_no", "text", F.expr(f"line_no div {chunk_lines}").alias("chunk"), (_quotes(F.col("text")) % 2).alias("odd"))
        .withColumn("inside", F.coalesce(F.sum("odd").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2)
    )
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        local.groupBy("file_id", "chunk").agg(
            F.sum("odd").alias("odd"), F.max(F.expr("if(inside = 0, line_no, null)")).alias("start_if_between"),
            F.max(F.expr("if(inside = 1, line_no, null)")).alias("start_if_within"),
        )
        .withColumn("within", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
        .withColumn("last_start", F.expr("if(within = 0, start_if_between, start_if_within)"))
        .select("file_id", "chunk", "within", F.last("last_start", ignorenulls=True).over(before).alias("continued"))
    )
    start = F.last(F.expr("if(inside = within, line_no, null)"), ignorenulls=True).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    placed = local.join(chunks, ["file_id", "chunk"]).withColumn("start", F.coalesce(start, "continued"))
    return (
        placed.groupBy("file_id", F.col("start").alias("line_no"))
        .agg(
            F.count("*").alias("lines"), F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("all"),
            (F.sum("odd") % 2 == 0).alias("closed"),
        )
        .select("file_id", "line_no", "lines", F.array_join("all.text", "\n").alias("text"), "closed")
        .where("text != ''")
    )


def _fields(text: Column, preset: Column) -> Column:
    """The fields of a record: delimiters between quotes don't split."""
    found = F.lit(None).cast("array<string>")
    for name, options in DELIMITER_PRESETS.items():
        d = options["delimiter"]
        outside = f'[^"{"\\" + d if d == "|" else d}]*+'
        pattern = f'[{d}]({outside}(?:"[^"]*+"{outside})*+)'
        found = F.when(preset == name, F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(pattern), 1)).otherwise(found)
    return found


def parse_records(lines: DataFrame, manifest: DataFrame, columns: Sequence[str], chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records of landed lines (``file_id, line_no, line``), split with the preset of their file in ``manifest``.

    Returns ``file_id, line_no, lines, line`` (the whole record), ``faulty``, ``n_fields`` and one text column
    for each of ``columns``. A record is faulty if it ends inside quotes or has quotes in an unquoted field. A
    field is quoted if it begins and ends with a quote and all others in it are doubled. Empty fields are
    NULL. A trailing carriage return per line, a byte-order mark and the header are dropped.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    data = lines.join(manifest.select("file_id", "header"), "file_id").where("NOT (line_no = 1 AND coalesce(header, false))")
    whole = records(data.select("file_id", "line_no", text.alias("text")), chunk_lines).join(manifest.select("file_id", "preset"), "file_id")
    whole = with_column_once(whole, "raw", F.when(F.col("closed"), _fields(F.col("text"), F.col("preset"))))

    def field(raw: Column) -> Column:
        inner = raw.substr(F.lit(2), F.length(raw) - 2)
        quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) > 1) & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"')
        value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)
        return F.struct(F.nullif(value, F.lit("")).alias("value"), (~quoted & raw.contains('"')).alias("stray"))

    whole = with_column_once(whole, "fields", F.transform("raw", field))
    return whole.select(
        "file_id", "line_no", "lines", F.col("text").alias("line"),
        (~F.col("closed") | F.exists("fields", lambda one: one.stray)).alias("faulty"),
        F.coalesce(F.size("fields"), F.lit(0)).alias("n_fields"),
        *[F.get("fields", F.lit(i)).getField("value").alias(name) for i, name in enumerate(columns)],
    )
