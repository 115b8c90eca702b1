"""Read many delivered files whose delimiter preset and header flag differ per file.

A manifest lists each file's path, preset and header flag. Files are
grouped by (preset, header) and each group is read by one CSV reader over
all of its paths, so the number of readers is bounded by the presets (at
most eight groups) however many files arrive; the groups are then unioned.
The manifest is file metadata, one entry per file, which Spark's driver
lists anyway when it plans a file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.errors import ConfigError


def _entries(files) -> list:
    if isinstance(files, DataFrame):
        cols = [c for c in ("path", "preset", "header", "file_id") if c in files.columns]
        return [r.asDict() for r in files.select(*cols).collect()]
    return [dict(f) for f in files]


def read_delivered_files(spark: SparkSession, files, *, schema=None, options: dict | None = None,
                         tag_preset: bool = False, rfc4180: bool = True, every_line: bool = False) -> DataFrame:
    """Union of every file read with its own preset and header flag (a NULL flag means no header).

    ``files``: list of dicts or a DataFrame with ``path``, ``preset``,
    ``header``. Explicit ``options`` win over the preset key by key.
    """
    from conflux.sources.readers import read_source

    groups: dict = {}
    for f in _entries(files):
        if f.get("path") is None:
            raise ConfigError("every delivered file needs a path")
        key = (f.get("preset"), bool(f.get("header")))
        groups.setdefault(key, []).append(f["path"])
    parts = []
    for (preset, header), paths in sorted(groups.items(), key=lambda kv: (str(kv[0][0]), kv[0][1])):
        source = {
            "type": "csv",
            "preset": preset,
            "rfc4180": rfc4180,
            "every_line": every_line,
            "options": {"header": "true" if header else "false", **(options or {}), "path": paths},
        }
        if schema is not None:
            source["schema"] = schema
        df = read_source(spark, source)
        if tag_preset:
            df = df.select(F.lit(preset).alias("preset"), *df.columns)
        parts.append(df)
    if not parts:
        if schema is None:
            raise ConfigError("no files to read and no schema to give an empty result")
        empty = spark.createDataFrame([], schema)
        return empty.select(F.lit(None).cast("string").alias("preset"), "*") if tag_preset else empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
