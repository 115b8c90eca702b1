"""The customer table by extract date, kept up to date by one run per day of deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.paths import path_date
from conflux.operators.latest import latest_per_key
from conflux.session import read_table, scratch_path
from conflux.sinks.parted_table import PartedTable
from conflux.sinks.writers import materialise
from conflux.sources.delimited import check_presets, unknown_presets
from conflux.workloads.crm import CUSTOMER_FIELDS, extract_manifest, typed_extract_lines

LAKE_COLUMNS = ["file_id", "line_no", "extract_date", *CUSTOMER_FIELDS, "written_on"]
#: The part of deliveries without a date in their path.
UNDATED = "undated"


def deliveries_by_run(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    """What each day's run loads, or that of ``day`` alone: (written_on, file_id, preset, header, extract_date, part).

    A run replaces the extract dates delivered on its day, by the latest delivery of each of their paths up to then.
    """
    dated = extract_manifest(spark, tables_dir).select(
        "file_id", "file_name", "arrived_at", "preset", "header", path_date(F.col("file_name")).alias("extract_date")
    ).withColumn("part", F.coalesce(F.col("extract_date").cast("string"), F.lit(UNDATED)))
    runs = dated.select(F.to_date("arrived_at").alias("written_on"), "part").distinct()
    if day is not None:
        runs = runs.where(F.col("written_on") == F.lit(day))
    known = dated.join(runs, "part").where(F.to_date("arrived_at") <= F.col("written_on"))
    latest = latest_per_key(known, ["written_on", "file_name"], ["arrived_at", "file_id"])
    return latest.select("written_on", "file_id", "preset", "header", "extract_date", "part")


def refresh_lake(spark: SparkSession, tables_dir: str, lake: PartedTable, day: date | None = None) -> None:
    """Replace the extract dates that were delivered on ``day``, and no others; without it, run every day in order.

    The lines of all runs are parsed in one pass. Each run then replaces its own dates, so one that fails leaves
    the table as the run before it did.
    """
    manifest = materialise(deliveries_by_run(spark, tables_dir, day))
    runs: dict[date, list[str]] = {}
    for row in manifest.select("written_on", "part").distinct().orderBy("written_on").collect():
        runs.setdefault(row["written_on"], []).append(row["part"])
    if not runs:
        return
    days = list(runs)
    failing = unknown_presets(manifest).agg(F.min("written_on")).first()[0]
    lines = read_table(spark, tables_dir, "customer_lines").repartition("file_id", "line_no")
    loaded = typed_extract_lines(lines, manifest).where("status = 'loaded'").select(*LAKE_COLUMNS)
    part = F.coalesce(F.col("extract_date").cast("string"), F.lit(UNDATED))
    turn = F.array_position(F.lit(days), F.col("written_on")) - 1
    for i in lake.replace_in_turn(loaded, part, turn, [(runs[day], day.isoformat()) for day in days]):
        if days[i] == failing:
            check_presets(manifest.where(F.col("written_on") == F.lit(failing)))


def customer_lake_daily_refresh(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Run every day on which extracts arrived, in order, on the table at ``path``, and read it back."""
    lake = PartedTable(spark, path or scratch_path(spark, "customer-lake"))
    refresh_lake(spark, tables_dir, lake)
    return lake.read()


CUSTOMER_LAKE_ROWS_DUCKDB_SQL = """
WITH delivered AS (
  SELECT file_id, file_name, arrived_at, CAST(arrived_at AS DATE) AS day,
    TRY_CAST(replace(regexp_extract(file_name, '(^|/)([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '/', '-') AS DATE) AS extract_date
  FROM landing_files WHERE source_system = 'crm_extract'
), last_day AS (
  SELECT extract_date, max(day) AS written_on FROM delivered GROUP BY extract_date
), latest AS (
  SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT l.file_id, l.extract_date, d.written_on
FROM latest l JOIN last_day d ON l.extract_date IS NOT DISTINCT FROM d.extract_date
"""
