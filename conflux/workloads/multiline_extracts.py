"""Customer extracts whose quoted names hold line breaks: typed records to one sink, rejects to another."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.session import read_table, scratch_path
from conflux.sinks.writers import read_back, write_sink
from conflux.sources.delimited import check_presets
from conflux.sources.multiline import CHUNK_LINES, parse_records
from conflux.workloads.crm import CUSTOMER_FIELDS, typed_customers


def load_multiline_extracts(
    spark: SparkSession, tables_dir: str, target: dict, rejects: dict, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Write typed records to ``target`` and raw rejected ones to ``rejects``; return the status of every record."""
    manifest = read_table(spark, tables_dir, "multiline_files")
    check_presets(manifest)
    parsed = parse_records(read_table(spark, tables_dir, "multiline_lines"), manifest, CUSTOMER_FIELDS, chunk_lines)
    typed = typed_customers(parsed, ["lines"], faulty=F.col("faulty")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_sink(typed.where("status = 'loaded'").select("file_id", "line_no", "lines", *CUSTOMER_FIELDS), target)
        write_sink(typed.where("status = 'rejected'").select("file_id", "line_no", "lines", "line"), rejects)
    finally:
        typed.unpersist()
    loaded = read_back(spark, target).select("file_id", "line_no", "lines", F.lit("loaded").alias("status"), "customer_id", "name")
    rejected = read_back(spark, rejects).select("file_id", "line_no", "lines", F.lit("rejected").alias("status"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


def customer_files_quarantine_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all extracts with multi-line records into new tables and return the status of every record."""
    target = {"type": "parquet", "options": {"path": scratch_path(spark, "multiline-loaded")}}
    rejects = {"type": "parquet", "options": {"path": scratch_path(spark, "multiline-rejected")}}
    return load_multiline_extracts(spark, tables_dir, target, rejects)
