"""Run SQL steps over tables of a folder through the job runner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.plans.jobs import build_job
from conflux.session import table_path


def table_sources(tables_dir: str, names) -> list:
    """Parquet sources, one per table name, each visible to steps under its name."""
    return [{"name": n, "type": "parquet", "options": {"path": table_path(tables_dir, n)}} for n in names]


def sql_over_tables(spark: SparkSession, tables_dir: str, tables, sql: str, name: str) -> DataFrame:
    """Plan one named SQL step over the given tables and return its lazy output."""
    job = {"source": table_sources(tables_dir, tables), "transformations": [{"name": name, "sql": sql}]}
    return build_job(spark, job, name).output
