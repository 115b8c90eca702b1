"""Audit rows: how many rows each source, step and sink of a run saw.

All counts of a run are taken in one Spark job (a union of one-row
aggregates), then kept as a handful of literal rows so that writing them and
returning them does not recount the data. Options, URLs and secrets are
never part of an audit row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators.profile import count_rows
from conflux.sinks.writers import CATALOG_TYPES, read_back, write_sink

AUDIT_SCHEMA = "run_id string, job string, stage string, name string, row_count bigint"


def new_run_id() -> str:
    """A new identifier shared by all audit rows of one run."""
    return uuid.uuid4().hex


def audit_rows(spark: SparkSession, job: str, entries, run_id: str | None = None) -> DataFrame:
    """Count every ``(stage, name, frame)`` entry and return the audit rows, in entry order."""
    run_id = run_id or new_run_id()
    entries = list(entries)
    if not entries:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    keyed = {f"{i}": df for i, (_, _, df) in enumerate(entries)}
    counts = {r["name"]: r["row_count"] for r in count_rows(keyed).collect()}
    rows = [
        (run_id, job, stage, name, int(counts[f"{i}"]))
        for i, (stage, name, _) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def append_audit(rows: DataFrame, sink: dict) -> DataFrame:
    """Append the audit rows of a run to the audit sink and return what the sink now holds of that run."""
    run_id = rows.first()["run_id"]
    write_sink(rows.coalesce(1), {**sink, "mode": "append"})
    schema = None if sink["type"] == "jdbc" or sink["type"] in CATALOG_TYPES else AUDIT_SCHEMA
    return select_audit(read_back(rows.sparkSession, sink, schema=schema).where(F.col("run_id") == run_id))


def select_audit(rows: DataFrame, columns=("run_id", "job", "stage", "name", "row_count")) -> DataFrame:
    """Audit rows with their standard columns, in order."""
    return rows.select(*[F.col(c) for c in columns])
