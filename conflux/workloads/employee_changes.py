"""Jobs over the log of single-field changes in the HR system, where one id can hold much of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators.overlaps import overlapping
from conflux.operators.positions import positions
from conflux.session import read_table
from conflux.sinks.writers import materialise


def numbered_changes(spark: SparkSession, tables_dir: str, ranges: int | None = None) -> DataFrame:
    """Every change with its place among those of its employee, and the value logged before it."""
    changes = read_table(spark, tables_dir, "employee_changes").where("employee_id IS NOT NULL")
    placed = positions(changes, ["employee_id"], "changed_at", "change_id", previous={"prev_value": "new_value"}, ranges=ranges)
    return placed.select("change_id", "employee_id", "rn", "time_rank", "time_no", "prev_value", F.col("n_in_group").alias("n_in_id"))


def pay_periods(spark: SparkSession, tables_dir: str, ranges: int | None = None) -> DataFrame:
    """The salary and department of each employee over time: one row per period in which neither changed."""
    changes = read_table(spark, tables_dir, "employee_changes").where(
        "employee_id IS NOT NULL AND changed_at IS NOT NULL AND field IN ('salary', 'department')"
    )
    # Of several changes at one time the last one counts.
    changes = changes.groupBy("employee_id", "field", F.col("changed_at").alias("valid_from")).agg(
        F.max("change_id").alias("change_id"), F.max_by("new_value", "change_id").alias("value")
    )
    periods = materialise(
        positions(changes, ["employee_id", "field"], "valid_from", "change_id", following={"valid_to": "valid_from"}, ranges=ranges)
        .select("employee_id", "field", "change_id", "value", "valid_from", "valid_to")
    )
    pairs = overlapping(periods.where("field = 'salary'"), periods.where("field = 'department'"), ["employee_id"], ranges=ranges)
    return pairs.select(
        F.col("left.change_id").alias("salary_change_id"), F.col("right.change_id").alias("department_change_id"), "left.employee_id",
        F.greatest("left.valid_from", "right.valid_from").alias("valid_from"), F.least("left.valid_to", "right.valid_to").alias("valid_to"),
        F.col("left.value").alias("salary"), F.col("right.value").alias("department"),
    )


NUMBERED_CHANGES_DUCKDB_SQL = """
SELECT change_id, employee_id,
  row_number() OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, change_id) AS rn,
  rank() OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST) AS time_rank,
  dense_rank() OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST) AS time_no,
  lag(new_value) OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, change_id) AS prev_value,
  count(*) OVER (PARTITION BY employee_id) AS n_in_id
FROM employee_changes WHERE employee_id IS NOT NULL
"""

PAY_PERIODS_DUCKDB_SQL = """
WITH counted AS (
  SELECT * FROM employee_changes WHERE employee_id IS NOT NULL AND changed_at IS NOT NULL AND field IN ('salary', 'department')
  QUALIFY row_number() OVER (PARTITION BY employee_id, field, changed_at ORDER BY change_id DESC) = 1
), periods AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY employee_id, field ORDER BY changed_at) AS ended_at FROM counted
)
SELECT s.change_id AS salary_change_id, d.change_id AS department_change_id, s.employee_id,
  greatest(s.changed_at, d.changed_at) AS valid_from, least(s.ended_at, d.ended_at) AS valid_to,
  s.new_value AS salary, d.new_value AS department
FROM periods s JOIN periods d ON s.employee_id = d.employee_id AND s.field = 'salary' AND d.field = 'department'
  AND s.changed_at < coalesce(d.ended_at, TIMESTAMP '9999-12-31') AND d.changed_at < coalesce(s.ended_at, TIMESTAMP '9999-12-31')
"""
