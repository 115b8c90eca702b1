"""Headcount and payroll per department at each month end, from the history of employee records.

Only the last record of an employee in a month can be the state at that month's end, so the records are
first reduced to one per employee and month (combined before the shuffle, which keeps a shared id from
landing in one task). Each of these states then holds for the months up to the employee's next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.functions import validation as V
from conflux.session import read_table
from conflux.sinks.writers import materialise
from conflux.workloads.hr import EMPLOYEE_VALIDATION_DUCKDB_SQL


def month_end_states(raw: DataFrame) -> DataFrame:
    """The last valid record of each employee in each month with a change: employee_id, month, state."""
    valid = V.validate(raw, V.EMPLOYEE, keep=["record_id", "updated_at", "loaded_at"]).filter("valid AND updated_at IS NOT NULL")
    last = F.max(F.struct("updated_at", "loaded_at", "record_id", "department", "salary", "elected_benefits"))
    return valid.groupBy(F.lower("employee_id").alias("employee_id"), F.trunc("updated_at", "MM").alias("month")).agg(
        last.alias("state")
    )


def payroll_by_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees, those with benefits, and the sum of finite salaries per month and department."""
    states = materialise(month_end_states(read_table(spark, tables_dir, "employee_raw")))
    last_month = F.lit(states.agg(F.max("month")).first()[0]).cast("date")
    following = F.lead("month").over(Window.partitionBy("employee_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), last_month)
    held = states.withColumn("until", until).select(
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), "state.*"
    )
    finite = F.when(F.abs("salary") < F.lit(float("inf")), F.col("salary"))  # NaN sorts above infinity
    return held.groupBy("month", "department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if("elected_benefits").alias("with_benefits"),
        F.coalesce(F.sum(finite), F.lit(0.0)).alias("payroll"),
    )


# Every employee's newest record up to each month end, found by comparing all records with all months.
PAYROLL_BY_MONTH_END_DUCKDB_SQL = f"""
WITH checked AS ({EMPLOYEE_VALIDATION_DUCKDB_SQL}),
records AS (
  SELECT DISTINCT lower(c.employee_id) AS id, r.updated_at, r.loaded_at, r.record_id, c.department, c.salary, c.elected_benefits
  FROM checked c JOIN employee_raw r ON r.record_id = c.record_id
  WHERE c.valid AND r.updated_at IS NOT NULL
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)), INTERVAL 1 MONTH)) AS month
  FROM records
),
states AS (
  SELECT DISTINCT ON (month, id) month, id, department, salary, elected_benefits
  FROM months JOIN records ON updated_at < month + INTERVAL 1 MONTH
  ORDER BY month, id, updated_at DESC, loaded_at DESC, record_id DESC
)
SELECT CAST(month AS DATE) AS month, department, count(*) AS employees,
  count(*) FILTER (WHERE elected_benefits) AS with_benefits,
  coalesce(sum(salary) FILTER (WHERE isfinite(salary)), 0) AS payroll
FROM states GROUP BY ALL
"""
