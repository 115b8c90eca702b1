"""Run a user's configuration of jobs, the library's main entry point, over a folder of tables.

:func:`run_config_jobs` builds the demonstration configuration a data team
would keep in a file: three jobs in a stated order, the second reading what
the first wrote, and the third combining the HR exports with their
deliveries. It runs through :func:`conflux.plans.jobs.run_jobs` with an
audit table, and returns the audit rows of the run: one row per source,
step and sink with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.functions.validation import EMPLOYEE
from conflux.plans.jobs import run_jobs
from conflux.session import scratch_path, table_path


def example_config(tables_dir: str, out_dir: str) -> dict:
    """Validate HR records, summarise them per department, and report per delivery."""
    return {
        "etl_dags": {"jobs_order": ["validate_records", "department_summary", "delivery_report"]},
        "etl_config": {
            "validate_records": {
                "source": {"name": "employee_raw", "type": "parquet", "options": {"path": table_path(tables_dir, "employee_raw")}},
                "transformations": [
                    {"name": "checked", "type": "validate", "contract": EMPLOYEE, "keep": ["record_id", "file_id"]},
                ],
                "sink": {"name": "checked_records", "type": "parquet", "options": {"path": f"{out_dir}/checked"}},
            },
            "department_summary": {
                "source": {"name": "checked", "type": "parquet", "options": {"path": f"{out_dir}/checked"}},
                "transformations": [
                    {"name": "per_department", "sql": (
                        "select department, count(*) as valid_records, avg(salary) as avg_salary "
                        "from df where valid group by department")},
                ],
                "sink": {"name": "summary", "type": "json", "options": {"path": f"{out_dir}/summary"}},
            },
            "delivery_report": {
                "source": [
                    {"name": "checked", "type": "parquet", "options": {"path": f"{out_dir}/checked"}},
                    {"name": "files", "type": "parquet", "options": {"path": table_path(tables_dir, "landing_files")}},
                ],
                "transformations": [
                    {"name": "per_file", "sql": (
                        "select c.file_id, count(*) as records, count_if(not c.valid) as rejected "
                        "from checked c group by c.file_id")},
                    {"name": "report", "sql": (
                        "select f.file_id, f.file_name, f.arrived_at, coalesce(p.records, 0) as records, "
                        "coalesce(p.rejected, 0) as rejected from files f left join per_file p on p.file_id = f.file_id "
                        "where f.source_system = 'hr_export'")},
                ],
                "sink": {"name": "report", "type": "parquet", "options": {"path": f"{out_dir}/report"}},
            },
        },
    }


def run_config_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the example configuration; return the audit rows it appended."""
    out_dir = scratch_path(spark, "config-run")
    audit = {"name": "audit", "type": "parquet", "options": {"path": f"{out_dir}/audit"}}
    runs = run_jobs(spark, example_config(tables_dir, out_dir), audit=audit)
    audits = [run.audit for run in runs.values()]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out
