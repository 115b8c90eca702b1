"""Plans stay in the JVM, prune columns and push filters to the scans."""

import pytest

from conflux.session import table_path
from conflux.sinks import write_sink
from conflux.workloads import configured as C
from conflux.workloads import crm, deliveries as D, hr as H
from conflux.workloads.sales import revenue_by_segment_job
from conflux.plans.jobs import build_job

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    H.employee_validation, H.validate_types, H.employee_current_version, H.employee_reject_summary,
    H.shared_id_conflicts, H.column_profile_approx, H.sql_window, H.records_to_struct, H.employee_records_to_json,
    D.sql_join_theta, D.sql_join_equi, D.redelivered_files, D.landing_file_reconcile, D.sql_set_ops,
    C.step_sql_chain, C.step_map, C.sink_jdbc_connection, crm.sql_nested_json,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_on_the_data_path(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_prunes_columns_and_pushes_the_balance_filter(spark, sf0001, tmp_dir):
    customers = f"{tmp_dir}/customer"
    write_sink(spark.read.parquet(table_path(sf0001, "customer")),
               {"type": "csv", "preset": "pipe", "options": {"path": customers, "header": "true"}})
    job = revenue_by_segment_job(customers, table_path(sf0001, "orders"), {"type": "noop"})
    plan = plan_text(build_job(spark, job).output)
    assert "ReadSchema: struct<o_custkey:bigint,o_totalprice:double>" in plan
    assert "ReadSchema: struct<c_custkey:bigint,c_acctbal:double,c_mktsegment:string>" in plan
    assert "GreaterThan(c_acctbal,0.0)" in plan


def test_bucketed_grouping_needs_no_exchange_and_window_splits_hot_ids(spark, sf0001):
    from conflux.workloads.roundtrips import sink_bucketed

    assert "Exchange" not in plan_text(sink_bucketed(spark, sf0001))
    window_plan = plan_text(H.sql_window(spark, sf0001))
    assert "hashpartitioning(employee_id" in window_plan and "__s0" in window_plan


def test_each_json_line_is_parsed_once(spark, sf0001):
    changes = crm.api_changes(spark.read.parquet(f"{sf0001}/customer_json_lines.parquet"))
    assert plan_text(crm.upsert_customers(None, changes)).count("parseJson") == 1
    assert plan_text(crm.customer_tags(spark, sf0001)).count("parseJson") == 1


def test_a_copy_job_does_not_shuffle(spark, sf0001, tmp_dir):
    staged = f"{tmp_dir}/landing_csv"
    write_sink(spark.read.parquet(table_path(sf0001, "landing_files")),
               {"type": "csv", "preset": "csv", "options": {"path": staged, "header": "true"}})
    job = {"source": {"type": "csv", "preset": "csv", "schema": "file_id bigint, file_name string, format string, "
                      "preset string, header boolean, arrived_at timestamp_ntz, source_system string",
                      "options": {"path": staged, "header": "true"}}}
    assert "Exchange" not in plan_text(build_job(spark, job).output)
