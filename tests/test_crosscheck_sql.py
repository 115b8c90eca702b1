"""Every job that has cross-check SQL returns exactly what DuckDB returns, on two table sets."""

import pytest

from conflux.workloads import configured as C
from conflux.workloads import crm, deliveries as D, hr as H
from tests.crosscheck import assert_same

CASES = [
    (H.employee_validation, H.EMPLOYEE_VALIDATION_DUCKDB_SQL),
    (H.validate_types, H.VALIDATE_TYPES_DUCKDB_SQL),
    (H.validate_required, H.VALIDATE_REQUIRED_DUCKDB_SQL),
    (H.validate_email, H.VALIDATE_EMAIL_DUCKDB_SQL),
    (H.validate_enum, H.VALIDATE_ENUM_DUCKDB_SQL),
    (H.validate_uuid_default, H.VALIDATE_UUID_DEFAULT_DUCKDB_SQL),
    (H.employee_reject_summary, H.EMPLOYEE_REJECT_SUMMARY_DUCKDB_SQL),
    (H.employee_current_version, H.EMPLOYEE_CURRENT_VERSION_DUCKDB_SQL),
    (H.employee_resent_copies, H.EMPLOYEE_RESENT_COPIES_SQL),
    (H.shared_id_conflicts, H.SHARED_ID_CONFLICTS_DUCKDB_SQL),
    (H.sql_sort_limit, H.LONGEST_NAMES_DUCKDB_SQL),
    (H.sql_subquery_cte, H.TOP_SALARY_PER_DEPARTMENT_DUCKDB_SQL),
    (H.sql_window, H.ID_HISTORY_WINDOW_DUCKDB_SQL),
    (H.sql_aggregate, H.DEPARTMENT_TOTALS_DUCKDB_SQL),
    (D.sql_scalar_functions, D.DELIVERY_PATHS_DUCKDB_SQL),
    (D.late_deliveries, D.LATE_DELIVERIES_DUCKDB_SQL),
    (D.landing_file_reconcile, D.LANDING_FILE_RECONCILE_DUCKDB_SQL),
    (D.redelivered_files, D.REDELIVERED_FILES_DUCKDB_SQL),
    (D.sql_project_filter, D.MARCH_CSV_DELIVERIES_DUCKDB_SQL),
    (D.sql_join_semi_anti, D.DELIVERIES_WITHOUT_EMPTY_LINES_SQL),
    (D.sql_set_ops, D.FIRST_DELIVERIES_WITH_CONTENT_SQL),
    (D.sql_join_equi, D.RECORDS_BY_DEPARTMENT_DUCKDB_SQL),
    (D.sql_grouping_sets, D.LINES_BY_PRESET_CUBE_DUCKDB_SQL),
    (D.sql_join_theta, D.LATEST_EXPORT_BEFORE_CHANGE_DUCKDB_SQL),
    (C.step_sql, C.RECORDS_PER_FILE_DUCKDB_SQL),
    (C.step_sql_chain, C.IT_RECORDS_PER_FILE_DUCKDB_SQL),
    (C.step_filter, C.CSV_WITH_HEADER_DUCKDB_SQL),
    (C.step_map, C.ARRIVAL_COLUMNS_DUCKDB_SQL),
    (C.step_preview, C.FIRST_RECORDS_DUCKDB_SQL),
    (C.callback_extract, C.RECORDS_PER_DEPARTMENT_DUCKDB_SQL),
    (C.callback_transform, C.DELIVERIES_PER_SYSTEM_DUCKDB_SQL),
    (C.callback_load, C.HR_DELIVERIES_TWICE_DUCKDB_SQL),
    (C.sink_jdbc_connection, C.CONNECTIONS_DUCKDB_SQL),
    (crm.sql_nested_json, crm.CUSTOMER_TAGS_DUCKDB_SQL),
    (D.delivery_line_gaps, D.DELIVERY_LINE_GAPS_DUCKDB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_crosscheck_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_crosscheck_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
