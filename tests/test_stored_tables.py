"""Merges into stored tables: batches in any order, repeated batches, failures midway; and the monthly tables."""

import pytest
from conflux.workloads import crm
from conflux.workloads.payroll import PAYROLL_BY_MONTH_END_DUCKDB_SQL, payroll_by_month_end
from conflux.workloads.sales_mart import SALES_MART_MONTHLY_DUCKDB_SQL, sales_mart_monthly
from tests.crosscheck import duckdb_rows, norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [crm.customer_snapshot_from_extracts, crm.customer_upsert_from_api, crm.customer_master_merge])
def test_merging_everything_again_changes_nothing(spark, odd, tmp_dir, job):
    first = rows(job(spark, odd, f"{tmp_dir}/t"))
    assert first and rows(job(spark, odd, f"{tmp_dir}/t")) == first


def test_master_equals_a_search_through_all_versions(spark, sf0001):
    extracts = crm.master_versions_from_extracts(crm.extract_changes(spark, sf0001))
    api = crm.master_versions_from_api(crm.api_changes(spark.read.parquet(f"{sf0001}/customer_json_lines.parquet")))
    newest, signup = {}, {}
    for r in extracts.union(api).collect():
        at = (r.changed_at, r.file_id, r.line_no)
        if r.customer_id not in newest or at > newest[r.customer_id][0]:
            newest[r.customer_id] = (at, r)
        if r.signup_from is not None and (r.customer_id not in signup or at > signup[r.customer_id][0]):
            signup[r.customer_id] = (at, r.signup_date)
    expected = [
        (k, r.name, r.email, r.country, r.segment, r.balance, signup.get(k, (None, None))[1], r.active, *at)
        for k, (at, r) in newest.items()
    ]
    expected = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    assert rows(crm.customer_master_merge(spark, sf0001)) == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,money", [
    (sales_mart_monthly, SALES_MART_MONTHLY_DUCKDB_SQL, "revenue"),
    (payroll_by_month_end, PAYROLL_BY_MONTH_END_DUCKDB_SQL, "payroll"),
], ids=["sales_mart", "payroll"])
def test_monthly_tables_match_crosscheck_sql(spark, request, tables, job, sql, money):
    tables_dir = request.getfixturevalue(tables)
    df = job(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == columns
    at = columns.index(money)
    got = sorted((tuple(map(norm, row)) for row in df.collect()), key=lambda row: repr((*row[:at], *row[at + 1 :])))
    expected.sort(key=lambda row: repr((*row[:at], *row[at + 1 :])))
    assert [(*row[:at], *row[at + 1 :]) for row in got] == [(*row[:at], *row[at + 1 :]) for row in expected]
    # Sums of doubles depend on the order of adding.
    assert [row[at] for row in got] == [row[at] if row[at] is None else pytest.approx(row[at], rel=1e-9) for row in expected]
