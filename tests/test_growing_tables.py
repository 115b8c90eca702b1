"""Tables that grow or change by runs: incremental copies and daily refreshes, with repeated and stopped runs."""

import uuid
from collections import Counter
from datetime import date

import pytest
from conflux.workloads.crm import extract_manifest, typed_extract_lines
from conflux.workloads.customer_lake import  customer_lake_daily_refresh
from tests.crosscheck import norm


def counted(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def test_a_longer_series_of_runs_adds_one_job_for_each(spark, sf001, tmp_dir):
    spark.sparkContext.setJobGroup("lake-runs", "daily runs")
    customer_lake_daily_refresh(spark, sf001, f"{tmp_dir}/lake")
    spark.sparkContext.setJobGroup("other", "other")
    notes = spark.read.parquet(f"{tmp_dir}/lake/log").select("note").distinct().count()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("lake-runs")
    assert notes > 5 and notes < len(jobs) < notes + 40
