"""The job runner: configuration checks, steps, callbacks, views, failures and secrets."""

import pytest
from pyspark.sql import functions as F

from conflux import ConfigError, JobError, build_job, check_config, run_job, run_jobs
from conflux.operators.profile import preview, profile
from conflux.session import table_path


def landing(tables_dir):
    return {"type": "parquet", "options": {"path": table_path(tables_dir, "landing_files")}}


@pytest.mark.parametrize("config", [
    {},
    {"etl_config": []},
    {"etl_config": {"j": []}},
    {"etl_config": {"j": {"sink": {"type": "noop"}}}},
    {"etl_config": {"j": {"source": {"type": "parquet"}}}},
    {"etl_config": {"j": {"source": {"type": "parquet"}, "sink": {"type": "noop"}}}, "etl_dags": {"jobs_order": ["k"]}},
])
def test_bad_configurations_fail_before_reading(spark, config):
    with pytest.raises(ConfigError):
        run_jobs(spark, config)


def test_all_faults_of_a_configuration_are_told():
    jobs = {
        "a": {"source": {"type": "parquet"}, "sink": [], "transformations": [{"type": "map"}]},
        "b": {"source": [], "load_callback": print},
        "c": {"extract_callback": print, "sink": {"type": "noop"}},
    }
    with pytest.raises(ConfigError) as err:
        check_config({"etl_config": jobs, "etl_dags": {"jobs_order": ["c", "x"]}})
    told = str(err.value)
    assert all(place in told for place in ("a.sink", "a.transformations", "b.source", "'x'"))
    assert "etl_config.c" not in told and "a.source" not in told


def test_an_audited_job_runs_each_step_once(spark, sf0001, tmp_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def seen(value):
        read.add(1)
        return value

    spark.udf.register("seen", seen.asNondeterministic())
    steps = [
        {"name": "a", "sql": "select seen(file_id) as file_id from df"},
        {"name": "b", "sql": "select a.file_id from a join df on a.file_id = df.file_id"},
        {"name": "c", "sql": "select * from b limit 2"},
    ]
    job = {"source": landing(sf0001), "transformations": steps, "sink": {"name": "out", "type": "parquet", "options": {"path": f"{tmp_dir}/out"}}}
    audit = {"type": "parquet", "options": {"path": f"{tmp_dir}/audit"}}
    n = spark.read.parquet(table_path(sf0001, "landing_files")).count()
    for _ in range(2):  # the second run returns its own rows only
        rows = {row["name"]: row["row_count"] for row in run_job(spark, job, audit=audit).audit.collect()}
        job = {**job, "sink": {**job["sink"], "mode": "overwrite"}}
    assert rows == {"df": n, "a": n, "b": n, "c": 2, "out": 2}
    assert read.value == 2 * n and spark.read.parquet(f"{tmp_dir}/audit").count() == 10


def test_unknown_step_type_fails(spark, sf0001):
    with pytest.raises(ValueError):
        build_job(spark, {"source": landing(sf0001), "transformations": [{"type": "explode"}]})


def test_df_is_the_source_in_every_step_and_steps_run_no_job(spark, sf0001):
    steps = [
        {"name": "a", "sql": "select file_id from df where source_system = 'hr_export'"},
        {"name": "b", "sql": "select count(*) as n from df"},
    ]
    from conflux.operators.steps import apply_steps

    source = spark.read.parquet(table_path(sf0001, "landing_files"))  # schema discovery may run a job
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "build")
    output, frames = apply_steps(spark, {"df": source}, steps)
    assert tracker.getJobIdsForGroup("build-only") == []
    spark.sparkContext.setJobGroup("after", "after")
    assert output.first()["n"] == source.count()
    assert list(frames) == ["a", "b"]


def test_filter_scan_pushdown_through_steps(spark, sf001):
    steps = [{"name": "a", "sql": "select * from df"}, {"name": "b", "sql": "select file_id from a where file_id > 3"}]
    plan = build_job(spark, {"source": landing(sf001), "transformations": steps}).output._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_id), GreaterThan(file_id,3)]" in plan
    assert "ReadSchema: struct<file_id:bigint>" in plan


def test_views_are_dropped_and_shadowed_views_restored(spark, sf0001):
    spark.range(3).createOrReplaceTempView("df")
    build_job(spark, {"source": landing(sf0001), "transformations": [{"name": "tmp_step", "sql": "select * from df"}]})
    assert spark.table("df").count() == 3
    assert not spark.catalog.tableExists("tmp_step")
    spark.catalog.dropTempView("df")


def test_duplicate_source_names_fail(spark, sf0001):
    src = [{"name": "x", **landing(sf0001)}, {"name": "x", **landing(sf0001)}]
    with pytest.raises(ConfigError):
        build_job(spark, {"source": src})


def test_unknown_format_names_job_and_source(spark, sf0001):
    with pytest.raises(JobError) as err:
        build_job(spark, {"source": {"name": "src1", "type": "nosuchformat", "options": {"path": sf0001}}}, "jobA")
    assert "jobA" in str(err.value) and "src1" in str(err.value)


def test_callback_must_return_a_frame(spark, sf0001):
    job = {"source": landing(sf0001), "extract_callback": lambda ctx, source=None: "not a frame"}
    with pytest.raises(JobError):
        build_job(spark, job, "cb")


def test_default_mode_fails_on_existing_target_and_options_mode_is_ignored(spark, sf0001, tmp_dir):
    df = spark.read.parquet(table_path(sf0001, "landing_files"))
    path = f"{tmp_dir}/out"
    job = {"source": landing(sf0001), "sink": {"name": "s", "type": "parquet", "options": {"path": path, "mode": "overwrite"}}}
    run_job(spark, job)
    with pytest.raises(JobError) as err:
        run_job(spark, job, "again")
    assert "again" in str(err.value) and "load" in str(err.value)
    assert spark.read.parquet(path).count() == df.count()
    run_job(spark, {**job, "sink": {**job["sink"], "mode": "overwrite"}})
    assert spark.read.parquet(path).count() == df.count()


def test_failing_sink_names_sinks_already_written_and_hides_password(spark, sf0001, tmp_dir):
    sinks = [
        {"name": "first", "type": "parquet", "options": {"path": f"{tmp_dir}/a"}},
        # made-up credentials for the test
        {"name": "second", "type": "jdbc", "url": "jdbc:derby:memory:nodb", "table": "t",
         "user": "u", "password": "s3cret-made-up", "options": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}},
    ]
    with pytest.raises(JobError) as err:
        run_job(spark, {"source": landing(sf0001), "sink": sinks}, "fanout")
    assert err.value.sinks_written == ["first"]
    assert "s3cret-made-up" not in str(err.value)


def test_unusable_connection_fails_before_any_write(spark, sf0001, tmp_dir):
    connections = {"bad": {"database_type": "mysql", "url": "jdbc:postgresql://h/db", "password": "made-up"}}
    sinks = [{"name": "files", "type": "parquet", "options": {"path": f"{tmp_dir}/x"}},
             {"name": "db", "type": "jdbc", "connection": "bad", "table": "t"}]
    with pytest.raises(JobError) as err:
        run_job(spark, {"source": landing(sf0001), "sink": sinks}, "j", connections=connections)
    assert err.value.sinks_written == []
    import os
    assert not os.path.exists(f"{tmp_dir}/x")


def test_jobs_run_in_configured_order_and_later_jobs_read_earlier_output(spark, sf0001, tmp_dir):
    first, second = f"{tmp_dir}/first", f"{tmp_dir}/second"
    config = {
        "etl_dags": {"jobs_order": ["make", "use"]},
        "etl_config": {
            "use": {"source": {"type": "parquet", "options": {"path": first}},
                    "transformations": [{"name": "c", "sql": "select count(*) as n from df"}],
                    "sink": {"type": "parquet", "options": {"path": second}}},
            "make": {"source": landing(sf0001), "sink": {"type": "parquet", "options": {"path": first}}},
        },
    }
    runs = run_jobs(spark, config)
    assert list(runs) == ["make", "use"]
    assert spark.read.parquet(second).first()["n"] == spark.read.parquet(first).count()


def test_profile_and_preview(spark, sf0001):
    built = build_job(spark, {"source": landing(sf0001), "transformations": [
        {"name": "a", "sql": "select file_id, file_name from df"},
        {"name": "b", "type": "filter", "condition": "file_id > 2"},
    ]})
    rows = profile(built.steps).collect()
    assert [(r.step, r.position, r.column_name, r.data_type) for r in rows] == [
        ("a", 1, "file_id", "bigint"), ("a", 2, "file_name", "string"), ("b", 1, "file_id", "bigint"), ("b", 2, "file_name", "string")]
    assert [r.file_id for r in preview(built.output, 2, F.col("file_id").desc()).collect()] == sorted(
        [r.file_id for r in built.output.collect()], reverse=True)[:2]


def test_malformed_rows_go_to_the_reject_sink(spark, tmp_dir):
    # Made-up delimited lines; the second has a balance that is not a number.
    path = f"{tmp_dir}/in.csv"
    with open(path, "w") as fh:
        fh.write("id|balance\n1|10.5\n2|n/a\n3|-4\n")
    rejects = {"name": "rejects", "type": "json", "options": {"path": f"{tmp_dir}/rejects"}}
    sink = {"name": "out", "type": "parquet", "options": {"path": f"{tmp_dir}/out"}}
    audit = {"type": "parquet", "options": {"path": f"{tmp_dir}/audit"}}
    job = {"source": {"name": "src", "type": "csv", "preset": "pipe", "schema": "id int, balance double",
                      "options": {"path": path, "header": "true"}, "rejects": rejects,
                      "sql": "select id, balance from src where id > 0"},
           "sink": sink}
    run = run_job(spark, job, "q", audit=audit)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == [(1, 10.5), (3, -4.0)]
    assert [r.line for r in spark.read.json(f"{tmp_dir}/rejects").collect()] == ["2|n/a"]
    counts = {(r.stage, r.name): r.row_count for r in run.audit.collect()}
    assert counts[("extract", "src")] == 2 and counts[("reject", "src")] == 1 and counts[("load", "out")] == 2


def test_frame_source(spark):
    df = spark.range(5)
    built = build_job(spark, {"source": {"type": "frame", "frame": df}, "transformations": [{"sql": "select sum(id) as s from df"}]})
    assert built.output.first()["s"] == 10


def test_stage_logs_name_jobs_and_sinks_but_no_secrets(spark, sf0001, tmp_dir, caplog):
    import logging

    # made-up password for the test
    job = {"source": {**landing(sf0001), "name": "files", "password": "p4ss-made-up"},
           "sink": {"name": "copy", "type": "parquet", "options": {"path": f"{tmp_dir}/c"}}}
    with caplog.at_level(logging.INFO, logger="conflux.jobs"):
        run_job(spark, job, "logged")
    text = caplog.text
    assert "job logged: extract files (parquet)" in text and "load wrote copy" in text
    assert "p4ss-made-up" not in text and tmp_dir not in text
