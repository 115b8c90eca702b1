"""Line numbers across splits, and profiles that grow by delivery."""

import json

import pytest
from conflux.sources.line_numbers import numbered_lines
from conflux.workloads.crm import faulty_json_lines, json_line_status


@pytest.mark.parametrize("split_bytes", [50, 10_000_000])
def test_lines_are_numbered_whatever_the_splits(spark, tmp_path, monkeypatch, split_bytes):
    texts = {"a": ["x" * (i % 40) + ("\r" if i % 7 == 0 else "") for i in range(500)], "b": ["", "  y", "", "z" * 400, ""], "c": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        rows = numbered_lines(spark, f"file://{tmp_path}").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(row.path[-1], row.line_no): row.line for row in rows}
    assert len(rows) == len(got)
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}


def test_numbering_lines_shuffles_none(spark, tmp_path):
    (tmp_path / "lines").write_text("a\nb\n" * 50, encoding="utf-8")
    plan = numbered_lines(spark, f"file://{tmp_path}")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_faulty_lines_name_their_fields(spark, odd):
    # Change objects made up for the test.
    cases = [
        ({"customer_id": "1", "balance": None}, "good"), ({"name": 3, "customer_id": 5, "updated_at": 1}, ["customer_id", "name", "updated_at"]),
        ({"address": {"city": 1}, "tags": ["a", 2], "active": "yes"}, ["address", "tags", "active"]), ({"balance": 1e30, "address": "x"}, ["address", "balance"]),
        ([1], None), ("text", None),
    ]
    lines = [(i, json.dumps(case)) for i, (case, _) in enumerate(cases, 1)] + [(98, ' {"name": '), (99, " \r")]
    got = {row.file_line: row.fields for row in faulty_json_lines(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert got == {i: fields for i, (_, fields) in enumerate(cases, 1) if fields != "good"} | {98: None}
    lines = spark.read.parquet(f"{odd}/customer_json_lines.parquet")
    assert faulty_json_lines(lines).count() == json_line_status(lines).where("status = 'rejected'").count() > 0
