"""Lines that break a lenient parser: very long fields, text after a value, short offsets, long ids."""

from pyspark.sql import functions as F

from conflux.functions import json_fields as J
from conflux.operators.asof import asof_latest
from conflux.sources.delimited import split_fields
from conflux.workloads.crm import api_customer_id
from conflux.workloads.roundtrips import folder_value


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "line string").select(column.alias("x")).first().x


def test_quoted_field_of_a_megabyte(spark):
    field = 'ab""' * 250_000
    assert one(spark, f'1,"{field}",z', split_fields(F.col("line"), ",")) == ["1", field.replace('""', '"'), "z"]


def test_only_whole_lines_are_objects(spark):
    lines = {
        '{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{"a":1} junk': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
        '{"a":1}]': False, '{"a":1}}': False, "[1]": False, '{"a":1,"a":2}': False, '{"a":': False, "": False,
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    found = {row.line: row.ok for row in df.select("line", J.is_object(J.parse_line(F.col("line"))).alias("ok")).collect()}
    assert found == lines


def test_offsets_without_minutes(spark):
    for text, hour in (("2026-01-05T10:00:00+02", 8), ("2026-01-05T10:00:00-0230", 12), ("2026-01-05 10:00:00Z", 10)):
        assert one(spark, text, J.iso_to_utc(F.col("line"))).hour == hour


def test_numeric_ids_are_never_cut(spark):
    for number, text in ((1234567890123, "1234567890123"), (42, "000000000042")):
        line = f'{{"customer_id": {number}}}'
        assert one(spark, line, api_customer_id(J.parse_line(F.col("line")))) == text


def test_each_text_has_its_own_folder(spark):
    texts = ["", "_", "__", "IT", "a_", None]
    df = spark.createDataFrame([(text,) for text in texts], "t string").select(folder_value(F.col("t")).alias("f"))
    folders = [row.f for row in df.collect()]
    assert len(set(folders)) == len(texts) and "" not in folders


def test_asof_carries_marks_over_slices(spark):
    events = spark.sql(
        "select id, timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 37) as at from range(500)"
        " union all select -1, null"
    )
    marks = spark.sql("select id as m, timestamp_ntz'2026-01-01 00:10:00' + make_dt_interval(0, 0, 0, id * 370) as t from range(40)")
    marks = marks.union(marks.selectExpr("m - 1", "t"))
    rows = asof_latest(events, "at", marks, "t", "m", "last").collect()
    times = sorted((row.t, row.m) for row in marks.collect())
    assert len(rows) == 501
    for row in rows:
        before = [m for t, m in times if row.at is not None and t <= row.at]
        assert row["last"] == (before[-1] if before else None)
