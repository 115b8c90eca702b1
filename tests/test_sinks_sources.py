"""Sinks read back what was written; sources read files with their presets; plans stay lean."""

import csv
import os
from collections import Counter

from pyspark.sql import functions as F

from conflux.options import LOSSLESS_CSV_OPTIONS, delimited_options
from conflux.sinks import read_back, write_sink, write_sinks
from conflux.sources import read_source
from conflux.sources.delimited import parse_landed_lines, split_fields
from conflux.workloads import roundtrips as R

AWKWARD_SCHEMA = "id int, v string"
# Made-up values exercising every delimiter, quotes, newlines, padding and NULL versus empty.
AWKWARD = [(1, None), (2, ""), (3, "  padded  "), (4, "a,b\tc|d:e"), (5, 'say "hi"'), (6, "two\nlines"),
           (7, "back\\slash"), (8, "Zoë 東京"), (9, "\r")]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_lossless_csv_round_trip_for_every_preset(spark, tmp_dir):
    df = spark.createDataFrame(AWKWARD, AWKWARD_SCHEMA)
    for preset in ("csv", "tsv", "pipe", "colon"):
        sink = {"type": "csv", "preset": preset, "options": {"path": f"{tmp_dir}/{preset}", "header": "true", **LOSSLESS_CSV_OPTIONS}}
        write_sink(df, sink)
        assert rows(read_back(spark, sink, schema=AWKWARD_SCHEMA)) == rows(df), preset


def test_explicit_options_win_over_preset_key_by_key():
    assert delimited_options("tsv", {"delimiter": ";", "header": "true"})["delimiter"] == ";"
    assert "delimiter" not in delimited_options("pipe", {"sep": ";"})


def test_json_round_trip_keeps_microseconds(spark, sf0001, tmp_dir):
    df = spark.read.parquet(f"{sf0001}/employee_raw.parquet")
    sink = {"type": "json", "options": {"path": f"{tmp_dir}/j"}}
    write_sink(df, sink)
    assert rows(read_back(spark, sink, schema=df.schema)) == rows(df)


def test_fan_out_computes_once(spark, tmp_dir):
    df = spark.range(50).select(F.uuid().alias("u"), "id")
    sinks = [{"name": n, "type": n, "options": {"path": f"{tmp_dir}/{n}"}} for n in ("json", "parquet")]
    write_sinks(df, sinks)
    a = {r.id: r.u for r in read_back(spark, sinks[0], schema="u string, id bigint").collect()}
    b = {r.id: r.u for r in read_back(spark, sinks[1]).collect()}
    assert a == b and len(a) == 50


def test_bucketed_table_groups_without_exchange(spark, sf0001):
    out = R.sink_bucketed(spark, sf0001)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    raw = spark.read.parquet(f"{sf0001}/employee_raw.parquet")
    assert rows(out) == rows(raw.groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows")))


def test_partitioned_read_skips_other_folders(spark, sf0001):
    out = R.sink_partitioned(spark, sf0001)
    assert "PartitionFilters: [isnotnull(department" in out._jdf.queryExecution().executedPlan().toString()
    raw = spark.read.parquet(f"{sf0001}/employee_raw.parquet")
    assert rows(out) == rows(raw.filter(F.col("department") == "IT"))


def test_jdbc_round_trip_in_process_database(spark, sf0001):
    out = R.sink_jdbc(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/employee_raw.parquet")
    assert rows(out) == rows(raw)


def test_split_fields_matches_python_csv(spark):
    # Made-up lines covering quotes, doubled quotes, empty fields and too few or many fields.
    lines = ['a,b,c', '"x, y",2,""', '"say ""hi""",,end', 'only', 'a,b,c,d,e,f,g,h,i,j', ',', '"unterminated,x']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line"), ",").alias("f")).collect()]
    for line, fields in zip(lines[:-1], got[:-1]):
        exp = [v if v != "" else None for v in next(csv.reader([line]))]
        assert fields == exp, line


def test_landed_lines_keep_line_numbers_and_skip_headers(spark):
    lines = spark.createDataFrame(
        [(1, 1, "﻿id|name\r"), (1, 2, "7|x\r"), (1, 3, ""), (1, 4, "id|name"), (2, 1, "8,y")],
        "file_id long, line_no long, line string")
    manifest = spark.createDataFrame([(1, "pipe", True), (2, "csv", None)], "file_id long, preset string, header boolean")
    got = sorted((r.file_id, r.line_no, r.id, r.name) for r in parse_landed_lines(lines, manifest, ["id", "name"]).collect())
    assert got == [(1, 2, "7", "x"), (1, 4, "id", "name"), (2, 1, "8", "y")]


def test_infer_types_and_header_repeats(spark, tmp_dir):
    path = f"{tmp_dir}/in.csv"
    with open(path, "w") as fh:
        fh.write("id,amount,flag,day\n007,1.5,TRUE,2020-01-01\nid,amount,flag,day\n8,2,false,2020-02-30\n")
    df = read_source(spark, {"type": "csv", "drop_header_repeats": True, "infer": "basic", "options": {"path": path, "header": "true"}})
    assert df.schema.simpleString() == "struct<id:bigint,amount:double,flag:boolean,day:string>"
    assert sorted(tuple(r) for r in df.collect()) == [(7, 1.5, True, "2020-01-01"), (8, 2.0, False, "2020-02-30")]


def test_delivered_files_read_each_with_its_preset(spark, tmp_dir):
    specs = [("a.csv", "csv", True, "id,v\n1,x\n"), ("b.tsv", "tsv", False, "2\ty\n"), ("c.txt", "pipe", True, "id|v\n3|z\n")]
    files = []
    for name, preset, header, text in specs:
        p = os.path.join(tmp_dir, name)
        with open(p, "w") as fh:
            fh.write(text)
        files.append({"path": p, "preset": preset, "header": header})
    df = read_source(spark, {"type": "delivered_files", "files": files, "schema": "id string, v string", "tag_preset": True})
    assert sorted(tuple(r) for r in df.collect()) == [("csv", "1", "x"), ("pipe", "3", "z"), ("tsv", "2", "y")]


def test_missing_glob_is_empty_with_schema(spark, tmp_dir):
    df = read_source(spark, {"type": "hdfs", "format": "csv", "schema": "a string", "allow_missing": True,
                             "options": {"path": f"file://{tmp_dir}/nothing/*.csv"}})
    assert df.count() == 0


def test_timestamps_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from collections import Counter as C

    from conflux.workloads import crm

    raw = spark.read.parquet(f"{sf0001}/employee_raw.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert C(tuple(r) for r in R.sink_json(spark, sf0001).collect()) == C(tuple(r) for r in raw.collect())
        assert C(tuple(r) for r in R.sink_jdbc(spark, sf0001).collect()) == C(tuple(r) for r in raw.collect())
        ny = sorted(tuple(r) for r in crm.customer_upsert_from_api(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(tuple(r) for r in crm.customer_upsert_from_api(spark, sf0001).collect())
    assert ny == utc


def test_split_fields_round_trips_random_rfc4180_rows(spark):
    import io
    import random

    from conflux.options import DELIMITER_PRESETS

    rnd = random.Random(2024)
    # Made-up field values drawn from characters that stress quoting.
    alphabet = ['a', 'Z', '0', ' ', '"', ',', '\t', '|', ':', 'é', '東', '\\', "'"]
    for preset, opts in DELIMITER_PRESETS.items():
        delim = opts["delimiter"]
        rows = []
        for _ in range(2000):
            fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 6))) for _ in range(rnd.randrange(1, 6))]
            buf = io.StringIO()
            csv.writer(buf, delimiter=delim, quotechar='"', doublequote=True, lineterminator="\n").writerow(fields)
            rows.append((buf.getvalue()[:-1], fields))
        df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(rows)], "i int, line string")
        got = {r.i: r.f for r in df.select("i", split_fields(F.col("line"), delim).alias("f")).collect()}
        for i, (line, fields) in enumerate(rows):
            assert got[i] == [v if v != "" else None for v in fields], (preset, line)
