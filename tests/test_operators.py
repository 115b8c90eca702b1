"""Custom operators against brute-force Python on small hand-built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conflux.operators.asof import asof_latest
from conflux.operators.latest import latest_per_key, merge_latest
from conflux.operators.ranking import ordered_positions


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def test_asof_latest_mark_at_or_before_with_ties_and_gaps(spark):
    marks = [(1, ts(1, 5)), (2, ts(1, 5)), (3, ts(4, 0)), (4, ts(9, 12))]
    events = [(10, ts(1, 4)), (11, ts(1, 5)), (12, ts(3, 23)), (13, ts(4, 0)), (14, ts(20)), (15, None), (16, ts(9, 11))]
    m = spark.createDataFrame(marks, "file_id long, arrived_at timestamp_ntz")
    e = spark.createDataFrame(events, "id long, at timestamp_ntz")
    got = {r.id: r.prev for r in asof_latest(e, "at", m, "arrived_at", "file_id", "prev").collect()}

    def brute(at):
        if at is None:
            return None
        cands = [(t, f) for f, t in marks if t <= at]
        return max(cands)[1] if cands else None

    assert got == {i: brute(a) for i, a in events}


def test_ordered_positions_matches_a_plain_sort_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 11}"
        when = None if i % 17 == 0 else ts(1 + rnd.randrange(5), rnd.randrange(24))
        rows.append((i, key, when, f"v{i}"))
    df = spark.createDataFrame(rows, "id long, key string, at timestamp_ntz, value string")
    hours = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at"))
    split = [F.coalesce(hours, F.lit(-(1 << 60)) + F.floor(F.col("id") / 50))]
    got = {r.id: (r.rn, r.prev, r.size) for r in ordered_positions(df, "key", ["at", "id"], "value", split).collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        group = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[0]))
        for n, r in enumerate(group, start=1):
            expected[r[0]] = (n, group[n - 2][3] if n > 1 else None, len(group))
    assert got == expected


def test_latest_per_key_and_idempotent_merge(spark):
    rows = [("a", 1, None, "x"), ("a", 2, 5, "y"), ("a", 3, 5, "z"), ("b", 1, None, "w")]
    df = spark.createDataFrame(rows, "k string, seq int, at int, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["at", "seq"]).collect()}
    assert got == {"a": "z", "b": "w"}
    once = merge_latest(None, df, "k", ["at", "seq"])
    twice = merge_latest(once, df, "k", ["at", "seq"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_jdbc_source_reads_in_several_partitions(spark, sf0001):
    from conflux.sources import read_source
    from conflux.sinks import write_sink
    from conflux.workloads.roundtrips import DERBY_DRIVER, derby_url, new_table_name

    df = spark.read.parquet(f"{sf0001}/employee_raw.parquet")
    table = new_table_name("emp")
    write_sink(df, {"type": "jdbc", "url": derby_url(), "table": table, "options": {"driver": DERBY_DRIVER}})
    back = read_source(spark, {"type": "jdbc", "url": derby_url(), "table": table, "options": {
        "driver": DERBY_DRIVER, "partitionColumn": "record_id", "lowerBound": "0", "upperBound": "2000", "numPartitions": "4"}})
    assert back.rdd.getNumPartitions() == 4 and back.count() == df.count()


def test_unknown_preset_fails(spark, tmp_dir):
    import pytest

    from conflux import ConfigError
    from conflux.sources import read_source

    with pytest.raises(ConfigError):
        read_source(spark, {"type": "csv", "preset": "Pipe", "options": {"path": tmp_dir}})


def test_heavy_slices_are_refined_and_results_unchanged(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        key = "hot" if i % 4 else "cold"
        when = None if i % 23 == 0 else dt.datetime(2026, 1, 1, 9, rnd.randrange(60), rnd.randrange(60))
        rows.append((i, key, when, f"v{i}"))
    df = spark.createDataFrame(rows, "id long, key string, at timestamp_ntz, value string")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    split = [F.coalesce(F.timestamp_diff("HOUR", epoch, F.col("at")), F.lit(-(1 << 60)) + F.floor(F.col("id") / 1000))]
    refine = F.coalesce(F.timestamp_diff("SECOND", epoch, F.col("at")), F.col("id"))
    out = ordered_positions(df, "key", ["at", "id"], "value", split)
    got = {r.id: (r.rn, r.prev, r.size) for r in out.collect()}
    expected = {}
    for key in ("hot", "cold"):
        group = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[0]))
        for n, r in enumerate(group, start=1):
            expected[r[0]] = (n, group[n - 2][3] if n > 1 else None, len(group))
    assert got == expected


def test_window_job_with_small_slices_matches_sql(spark, sf001):
    from conflux.workloads import hr
    from tests.crosscheck import assert_same

    assert_same(hr.sql_window(spark, sf001, slice_unit="SECOND"), sf001, hr.ID_HISTORY_WINDOW_DUCKDB_SQL)
