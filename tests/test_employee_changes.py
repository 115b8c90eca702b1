"""Positions in groups of any size and joins of intervals, against plain windows and plain comparison."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from conflux.operators.overlaps import overlapping
from conflux.sinks.writers import materialise
from conflux.workloads.employee_changes import (
    NUMBERED_CHANGES_DUCKDB_SQL, PAY_PERIODS_DUCKDB_SQL, numbered_changes, pay_periods,
)
from tests.crosscheck import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("ranges", [None, 97])
def test_changes_match_crosscheck_sql(spark, request, tables, ranges):
    tables_dir = request.getfixturevalue(tables)
    assert_same(numbered_changes(spark, tables_dir, ranges), tables_dir, NUMBERED_CHANGES_DUCKDB_SQL)
    assert_same(pay_periods(spark, tables_dir, ranges), tables_dir, PAY_PERIODS_DUCKDB_SQL)


def test_every_overlap_is_found_once(spark):
    dice = random.Random(6)
    origin = datetime(1969, 12, 31, 23)

    def intervals(n):
        for i in range(n):
            start = origin + timedelta(microseconds=dice.choice([dice.randrange(8), dice.randrange(10**7), dice.randrange(10**15)]))
            length = dice.choice([None, 0, 1, dice.randrange(10**6), dice.randrange(10**10), dice.randrange(10**16)])
            yield i, dice.choice("ab"), start, None if length is None else start + timedelta(microseconds=length)
        yield n, None, origin, None
        yield n + 1, "a", None, None

    left, right = list(intervals(120)), list(intervals(120))
    schema = "id int, k string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    left_rows, right_rows = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    end = datetime.max
    want = Counter(
        (a[0], b[0]) for a in left for b in right
        if a[1] and a[1] == b[1] and a[2] and b[2] and max(a[2], b[2]) < min(a[3] or end, b[3] or end)
    )
    for ranges in (None, 50):
        pairs = overlapping(left_rows, right_rows, ["k"], ranges=ranges)
        assert Counter((row.left.id, row.right.id) for row in pairs.collect()) == want and len(want) > 1000


def test_long_intervals_are_not_multiplied(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("conflux.operators.overlaps.materialise", lambda df: stored.append(materialise(df)) or stored[-1])
    days = spark.range(1000).selectExpr(
        "id", "'a' AS k", "timestamp_ntz'2026-01-01' + make_dt_interval(id) AS valid_from", "timestamp_ntz'2026-01-02' + make_dt_interval(id) AS valid_to"
    )
    assert overlapping(days, days, ["k"], ranges=10).count() == 1000
    assert stored[0].count() == 2000 and stored[1].count() == 10
