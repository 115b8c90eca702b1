"""Fields and value types of change files, against a plain walk through every line."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from conflux.workloads.change_fields import customer_change_fields, field_types


NAMES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def walk(value, keys=()):
    """(path, type) of everything below a value; an element's place in its array is part of the key before it."""
    inner = value.items() if isinstance(value, dict) else [("[]", each) for each in value]
    for key, each in inner:
        here = (*keys, key) if isinstance(value, dict) else (*keys[:-1], keys[-1] + key)
        yield ".".join(here), NAMES[type(each)]
        if isinstance(each, (dict, list)):
            yield from walk(each, here)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_fields_of_all_lines(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    arrived = {r.file_id: r.arrived_at for r in spark.read.parquet(f"{tables_dir}/landing_files.parquet").collect()}
    lines, seen = defaultdict(int), defaultdict(list)
    for row in spark.read.parquet(f"{tables_dir}/customer_json_lines.parquet").collect():
        try:
            value = json.loads(row.line)
        except ValueError:
            continue
        for field in set(walk(value)) if isinstance(value, dict) else ():
            lines[field] += 1
            seen[field] += [arrived[row.file_id]] if row.file_id in arrived else []
    found = customer_change_fields(spark, tables_dir)
    assert found.dtypes == [("path", "string"), ("json_type", "string"), ("lines", "bigint"), ("first_seen", "timestamp_ntz")]
    assert {(r.path, r.json_type): (r.lines, r.first_seen) for r in found.collect()} == {
        field: (n, min(seen[field], default=None)) for field, n in lines.items()
    }


def test_unusual_lines(spark):
    # Lines made up for this test.
    lines = [
        (1, '  {"a": 1, "A": "x", "\\u0061": null}\r'),
        (1, '{"a": [1, 2.5e400, "x", [true], {"b": {}}]}'),
        (2, '{"a": null, "": {"c.d": ' + "9" * 5000 + "}}"),
        (3, '{"new": "\\ud800"}'),
        (3, '{"\\ud800": 1}'),
        (3, '{"a": NaN}'), (3, "[{}]"), (3, "3"), (3, '{"a": 1} {"a": 1}'), (3, '{"a": 1'), (3, ""), (3, None), (3, "{}"),
        (3, '{"deep": ' + "[" * 200_000 + "]" * 200_000 + "}"),
    ]
    deliveries = [(1, datetime(2024, 5, 2)), (2, datetime(2024, 5, 1))]
    found = field_types(
        spark.createDataFrame(lines, "file_id long, line string"), spark.createDataFrame(deliveries, "file_id long, arrived_at timestamp_ntz")
    )
    first, second = datetime(2024, 5, 2), datetime(2024, 5, 1)
    assert {tuple(row) for row in found.collect()} == {
        ("a", "null", 2, second), ("A", "string", 1, first), ("a", "array", 1, first), ("a[]", "number", 1, first),
        ("a[]", "string", 1, first), ("a[]", "array", 1, first), ("a[][]", "boolean", 1, first), ("a[]", "object", 1, first),
        ("a[].b", "object", 1, first), ("", "object", 1, second), (".c.d", "number", 1, second), ("new", "string", 1, None),
        ("?", "number", 1, None),
    }
