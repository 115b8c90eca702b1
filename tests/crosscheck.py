"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, tables_dir, sql):
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    assert list(df.columns) == cols
    a, b = Counter(got), Counter(expected)
    assert a == b, f"only in Spark: {list((a - b).elements())[:3]}; only in DuckDB: {list((b - a).elements())[:3]}"
