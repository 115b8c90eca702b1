"""Every kind of sink returns the rows it was given, compared with the tables as DuckDB reads them."""

from collections import Counter
from pathlib import Path

import pytest

from conflux.sinks.writers import write_sink
from conflux.workloads import roundtrips
from tests.crosscheck import assert_same, duckdb_rows, norm

EMPLOYEES = "SELECT * FROM employee_raw"
WRITTEN = {
    "sink_parquet": "SELECT * FROM customer_json_lines",
    "sink_orc": "SELECT * FROM landing_files",
    "sink_generic": "SELECT * FROM landing_files UNION ALL SELECT * FROM landing_files",
    "sink_csv": EMPLOYEES,
    "sink_json": EMPLOYEES,
    "sink_jdbc": EMPLOYEES,
    "sink_catalog_table": EMPLOYEES,
    "sink_delimited_preset": "SELECT p.preset, e.* FROM employee_raw e, (VALUES ('csv'), ('tsv'), ('pipe'), ('colon')) p(preset)",
}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("sink", WRITTEN)
def test_rows_survive(spark, request, tables, sink):
    tables_dir = request.getfixturevalue(tables)
    assert_same(getattr(roundtrips, sink)(spark, tables_dir), tables_dir, WRITTEN[sink])


def test_copies_of_one_result_agree(spark, odd):
    copies = {}
    for row in roundtrips.sink_multi(spark, odd).collect():
        copies.setdefault(row.sink, Counter())[tuple(norm(v) for v in row[1:])] += 1
    assert copies["csv"] == copies["json"] == copies["parquet"] and max(copies["csv"].values()) == 1
    _, rows = duckdb_rows(odd, "SELECT record_id, employee_id, name, email, department FROM employee_raw")
    assert Counter(row[1:] for row in copies["csv"]) == Counter(rows)


def test_delimited_files_are_compressed(spark, tmp_dir):
    write_sink(spark.range(1000).selectExpr("repeat('a', 100) AS text"), roundtrips.lossless_csv_sink(f"{tmp_dir}/t"))
    assert 0 < sum(path.stat().st_size for path in Path(f"{tmp_dir}/t").glob("part-*")) < 10_000
