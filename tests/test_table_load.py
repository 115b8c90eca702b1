"""Replacing a database table: repeated tasks, failed loads and repeated jobs. The rows are made up."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conflux.sinks.table_load import TableLoad
from conflux.sinks.writers import read_back, write_sink
from conflux.workloads import crm
from conflux.workloads.roundtrips import DERBY_DRIVER, derby_url


@pytest.fixture()
def sink():
    return {"type": "jdbc", "url": derby_url(f"load_{uuid.uuid4().hex[:8]}"), "table": "people", "options": {"driver": DERBY_DRIVER}}


def people(spark, n):
    return spark.range(0, n, 1, 4).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit(" Ann é "), "id")).alias("name"))


def stored(spark, sink):
    return Counter(map(tuple, read_back(spark, sink).collect()))


def test_tasks_that_committed_twice_count_once(spark, sink):
    write_sink(people(spark, 5), sink)
    load = TableLoad(spark, sink)
    load.add(people(spark, 100))
    load.add(people(spark, 100))  # as if every task had run again after its commit
    assert len(stored(spark, sink)) == 5
    load.publish(100)
    assert stored(spark, sink) == Counter(map(tuple, people(spark, 100).collect()))
    assert read_back(spark, sink).columns == ["id", "name"]


def test_failed_loads_leave_the_earlier_rows(spark, sink):
    replace = {**sink, "mode": "replace"}
    write_sink(people(spark, 5), replace)
    broken = people(spark, 50).withColumn("name", F.when(F.col("id") == 49, F.raise_error(F.lit("stop"))).otherwise(F.col("name")))
    with pytest.raises(Exception):
        write_sink(broken, replace)
    load = TableLoad(spark, sink)
    load.add(people(spark, 50))
    with pytest.raises(Exception, match="50 of 51 rows"):
        load.publish(51)
    assert len(stored(spark, sink)) == 5
    write_sink(people(spark, 0), replace)
    assert not stored(spark, sink)


def test_read_back_uses_ranges(spark, sink):
    write_sink(people(spark, 100), sink)
    ranged = read_back(spark, {**sink, "read_by": "id", "parallelism": 5})
    assert ranged.rdd.getNumPartitions() == 5 and ranged.count() == 100


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_customer_table_is_replaced_by_all_loaded_lines(spark, request, sink, tables):
    tables_dir = request.getfixturevalue(tables)
    manifest = crm.extract_manifest(spark, tables_dir).select("file_id", "preset", "header")
    typed = crm.typed_extract_lines(spark.read.parquet(f"{tables_dir}/customer_lines.parquet"), manifest)
    want = Counter(map(tuple, typed.filter("status = 'loaded'").select(*crm.CUSTOMER_FIELDS).collect()))
    for _ in range(2):
        assert Counter(map(tuple, crm.refresh_customer_table(spark, tables_dir, sink).collect())) == want
