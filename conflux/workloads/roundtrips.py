"""Write a table through each kind of sink and return what reads back.

Every job here writes to a new location under the shared checkpoint folder
(or a new database / catalog table) and returns the rows read back from the
target, never the frame that was written, so a sink that silently writes
nothing shows up as missing rows.

Database sinks use an embedded, in-process Apache Derby database
(``jdbc:derby:memory:...``): it needs no server, but only the JVM that
created it can see it, so these jobs run in local mode only. Against a real
database the same sink configs take that database's URL and driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.options import LOSSLESS_CSV_OPTIONS
from conflux.plans.jobs import run_job
from conflux.session import read_table, scratch_path, table_path
from conflux.sinks.writers import read_back, write_sink

PRESETS = ("csv", "tsv", "pipe", "colon")

# Catalog tables this process created, so a rerun may replace its own tables and nothing else.
_OWN_TABLES: set = set()


def derby_url(database: str = "conflux") -> str:
    """URL of an in-process Derby database, created on first use."""
    return f"jdbc:derby:memory:{database};create=true"


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def new_table_name(prefix: str) -> str:
    """A table name that is new in this process."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a catalog database, stored under the shared checkpoint folder, if absent."""
    if not spark.catalog.databaseExists(database):
        location = scratch_path(spark, f"db-{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def mark_own_table(name: str) -> None:
    """Record that this process created catalog table ``name`` (so a rerun may replace it)."""
    _OWN_TABLES.add(name)


def replace_own_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table only if this process created it earlier."""
    if name in _OWN_TABLES and spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")


def save_catalog_table(spark: SparkSession, df: DataFrame, database: str, table: str, **sink_keys) -> dict:
    """Save ``df`` as ``database.table`` stored at a new path; returns the sink used."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    replace_own_table(spark, name)
    sink = {"name": table, "type": "hive", "database": database, "table": table,
            "options": {"path": scratch_path(spark, f"table-{table}")}, **sink_keys}
    write_sink(df, sink)
    mark_own_table(name)
    return sink


# ------------------------------------------------------------------ files


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer change lines written as Parquet and read back."""
    sink = {"type": "parquet", "options": {"path": scratch_path(spark, "sink-parquet")}}
    write_sink(read_table(spark, tables_dir, "customer_json_lines"), sink)
    return read_back(spark, sink)


def sink_orc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest written as ORC and read back."""
    sink = {"type": "orc", "options": {"path": scratch_path(spark, "sink-orc")}}
    write_sink(read_table(spark, tables_dir, "landing_files"), sink)
    return read_back(spark, sink)


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records written as JSON Lines and read back with their schema."""
    df = read_table(spark, tables_dir, "employee_raw")
    sink = {"type": "json", "options": {"path": scratch_path(spark, "sink-json")}}
    write_sink(df, sink)
    return read_back(spark, sink, schema=df.schema)


def lossless_csv_sink(path: str, preset: str = "csv") -> dict:
    """A delimited-text sink whose files read back exactly (NULL, empty text, spaces, newlines).

    Files are compressed. As values may hold newlines, one task reads a whole file in any case.
    """
    options = {"path": path, "header": "true", "compression": "gzip", **LOSSLESS_CSV_OPTIONS}
    return {"type": "csv", "preset": preset, "options": options}


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma CSV with a header; NULL, empty text, spaces, newlines and microseconds survive."""
    df = read_table(spark, tables_dir, "employee_raw")
    sink = lossless_csv_sink(scratch_path(spark, "sink-csv"))
    write_sink(df, sink)
    return read_back(spark, sink, schema=df.schema)


def sink_delimited_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table written once per delimiter preset and read back with it, tagged by preset."""
    df = read_table(spark, tables_dir, "employee_raw")
    parts = []
    for preset in PRESETS:
        sink = lossless_csv_sink(scratch_path(spark, f"sink-{preset}"), preset)
        write_sink(df, sink)
        parts.append(read_back(spark, sink, schema=df.schema).select(F.lit(preset).alias("preset"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sink_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written with the default mode, then appended with a sink-level mode: every row twice."""
    df = read_table(spark, tables_dir, "landing_files")
    path = scratch_path(spark, "sink-generic")
    write_sink(df, {"type": "parquet", "options": {"path": path}})
    write_sink(df, {"type": "parquet", "mode": "append", "options": {"path": path}})
    return read_back(spark, {"type": "parquet", "options": {"path": path}})


def sink_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result with a generated row_uid written to csv, json and parquet; three equal copies."""
    schema = "row_uid string, record_id bigint, employee_id string, name string, email string, department string"
    sinks = [
        {"name": "csv", **lossless_csv_sink(scratch_path(spark, "multi-csv"))},
        {"name": "json", "type": "json", "options": {"path": scratch_path(spark, "multi-json")}},
        {"name": "parquet", "type": "parquet", "options": {"path": scratch_path(spark, "multi-parquet")}},
    ]
    job = {
        "source": {"type": "parquet", "options": {"path": table_path(tables_dir, "employee_raw")}},
        "transformations": [
            {"name": "with_uid", "sql": "select uuid() as row_uid, record_id, employee_id, name, email, department from df"}
        ],
        "sink": sinks,
    }
    run_job(spark, job, "employee_copies")
    parts = [read_back(spark, s, schema=schema).select(F.lit(s["name"]).alias("sink"), "*") for s in sinks]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def folder_value(text: Column) -> Column:
    """``text`` as a partition value of its own: Spark puts empty text into the folder of NULL.

    Empty text becomes one underscore, and text of underscores alone gets one more, so no two values
    share a folder. The column itself stays in the files.
    """
    return F.when(text.rlike("^_*$"), F.concat(text, F.lit("_"))).otherwise(text)


def sink_partitioned(spark: SparkSession, tables_dir: str, value: str = "IT") -> DataFrame:
    """Parquet with one folder per department; reading one value skips every other folder."""
    df = read_table(spark, tables_dir, "employee_raw")
    keyed = df.withColumn("department_folder", folder_value(F.col("department")))
    sink = {"type": "parquet", "partition_by": ["department_folder"], "options": {"path": scratch_path(spark, "sink-partitioned")}}
    write_sink(keyed, sink)
    back = read_back(spark, sink, schema=keyed.schema)
    return back.filter(F.col("department_folder") == folder_value(F.lit(value))).select(*df.columns)


# ---------------------------------------------------------------- catalog


def sink_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records saved as catalog table hr.employee_raw_copy and read back by name."""
    df = read_table(spark, tables_dir, "employee_raw")
    save_catalog_table(spark, df, "hr", "employee_raw_copy")
    return spark.table("hr.employee_raw_copy")


def sink_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16 buckets by employee_id, sorted; grouping the saved table by the key needs no exchange."""
    df = read_table(spark, tables_dir, "employee_raw")
    save_catalog_table(
        spark, df, "hr", "employee_raw_bucketed",
        bucket_by=["employee_id"], num_buckets=16, sort_by=["employee_id", "updated_at"],
    )
    return spark.table("hr.employee_raw_bucketed").groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------- database


def jdbc_sink(table: str, *, batch_size: int = 1000, parallelism: int = 4) -> dict:
    """A sink into a new table of the in-process database, written in batches from several tasks."""
    return {
        "type": "jdbc",
        "url": derby_url(),
        "table": table,
        "batch_size": batch_size,
        "parallelism": parallelism,
        "options": {"driver": DERBY_DRIVER},
    }


def sink_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new database table written in batches from several partitions, read back."""
    df = read_table(spark, tables_dir, "employee_raw")
    sink = jdbc_sink(new_table_name("employee_raw")) | {"read_by": "record_id"}
    write_sink(df, sink)
    return read_back(spark, sink).select(*df.columns)
