"""Configured jobs that show the runner's own behaviours on the delivery and HR tables.

Each builds a job dict, as a user would write it, and runs it through
:mod:`conflux.plans.jobs`: SQL steps that see the source as ``df``, chains
of named steps, filter and map steps, previews, and the three callbacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators.profile import preview
from conflux.options import resolve_connections_table
from conflux.plans.jobs import build_job, run_job
from conflux.session import read_table, scratch_path, table_path
from conflux.sinks.writers import read_back


def parquet_source(tables_dir: str, table: str, name: str | None = None) -> dict:
    """A Parquet source for one table of the folder, optionally named."""
    src = {"type": "parquet", "options": {"path": table_path(tables_dir, table)}}
    if name:
        src["name"] = name
    return src


# ----------------------------------------------------------------- SQL steps

RECORDS_PER_FILE_SQL = (
    "select file_id, count(*) as records, count(distinct employee_id) as ids from df group by file_id"
)

IT_RECORDS_PER_FILE_STEPS = [
    {"name": "distinct_rows", "sql": "select distinct * from df"},
    {"name": "it_rows", "sql": "select * from distinct_rows where department = 'IT'"},
    {"name": "per_file", "sql": "select file_id, count(*) as it_records from it_rows group by file_id"},
]

RECORDS_PER_FILE_DUCKDB_SQL = RECORDS_PER_FILE_SQL.replace("from df", "from employee_raw")

IT_RECORDS_PER_FILE_DUCKDB_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM employee_raw),
it_rows AS (SELECT * FROM distinct_rows WHERE department = 'IT')
SELECT file_id, count(*) AS it_records FROM it_rows GROUP BY file_id
"""


def step_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One named step over the source, visible as df."""
    job = {"source": parquet_source(tables_dir, "employee_raw"), "transformations": [{"name": "by_file", "sql": RECORDS_PER_FILE_SQL}]}
    return build_job(spark, job, "records_per_file").output


def step_sql_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three named steps in order; each reads earlier ones by name; no action in between."""
    job = {"source": parquet_source(tables_dir, "employee_raw"), "transformations": list(IT_RECORDS_PER_FILE_STEPS)}
    return build_job(spark, job, "it_records_per_file").output


# ------------------------------------------------------- filter and map steps

CSV_WITH_HEADER_CONDITION = "format = 'csv' and header"
ARRIVAL_COLUMNS = {"arrival_day": "to_date(arrived_at)", "file_name": "lower(file_name)"}

CSV_WITH_HEADER_DUCKDB_SQL = "SELECT * FROM landing_files WHERE format = 'csv' AND header"
ARRIVAL_COLUMNS_DUCKDB_SQL = (
    "SELECT file_id, lower(file_name) AS file_name, format, preset, header, arrived_at, source_system, "
    "CAST(arrived_at AS DATE) AS arrival_day FROM landing_files"
)


def step_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the CSV deliveries that have a header line, with a filter step."""
    job = {
        "source": parquet_source(tables_dir, "landing_files"),
        "transformations": [{"name": "csv_with_header", "type": "filter", "condition": CSV_WITH_HEADER_CONDITION}],
    }
    return build_job(spark, job, "csv_with_header").output


def step_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the arrival day and lower-case the file name, with a map step."""
    job = {
        "source": parquet_source(tables_dir, "landing_files"),
        "transformations": [{"name": "arrival", "type": "map", "columns": dict(ARRIVAL_COLUMNS)}],
    }
    return build_job(spark, job, "arrival").output


# ------------------------------------------------------------------- preview

FIRST_RECORDS_DUCKDB_SQL = "SELECT * FROM employee_raw ORDER BY record_id, file_id, line_no LIMIT 20"


def step_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` records by record_id, file_id, line_no (a top-k, not a full sort)."""
    job = {"source": parquet_source(tables_dir, "employee_raw")}
    built = build_job(spark, job, "preview")
    return preview(built.output, n, ["record_id", "file_id", "line_no"])


# ----------------------------------------------------------------- callbacks


def distinct_records(ctx, source=None) -> DataFrame:
    """Extract callback: the configured source with re-sent copies removed."""
    return read_table(ctx.spark, ctx.shared_context["tables_dir"], source["table"]).distinct()


RECORDS_PER_DEPARTMENT_SQL = "select department, count(*) as records from df group by department"
RECORDS_PER_DEPARTMENT_DUCKDB_SQL = (
    "SELECT department, count(*) AS records FROM (SELECT DISTINCT * FROM employee_raw) GROUP BY department"
)


def callback_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct records per department; the source comes from an extract callback."""
    job = {
        "source": {"type": "callback", "table": "employee_raw"},
        "extract_callback": distinct_records,
        "transformations": [{"name": "per_department", "sql": RECORDS_PER_DEPARTMENT_SQL}],
    }
    return build_job(spark, job, "records_per_department", shared_context={"tables_dir": tables_dir}).output


def deliveries_per_system(ctx, transformations=None) -> DataFrame:
    """Transform callback: deliveries and latest arrival per source system."""
    return ctx.df.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("arrived_at").alias("last_arrival")
    )


DELIVERIES_PER_SYSTEM_DUCKDB_SQL = (
    "SELECT source_system, count(*) AS deliveries, max(arrived_at) AS last_arrival FROM landing_files GROUP BY 1"
)


def callback_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured steps are ignored because a transform callback is set; result written and read back."""
    sink = {"name": "per_system", "type": "parquet", "options": {"path": scratch_path(spark, "per-system")}}
    job = {
        "source": parquet_source(tables_dir, "landing_files"),
        "transformations": [{"name": "nothing", "sql": "select * from df where false"}],
        "transform_callback": deliveries_per_system,
        "sink": sink,
    }
    run_job(spark, job, "deliveries_per_system")
    return read_back(spark, sink)


def archive_parquet(ctx, sink=None) -> None:
    """Load callback: archive the step result as Parquet."""
    ctx.df.write.parquet(ctx.shared_context["archive_parquet"])


def archive_json(ctx, sink=None) -> None:
    """Load callback: archive the step result as JSON Lines, microseconds kept."""
    ctx.df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(ctx.shared_context["archive_json"])


HR_DELIVERIES_SQL = "select file_id, file_name, arrived_at from df where source_system = 'hr_export'"
HR_DELIVERIES_TWICE_DUCKDB_SQL = """
SELECT c.callback, file_id, file_name, arrived_at
FROM landing_files, (VALUES ('archive_parquet'), ('archive_json')) c(callback)
WHERE source_system = 'hr_export'
"""


def callback_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two load callbacks each archive the same step result; both copies read back, tagged."""
    shared = {"archive_parquet": scratch_path(spark, "archive-parquet"), "archive_json": scratch_path(spark, "archive-json")}
    job = {
        "source": parquet_source(tables_dir, "landing_files"),
        "transformations": [{"name": "hr_deliveries", "sql": HR_DELIVERIES_SQL}],
        "load_callback": [archive_parquet, archive_json],
    }
    run = run_job(spark, job, "archive_hr_deliveries", shared_context=shared)
    schema = run.output.schema
    a = spark.read.parquet(shared["archive_parquet"]).select(F.lit("archive_parquet").alias("callback"), "*")
    b = (
        spark.read.schema(schema)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(shared["archive_json"])
        .select(F.lit("archive_json").alias("callback"), "*")
    )
    return a.unionByName(b)


# ------------------------------------------------------------- connections

CONNECTIONS_DUCKDB_SQL = """
WITH v AS (
  SELECT conn_name, url, driver,
    CASE WHEN lower(trim(database_type)) = 'postgresql' THEN 'postgres' ELSE lower(trim(database_type)) END AS vendor,
    CASE WHEN url LIKE 'jdbc:postgresql:%' THEN 'postgres' WHEN url LIKE 'jdbc:sqlserver:%' THEN 'mssql'
         WHEN url LIKE 'jdbc:jtds:sybase:%' THEN 'sybase'
         WHEN url LIKE 'jdbc:%' THEN nullif(regexp_extract(url, '^jdbc:([^:]*):', 1), '') END AS url_vendor
  FROM sink_connections
)
SELECT conn_name, vendor, url_vendor,
  coalesce(driver, CASE vendor WHEN 'postgres' THEN 'org.postgresql.Driver'
    WHEN 'mysql' THEN 'com.mysql.cj.jdbc.Driver' WHEN 'mariadb' THEN 'com.mysql.cj.jdbc.Driver'
    WHEN 'mssql' THEN 'com.microsoft.sqlserver.jdbc.SQLServerDriver' WHEN 'oracle' THEN 'oracle.jdbc.OracleDriver'
    WHEN 'derby' THEN 'org.apache.derby.jdbc.EmbeddedDriver' END) AS driver,
  url IS NOT NULL AND coalesce(url_vendor <> 'mariadb', true)
    AND (coalesce(url_vendor = vendor, false) OR (vendor = 'mariadb' AND coalesce(url_vendor = 'mysql', false))) AS usable
FROM v
"""


def sink_jdbc_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor, URL vendor, driver and usability of every named connection; no secrets."""
    return resolve_connections_table(read_table(spark, tables_dir, "sink_connections"))
