"""Jobs over the delivery manifest ``landing_files`` and the landed lines and records.

``landing_files`` has one row per delivered file; a path can be delivered
twice. Lines of customer extracts (``customer_lines``), customer API change
files (``customer_json_lines``) and HR export records (``employee_raw``) point
back to their delivery by ``file_id``. Per-file work is always aggregated
per ``file_id`` first (partial aggregation before any shuffle), so a very
large delivery never lands in one task, and only one row per delivery meets
the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions import paths as P
from conflux.operators.asof import asof_latest
from conflux.session import read_table
from conflux.workloads.common import sql_over_tables

LINE_TABLES = ("customer_lines", "customer_json_lines")


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------ path functions


def delivery_paths(landing: DataFrame) -> DataFrame:
    """Base name, extension, path date, arrival month and days late per delivery."""
    name, arrived = F.col("file_name"), F.col("arrived_at")
    return landing.select(
        "file_id",
        P.base_name(name).alias("base_name"),
        P.extension(name).alias("ext"),
        P.path_date(name).alias("path_date"),
        F.trunc(arrived, "month").alias("arrival_month"),
        P.days_late(name, arrived).alias("days_late"),
    )


def sql_scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base name, extension, path date, arrival month and days late per delivery."""
    return delivery_paths(_t(spark, tables_dir, "landing_files"))


def late_deliveries(spark: SparkSession, tables_dir: str, max_days: int = 1) -> DataFrame:
    """Deliveries that arrived more than ``max_days`` after the date in their path."""
    landing = _t(spark, tables_dir, "landing_files")
    late = P.days_late(F.col("file_name"), F.col("arrived_at"))
    return landing.select(
        "file_id", "source_system", P.path_date(F.col("file_name")).alias("path_date"), "arrived_at", late.alias("days_late")
    ).filter(F.col("days_late") > max_days)


# ------------------------------------------------------------- reconcile


def lines_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and blank lines per file_id over the three landed tables, aggregated per table first."""
    parts = []
    for name in LINE_TABLES:
        t = _t(spark, tables_dir, name)
        blank = F.btrim(F.col("line"), F.lit(" \r")) == F.lit("")
        parts.append(t.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(blank, 1)).alias("blank")))
    emp = _t(spark, tables_dir, "employee_raw")
    parts.append(emp.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.lit(0).cast("bigint").alias("blank")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("file_id").agg(F.sum("lines").alias("lines"), F.sum("blank").alias("blank"))


def landing_file_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines present, blank lines and whether anything arrived."""
    landing = _t(spark, tables_dir, "landing_files")
    counts = lines_per_delivery(spark, tables_dir)
    joined = landing.select("file_id", "source_system").join(counts, "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        "source_system",
        lines.alias("lines"),
        F.coalesce(F.col("blank"), F.lit(0)).cast("bigint").alias("blank"),
        F.when(lines == 0, F.lit("empty")).otherwise(F.lit("present")).alias("status"),
    )


# -------------------------------------------------------- re-delivered files


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once, and whether every delivery carries the same content.

    Exact, by aggregation only: every distinct (path, line_no, line) must be
    present in all deliveries of the path, and every distinct employee row
    (apart from file_id) must occur equally often in each delivery.
    """
    landing = _t(spark, tables_dir, "landing_files")
    paths = landing.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("arrived_at", "file_id")).getField("file_id").alias("first_file_id"),
        F.max(F.struct("arrived_at", "file_id")).getField("file_id").alias("last_file_id"),
    ).filter(F.col("deliveries") > 1)
    members = landing.select("file_id", "file_name").join(paths.select("file_name", "deliveries"), "file_name")

    line_parts = []
    for i, name in enumerate(LINE_TABLES):
        line_parts.append(_t(spark, tables_dir, name).select("file_id", F.lit(i).alias("src"), "line_no", "line"))
    lines = line_parts[0].unionByName(line_parts[1])
    line_groups = (
        lines.join(members, "file_id")
        .groupBy("file_name", "src", "line_no", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.first("deliveries").alias("deliveries"))
    )
    bad_lines = line_groups.filter(F.col("n") != F.col("deliveries")).select("file_name")

    emp = _t(spark, tables_dir, "employee_raw")
    row_cols = [c for c in emp.columns if c != "file_id"]
    per_file = emp.join(members, "file_id").groupBy("file_name", "file_id", *row_cols).agg(
        F.count(F.lit(1)).alias("cnt"), F.first("deliveries").alias("deliveries")
    )
    per_row = per_file.groupBy("file_name", *row_cols).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("cnt").alias("lo"),
        F.max("cnt").alias("hi"),
        F.first("deliveries").alias("deliveries"),
    )
    bad_rows = per_row.filter((F.col("files") != F.col("deliveries")) | (F.col("lo") != F.col("hi"))).select("file_name")
    bad = bad_lines.unionByName(bad_rows).distinct().withColumn("differs", F.lit(True))
    return paths.join(bad, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_file_id",
        "last_file_id",
        F.coalesce(~F.col("differs"), F.lit(True)).alias("same_content"),
    )


# ----------------------------------------------------------- SQL conformance

# Deliveries from CRM extracts and HR exports that arrived in March 2026 as .csv files.
MARCH_CSV_DELIVERIES_SQL = """
SELECT file_id, CASE WHEN header THEN 'with_header' ELSE 'no_header' END AS kind
FROM landing_files
WHERE source_system IN ('crm_extract', 'hr_export')
  AND arrived_at BETWEEN TIMESTAMP_NTZ '2026-03-01 00:00:00' AND TIMESTAMP_NTZ '2026-03-31 23:59:59.999999'
  AND file_name LIKE '%.csv'
"""

MARCH_CSV_DELIVERIES_DUCKDB_SQL = """
SELECT file_id, CASE WHEN header THEN 'with_header' ELSE 'no_header' END AS kind
FROM landing_files
WHERE source_system IN ('crm_extract', 'hr_export')
  AND arrived_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59.999999'
  AND file_name LIKE '%.csv'
"""

# Deliveries having lines but no empty line; the lines are reduced to distinct file_ids first.
DELIVERIES_WITHOUT_EMPTY_LINES_SQL = """
WITH present AS (SELECT DISTINCT file_id FROM customer_lines),
     with_empty AS (SELECT DISTINCT file_id FROM customer_lines WHERE line = '')
SELECT l.file_id FROM landing_files l
WHERE EXISTS (SELECT 1 FROM present p WHERE p.file_id = l.file_id)
  AND NOT EXISTS (SELECT 1 FROM with_empty w WHERE w.file_id = l.file_id)
"""

# Delivery ids with content, known to the manifest, that do not repeat an earlier path.
FIRST_DELIVERIES_WITH_CONTENT_SQL = """
((SELECT file_id FROM customer_lines
  UNION SELECT file_id FROM customer_json_lines
  UNION SELECT file_id FROM employee_raw)
 INTERSECT SELECT file_id FROM landing_files)
EXCEPT
SELECT l.file_id FROM landing_files l
WHERE EXISTS (SELECT 1 FROM landing_files e WHERE e.file_name = l.file_name AND e.file_id < l.file_id)
"""

# Employee records with their delivery, matched to departments; unmatched departments once each.
# A department is one key for a large share of rows, so instead of a full outer join
# (which cannot split a hot key) the records take a left join and the unmatched
# departments come from an anti join against the distinct departments seen.
RECORDS_BY_DEPARTMENT_SQL = """
WITH matched AS (
  SELECT e.record_id, f.file_name, e.department
  FROM employee_raw e JOIN landing_files f ON e.file_id = f.file_id
)
SELECT m.record_id, m.file_name, d.dept_code, d.dept_name
FROM matched m LEFT JOIN departments d ON m.department = d.dept_code
UNION ALL
SELECT CAST(NULL AS BIGINT) AS record_id, CAST(NULL AS STRING) AS file_name, d.dept_code, d.dept_name
FROM departments d LEFT ANTI JOIN (SELECT DISTINCT department FROM matched) u ON u.department = d.dept_code
"""

RECORDS_BY_DEPARTMENT_DUCKDB_SQL = """
SELECT e.record_id, f.file_name, d.dept_code, d.dept_name
FROM employee_raw e JOIN landing_files f ON e.file_id = f.file_id
FULL OUTER JOIN departments d ON e.department = d.dept_code
"""

# Extract lines by preset and header flag with subtotals; lines are counted per delivery first.
# A missing header flag means no header, so a NULL in the result always marks a subtotal.
LINES_BY_PRESET_CUBE_SQL = """
WITH per_file AS (SELECT file_id, count(*) AS n FROM customer_lines GROUP BY file_id)
SELECT preset, header, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT f.preset, coalesce(f.header, false) AS header, p.n
      FROM per_file p JOIN landing_files f ON f.file_id = p.file_id)
GROUP BY CUBE (preset, header)
"""

LINES_BY_PRESET_CUBE_DUCKDB_SQL = """
SELECT preset, header, count(*) AS n
FROM (SELECT f.preset, coalesce(f.header, false) AS header
      FROM customer_lines c JOIN landing_files f ON f.file_id = c.file_id)
GROUP BY CUBE (preset, header)
"""

LATEST_EXPORT_BEFORE_CHANGE_DUCKDB_SQL = """
SELECT e.record_id, e.updated_at,
  (SELECT l.file_id FROM landing_files l
   WHERE l.source_system = 'hr_export' AND l.arrived_at <= e.updated_at
   ORDER BY l.arrived_at DESC, l.file_id DESC LIMIT 1) AS prev_file_id
FROM employee_raw e
"""

DELIVERY_PATHS_DUCKDB_SQL = """
WITH p AS (
  SELECT *, string_split(file_name, '/')[-1] AS base,
    regexp_extract(file_name, '(^|/)([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS found
  FROM landing_files
), d AS (
  SELECT *, CASE WHEN found <> '' THEN CAST(try_strptime(replace(found, '/', '-'), '%Y-%m-%d') AS DATE) END AS path_date FROM p
)
SELECT file_id, base AS base_name,
  CASE WHEN strpos(base, '.') > 0 THEN lower(string_split(base, '.')[-1]) END AS ext,
  path_date, CAST(date_trunc('month', arrived_at) AS DATE) AS arrival_month,
  CAST(CAST(arrived_at AS DATE) - path_date AS INTEGER) AS days_late
FROM d
"""

LATE_DELIVERIES_DUCKDB_SQL = f"""
WITH x AS ({DELIVERY_PATHS_DUCKDB_SQL})
SELECT x.file_id, l.source_system, x.path_date, l.arrived_at, x.days_late
FROM x JOIN landing_files l USING (file_id) WHERE x.days_late > 1
"""

LANDING_FILE_RECONCILE_DUCKDB_SQL = """
WITH lines AS (
  SELECT file_id, line FROM customer_lines UNION ALL SELECT file_id, line FROM customer_json_lines
), c AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE trim(line, ' ' || chr(13)) = '') AS blank
  FROM lines GROUP BY file_id
  UNION ALL SELECT file_id, count(*), 0 FROM employee_raw GROUP BY file_id
), s AS (SELECT file_id, sum(lines) AS lines, sum(blank) AS blank FROM c GROUP BY file_id)
SELECT l.file_id, l.source_system, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines,
  CAST(coalesce(s.blank, 0) AS BIGINT) AS blank,
  CASE WHEN coalesce(s.lines, 0) = 0 THEN 'empty' ELSE 'present' END AS status
FROM landing_files l LEFT JOIN s USING (file_id)
"""


def sql_project_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March CSV deliveries of CRM extracts and HR exports, with their header kind."""
    return sql_over_tables(spark, tables_dir, ["landing_files"], MARCH_CSV_DELIVERIES_SQL, "march_csv")


def sql_join_semi_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that have extract lines but no empty line."""
    return sql_over_tables(spark, tables_dir, ["landing_files", "customer_lines"], DELIVERIES_WITHOUT_EMPTY_LINES_SQL, "no_empty_lines")


def sql_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery ids with content, known to the manifest, that are not a repeat of an earlier path."""
    tables = ["landing_files", "customer_lines", "customer_json_lines", "employee_raw"]
    return sql_over_tables(spark, tables_dir, tables, FIRST_DELIVERIES_WITH_CONTENT_SQL, "first_deliveries")


def sql_join_equi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records with their delivery and department; departments without records once each."""
    tables = ["employee_raw", "landing_files", "departments"]
    return sql_over_tables(spark, tables_dir, tables, RECORDS_BY_DEPARTMENT_SQL, "records_by_department")


def sql_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines by delimiter preset and header flag, with subtotals."""
    return sql_over_tables(spark, tables_dir, ["customer_lines", "landing_files"], LINES_BY_PRESET_CUBE_SQL, "lines_cube")


def sql_join_theta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each employee change, the latest HR export delivery that arrived at or before it."""
    emp = _t(spark, tables_dir, "employee_raw").select("record_id", "updated_at")
    exports = _t(spark, tables_dir, "landing_files").filter(F.col("source_system") == "hr_export")
    return asof_latest(emp, "updated_at", exports, "arrived_at", "file_id", "prev_file_id")

REDELIVERED_FILES_DUCKDB_SQL = """
WITH d AS (SELECT file_name, count(*) AS deliveries FROM landing_files GROUP BY 1 HAVING count(*) > 1),
m AS (
  SELECT l.file_id, l.file_name, d.deliveries,
    row_number() OVER (PARTITION BY l.file_name ORDER BY l.arrived_at, l.file_id) AS up,
    row_number() OVER (PARTITION BY l.file_name ORDER BY l.arrived_at DESC, l.file_id DESC) AS down
  FROM landing_files l JOIN d USING (file_name)
),
sig AS (
  SELECT m.*,
    coalesce((SELECT string_agg(c.line_no || ':' || c.line, chr(10) ORDER BY c.line_no)
              FROM customer_lines c WHERE c.file_id = m.file_id), '') || '#' ||
    coalesce((SELECT string_agg(j.line_no || ':' || j.line, chr(10) ORDER BY j.line_no)
              FROM customer_json_lines j WHERE j.file_id = m.file_id), '') || '#' ||
    coalesce((SELECT string_agg(x.r, chr(10) ORDER BY x.r) FROM (
              SELECT CAST(ROW(e.record_id, e.line_no, e.loaded_at, e.updated_at, e.employee_id, e.name, e.email,
                              e.date_of_birth, e.salary, e.department, e.elected_benefits) AS VARCHAR) AS r
              FROM employee_raw e WHERE e.file_id = m.file_id) x), '') AS s
  FROM m
)
SELECT file_name, any_value(deliveries) AS deliveries,
  max(CASE WHEN up = 1 THEN file_id END) AS first_file_id,
  max(CASE WHEN down = 1 THEN file_id END) AS last_file_id,
  count(DISTINCT s) = 1 AS same_content
FROM sig GROUP BY file_name
"""


# ------------------------------------------------------------ data quality


def delivery_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery with content: line numbers present, the highest one, and how many are missing or repeated.

    A delivery should hold lines 1..n once each. Missing numbers point at a
    truncated or partly landed file; repeated ones at a file landed twice.
    Everything is aggregated per file_id (partial aggregation first).
    """
    parts = []
    for name in (*LINE_TABLES, "employee_raw"):
        parts.append(_t(spark, tables_dir, name).select("file_id", "line_no"))
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per_number = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_number.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_numbers"),
        F.max("line_no").alias("max_line_no"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
    )
    landing = _t(spark, tables_dir, "landing_files").select("file_id", "source_system")
    return landing.join(per_file, "file_id").select(
        "file_id",
        "source_system",
        "line_numbers",
        "max_line_no",
        (F.col("max_line_no") - F.col("line_numbers")).alias("missing_lines"),
        F.col("repeated_lines").cast("bigint").alias("repeated_lines"),
    )


DELIVERY_LINE_GAPS_DUCKDB_SQL = """
WITH lines AS (
  SELECT file_id, line_no FROM customer_lines UNION ALL SELECT file_id, line_no FROM customer_json_lines
  UNION ALL SELECT file_id, line_no FROM employee_raw
), per_file AS (
  SELECT file_id, count(DISTINCT line_no) AS line_numbers, max(line_no) AS max_line_no,
    count(*) - count(DISTINCT line_no) AS repeated_lines
  FROM lines GROUP BY file_id
)
SELECT l.file_id, l.source_system, p.line_numbers, p.max_line_no, p.max_line_no - p.line_numbers AS missing_lines,
  CAST(p.repeated_lines AS BIGINT) AS repeated_lines
FROM landing_files l JOIN per_file p USING (file_id)
"""
