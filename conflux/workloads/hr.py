"""HR export jobs over ``employee_raw``: record checks, current versions, copies, profiles.

``employee_raw`` holds one row per record line of an HR export, every field
still text. Re-sent records repeat the whole row, ``record_id`` included.
About a tenth of rows share one placeholder ``employee_id``, so every
per-id job here aggregates (partial aggregation before the shuffle) instead
of collecting an id's rows into one task, except the window query, whose
semantics need each id's rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from conflux.functions import validation as V
from conflux.session import read_table
from conflux.workloads.common import sql_over_tables

EMPLOYEE_TEXT_FIELDS = ("name", "email", "date_of_birth", "salary", "department", "elected_benefits")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employee_raw")


# ---------------------------------------------------------------- validation


def validate_employees(raw: DataFrame) -> DataFrame:
    """record_id, valid, errors and the seven typed fields (NULL on rejected rows)."""
    return V.validate(raw, V.EMPLOYEE, keep=["record_id"])


VALIDATION_COLUMNS = ["record_id", "valid", "errors", *V.EMPLOYEE.field_names]


def split_validated(checked: DataFrame):
    """(valid rows, rejects) of a check made with ``raw_prefix="raw_"``; rejects keep the raw values."""
    good = checked.filter(F.col("valid")).select(*VALIDATION_COLUMNS)
    bad = checked.filter(~F.col("valid")).select(*VALIDATION_COLUMNS, *[F.col(f"raw_{n}") for n in V.EMPLOYEE.field_names])
    return good, bad


def employee_validation(spark: SparkSession, tables_dir: str, valid_path: str | None = None,
                        rejects_path: str | None = None) -> DataFrame:
    """Every employee record checked against the employee contract.

    Valid typed rows go to one Parquet sink and rejects, with their raw
    values and errors, to another; the checked rows are persisted for the two
    writes. Returns every row read back from both sinks (valid plus rejected
    equals the rows read).
    """
    from pyspark import StorageLevel

    from conflux.session import scratch_path

    keep = ["record_id", "file_id", "line_no"]
    checked = V.check(_raw(spark, tables_dir), V.EMPLOYEE, keep=keep, raw_prefix="raw_")
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    valid_path = valid_path or scratch_path(spark, "employees-valid")
    rejects_path = rejects_path or scratch_path(spark, "employees-rejected")
    try:
        good, bad = split_validated(checked)
        good.write.parquet(valid_path)
        bad.write.parquet(rejects_path)
    finally:
        checked.unpersist()
    return spark.read.parquet(valid_path).select(*VALIDATION_COLUMNS).unionByName(
        spark.read.parquet(rejects_path).select(*VALIDATION_COLUMNS)
    )


def validate_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, double and boolean coercion with the names of fields present but not coercible."""
    raw = _raw(spark, tables_dir)
    typed = {
        "date_of_birth": V.parse_date(F.col("date_of_birth")),
        "salary": V.parse_double(F.col("salary")),
        "elected_benefits": V.parse_boolean(F.col("elected_benefits")),
    }
    errors = F.array_compact(
        F.array(*[F.when(F.col(n).isNotNull() & t.isNull(), F.lit(n)) for n, t in typed.items()])
    )
    return raw.select(
        "record_id",
        *[t.alias(n) for n, t in typed.items()],
        errors.alias("type_errors"),
    )


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of required fields that are NULL, in field order; ids have a default."""
    raw = _raw(spark, tables_dir)
    missing = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in EMPLOYEE_TEXT_FIELDS]))
    return raw.select("record_id", missing.alias("missing"))


def validate_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's email with whether it is a well-formed address (NULL stays NULL)."""
    raw = _raw(spark, tables_dir)
    return raw.select("record_id", "email", V.email_ok(F.col("email")).alias("email_ok"))


def validate_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's department with whether it is one of the fixed departments."""
    raw = _raw(spark, tables_dir)
    return raw.select("record_id", "department", V.enum_ok(F.col("department"), V.DEPARTMENTS).alias("dept_ok"))


def validate_uuid_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given ids checked as UUIDs; absent ids filled from the md5 of record_id."""
    raw = _raw(spark, tables_dir)
    given = F.col("employee_id")
    return raw.select(
        "record_id",
        given.alias("given"),
        F.coalesce(given, V.key_uuid(F.col("record_id"))).alias("employee_id"),
        F.when(given.isNull(), F.lit(True)).otherwise(V.uuid_ok(given)).alias("uuid_ok"),
    )


def valid_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked records that are valid."""
    return validate_employees(_raw(spark, tables_dir)).filter(F.col("valid"))


def records_to_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid record packed into one struct, in the contract's field order."""
    valid = valid_employee_records(spark, tables_dir)
    return valid.select("record_id", V.to_struct(valid, V.EMPLOYEE, "record"))


def employee_records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid record as a compact and an indented JSON object, NULL fields included."""
    valid = valid_employee_records(spark, tables_dir)
    return valid.select(
        "record_id",
        V.to_json(V.EMPLOYEE).alias("json"),
        V.to_json(V.EMPLOYEE, pretty=True).alias("pretty"),
    )


def employee_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing per (field, code) and their share of all rows.

    Every input row contributes exactly one exploded row with ``pos`` 0 or
    NULL, so the total row count falls out of the same aggregate; the final
    window runs over a handful of (field, code) groups only.
    """
    checked = validate_employees(_raw(spark, tables_dir))
    exploded = checked.select(F.posexplode_outer("errors").alias("pos", "err"))
    grouped = exploded.groupBy(F.col("err.field").alias("field"), F.col("err.code").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.lit(1))).alias("firsts"),
    )
    total = F.sum("firsts").over(Window.partitionBy())
    return (
        grouped.withColumn("total", total)
        .filter(F.col("field").isNotNull())
        .select("field", "code", "rows", (F.col("rows") / F.col("total")).alias("share"))
    )


# ------------------------------------------------------------ ids and copies


def uuid_rows(raw: DataFrame) -> DataFrame:
    """Rows whose employee_id is a UUID in any hex case, the id lower-cased."""
    return raw.filter(V.uuid_ok(F.col("employee_id"))).withColumn("employee_id", F.lower("employee_id"))


def employee_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per employee id, with the number of distinct records of the id.

    The latest record is the greatest of (updated_at present, updated_at,
    loaded_at, record_id) per id, taken by one aggregate, so a placeholder id
    carried by a large share of rows is combined map-side.
    """
    rows = uuid_rows(_raw(spark, tables_dir))
    best = F.max(
        F.struct(
            F.col("updated_at").isNotNull().alias("has_update"),
            F.col("updated_at"),
            F.col("loaded_at"),
            F.col("record_id"),
            F.col("name"),
            F.col("department"),
            F.col("salary"),
        )
    )
    return rows.groupBy("employee_id").agg(best.alias("best"), F.count_distinct("record_id").alias("versions")).select(
        "employee_id",
        F.col("best.record_id").alias("record_id"),
        F.col("best.name").alias("name"),
        F.col("best.department").alias("department"),
        F.col("best.salary").alias("salary"),
        F.col("best.updated_at").alias("updated_at"),
        "versions",
    )


def employee_resent_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_ids occurring more than once, with their number of rows."""
    raw = _raw(spark, tables_dir)
    return raw.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def shared_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UUIDs carried by more than one distinct (trimmed, lower-cased) email."""
    rows = uuid_rows(_raw(spark, tables_dir)).filter(F.col("email").isNotNull())
    email = F.lower(F.trim(F.col("email")))
    return (
        rows.groupBy("employee_id")
        .agg(F.count_distinct(email).alias("emails"), F.count_distinct("record_id").alias("records"))
        .filter(F.col("emails") > 1)
    )


# ------------------------------------------------------------------ profile


def column_profile(df: DataFrame, rsd: float = 0.02, buckets: int = 64) -> DataFrame:
    """Per column: rows, nulls, empties, approximate distinct count and text lengths.

    Each row is unpivoted into one ``(position, value as text)`` pair per
    column. Values are split by a hash of their text into ``buckets``
    disjoint buckets, so the number of distinct values of a column is the
    sum over its buckets: one small HyperLogLog++ sketch (relative error
    ``rsd``) per (column, bucket) keeps the final merge spread over many
    tasks, and the summed estimate is about ``rsd / sqrt(buckets)`` off.
    Every aggregate is partial per task first. Text lengths count code
    points; empties count text that is empty after trimming spaces.
    """
    fields = df.schema.fields
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.col(f"`{f.name}`").cast("string").alias("value"),
                        F.lit(f.dataType.simpleString() == "string").alias("is_text"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    text = F.when(F.col("is_text"), F.col("value"))
    per_bucket = pairs.groupBy("position", F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.trim(text) == F.lit(""), 1)).alias("empties"),
        F.approx_count_distinct("value", rsd).alias("distinct_approx"),
        F.min(F.char_length(text)).alias("min_len"),
        F.max(F.char_length(text)).alias("max_len"),
    )
    stats = per_bucket.groupBy("position").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "nulls", "empties", "distinct_approx")],
        F.min("min_len").alias("min_len"),
        F.max("max_len").alias("max_len"),
    )
    # Every column has its row, also in an empty table.
    columns = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "position int, column_name string")
    counts = ["rows", "nulls", "empties", "distinct_approx"]
    return columns.join(stats, "position", "left").fillna(0, counts).orderBy("position").select(
        "column_name", *counts, "min_len", "max_len"
    )


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every employee_raw column."""
    return column_profile(_raw(spark, tables_dir))


# ------------------------------------------------- SQL steps over employee_raw

# Ten records with the longest names, by code points, ties by record_id.
LONGEST_NAMES_SQL = """
SELECT record_id, name, CAST(char_length(name) AS INT) AS n_chars
FROM employee_raw
WHERE name IS NOT NULL
ORDER BY n_chars DESC, record_id
LIMIT 10
"""

# Distinct records of a valid department whose salary is the department's highest.
TOP_SALARY_PER_DEPARTMENT_SQL = r"""
WITH v AS (
  SELECT DISTINCT record_id, department, CAST(trim(salary) AS DOUBLE) AS amount
  FROM employee_raw
  WHERE department IN ('HR', 'SALES', 'IT', 'ENGINEERING')
    AND trim(salary) RLIKE r'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z'
)
SELECT record_id, department, amount
FROM v a
WHERE amount = (SELECT max(amount) FROM v b WHERE b.department = a.department)
"""

TOP_SALARY_PER_DEPARTMENT_DUCKDB_SQL = """
WITH v AS (
  SELECT DISTINCT record_id, department, CAST(trim(salary) AS DOUBLE) AS amount
  FROM employee_raw
  WHERE department IN ('HR', 'SALES', 'IT', 'ENGINEERING')
    AND regexp_full_match(trim(salary), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT record_id, department, amount
FROM v a
WHERE amount = (SELECT max(amount) FROM v b WHERE b.department = a.department)
"""

# Row number, previous salary and id size over each employee id's records by change time.
ID_HISTORY_WINDOW_SQL = """
SELECT record_id, employee_id,
       CAST(row_number() OVER w AS BIGINT) AS rn,
       lag(salary) OVER w AS prev_salary,
       count(*) OVER (PARTITION BY employee_id) AS n_in_id
FROM employee_raw
WHERE employee_id IS NOT NULL
WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at ASC NULLS FIRST, record_id)
"""

# Records, distinct ids, distinct records and last load per department text.
DEPARTMENT_TOTALS_SQL = """
SELECT department, count(*) AS records, count(DISTINCT employee_id) AS ids,
       count(DISTINCT record_id) AS records_once, max(loaded_at) AS last_loaded
FROM employee_raw
GROUP BY department
HAVING count(*) > 10
"""


def sql_sort_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten records with the longest names."""
    return sql_over_tables(spark, tables_dir, ["employee_raw"], LONGEST_NAMES_SQL, "longest_names")


def sql_subquery_cte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose salary is the highest of their department."""
    return sql_over_tables(spark, tables_dir, ["employee_raw"], TOP_SALARY_PER_DEPARTMENT_SQL, "top_salary")


# Record ids per slice among changes without a time, and where those slices start (before any hour).
ID_BLOCK = 100_000
NO_TIME_SLICES = -(1 << 60)


def sql_window(spark: SparkSession, tables_dir: str, slice_unit: str = "MINUTE") -> DataFrame:
    """Row number, previous salary and id size per employee id by change time.

    Same result as ``ID_HISTORY_WINDOW_SQL``, computed so that an id carried
    by a large share of rows is split over several tasks.
    """
    from conflux.operators.ranking import ordered_positions

    rows = _raw(spark, tables_dir).filter(F.col("employee_id").isNotNull()).select("record_id", "employee_id", "updated_at", "salary")
    # Slices follow the ordering: minutes since 1970 of the change; rows without a change time come
    # first, in blocks of record ids.
    times = F.timestamp_diff(slice_unit, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("updated_at"))
    split_by = [F.coalesce(times, F.lit(NO_TIME_SLICES) + F.floor(F.col("record_id") / F.lit(ID_BLOCK)))]
    out = ordered_positions(rows, "employee_id", ["updated_at", "record_id"], "salary", split_by,
                            rn="rn", prev="prev_salary", size="n_in_id")
    return out.select("record_id", "employee_id", "rn", "prev_salary", "n_in_id")


def sql_window_single_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same result with Spark's window operator: one task per employee id."""
    return sql_over_tables(spark, tables_dir, ["employee_raw"], ID_HISTORY_WINDOW_SQL, "id_history")


def sql_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct ids, distinct records and last load per department text."""
    return sql_over_tables(spark, tables_dir, ["employee_raw"], DEPARTMENT_TOTALS_SQL, "department_totals")


# ------------------------------------------- cross-check SQL (DuckDB dialect)
# Independent statements of what the jobs above return, used by the tests.

_DUCKDB_UUID = "regexp_full_match(employee_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')"
_DUCKDB_KEY_UUID = (
    "(substr(md5(CAST(record_id AS VARCHAR)), 1, 8) || '-' || substr(md5(CAST(record_id AS VARCHAR)), 9, 4) || '-' || "
    "substr(md5(CAST(record_id AS VARCHAR)), 13, 4) || '-' || substr(md5(CAST(record_id AS VARCHAR)), 17, 4) || '-' || "
    "substr(md5(CAST(record_id AS VARCHAR)), 21, 12))"
)
_DUCKDB_TYPED = f"""
SELECT *,
  CASE WHEN regexp_full_match(date_of_birth, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS t_dob,
  CASE WHEN regexp_full_match(trim(salary), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         OR regexp_full_match(lower(trim(salary)), '(nan|[+-]?infinity)')
       THEN TRY_CAST(trim(salary) AS DOUBLE) END AS t_salary,
  CASE WHEN lower(trim(elected_benefits)) IN ('true', 't', 'yes', 'y', '1') THEN true
       WHEN lower(trim(elected_benefits)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS t_benefits,
  regexp_full_match(email, '[A-Za-z0-9_%+-]+([.][A-Za-z0-9_%+-]+)*@([A-Za-z0-9-]+[.])+[A-Za-z]{{2,}}') AS email_ok,
  {_DUCKDB_UUID} AS id_ok
FROM employee_raw
"""

EMPLOYEE_VALIDATION_DUCKDB_SQL = f"""
WITH t AS ({_DUCKDB_TYPED}),
e AS (
  SELECT *, list_filter([
    CASE WHEN employee_id IS NOT NULL AND NOT id_ok THEN {{'field': 'employee_id', 'code': 'uuid'}} END,
    CASE WHEN name IS NULL THEN {{'field': 'name', 'code': 'missing'}} END,
    CASE WHEN email IS NULL THEN {{'field': 'email', 'code': 'missing'}}
         WHEN NOT email_ok THEN {{'field': 'email', 'code': 'email'}} END,
    CASE WHEN date_of_birth IS NULL THEN {{'field': 'date_of_birth', 'code': 'missing'}}
         WHEN t_dob IS NULL THEN {{'field': 'date_of_birth', 'code': 'type'}} END,
    CASE WHEN salary IS NULL THEN {{'field': 'salary', 'code': 'missing'}}
         WHEN t_salary IS NULL THEN {{'field': 'salary', 'code': 'type'}} END,
    CASE WHEN department IS NULL THEN {{'field': 'department', 'code': 'missing'}}
         WHEN department NOT IN ('HR', 'SALES', 'IT', 'ENGINEERING') THEN {{'field': 'department', 'code': 'enum'}} END,
    CASE WHEN elected_benefits IS NULL THEN {{'field': 'elected_benefits', 'code': 'missing'}}
         WHEN t_benefits IS NULL THEN {{'field': 'elected_benefits', 'code': 'type'}} END
  ], lambda x: x IS NOT NULL) AS errors
  FROM t
)
SELECT record_id, len(errors) = 0 AS valid, errors,
  CASE WHEN len(errors) = 0 THEN coalesce(employee_id, {_DUCKDB_KEY_UUID}) END AS employee_id,
  CASE WHEN len(errors) = 0 THEN name END AS name,
  CASE WHEN len(errors) = 0 THEN email END AS email,
  CASE WHEN len(errors) = 0 THEN t_dob END AS date_of_birth,
  CASE WHEN len(errors) = 0 THEN t_salary END AS salary,
  CASE WHEN len(errors) = 0 THEN department END AS department,
  CASE WHEN len(errors) = 0 THEN t_benefits END AS elected_benefits
FROM e
"""

VALIDATE_TYPES_DUCKDB_SQL = f"""
WITH t AS ({_DUCKDB_TYPED})
SELECT record_id, t_dob AS date_of_birth, t_salary AS salary, t_benefits AS elected_benefits,
  list_filter([
    CASE WHEN date_of_birth IS NOT NULL AND t_dob IS NULL THEN 'date_of_birth' END,
    CASE WHEN salary IS NOT NULL AND t_salary IS NULL THEN 'salary' END,
    CASE WHEN elected_benefits IS NOT NULL AND t_benefits IS NULL THEN 'elected_benefits' END
  ], lambda x: x IS NOT NULL) AS type_errors
FROM t
"""

VALIDATE_REQUIRED_DUCKDB_SQL = """
SELECT record_id, list_filter([
  CASE WHEN name IS NULL THEN 'name' END, CASE WHEN email IS NULL THEN 'email' END,
  CASE WHEN date_of_birth IS NULL THEN 'date_of_birth' END, CASE WHEN salary IS NULL THEN 'salary' END,
  CASE WHEN department IS NULL THEN 'department' END,
  CASE WHEN elected_benefits IS NULL THEN 'elected_benefits' END], lambda x: x IS NOT NULL) AS missing
FROM employee_raw
"""

VALIDATE_EMAIL_DUCKDB_SQL = """
SELECT record_id, email,
  regexp_full_match(email, '[A-Za-z0-9_%+-]+([.][A-Za-z0-9_%+-]+)*@([A-Za-z0-9-]+[.])+[A-Za-z]{2,}') AS email_ok
FROM employee_raw
"""

VALIDATE_ENUM_DUCKDB_SQL = """
SELECT record_id, department, department IN ('HR', 'SALES', 'IT', 'ENGINEERING') AS dept_ok FROM employee_raw
"""

VALIDATE_UUID_DEFAULT_DUCKDB_SQL = f"""
SELECT record_id, employee_id AS given, coalesce(employee_id, {_DUCKDB_KEY_UUID}) AS employee_id,
  CASE WHEN employee_id IS NULL THEN true ELSE {_DUCKDB_UUID} END AS uuid_ok
FROM employee_raw
"""

EMPLOYEE_REJECT_SUMMARY_DUCKDB_SQL = f"""
WITH v AS ({EMPLOYEE_VALIDATION_DUCKDB_SQL}),
x AS (SELECT unnest(errors) AS err FROM v)
SELECT err.field AS field, err.code AS code, count(*) AS rows,
  count(*) / (SELECT count(*) FROM employee_raw) AS share
FROM x GROUP BY 1, 2
"""

EMPLOYEE_CURRENT_VERSION_DUCKDB_SQL = f"""
WITH v AS (SELECT * REPLACE (lower(employee_id) AS employee_id) FROM employee_raw WHERE {_DUCKDB_UUID}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id
           ORDER BY updated_at DESC NULLS LAST, loaded_at DESC, record_id DESC) AS rn
  FROM v
),
n AS (SELECT employee_id, count(DISTINCT record_id) AS versions FROM v GROUP BY 1)
SELECT r.employee_id, record_id, name, department, salary, updated_at, n.versions
FROM r JOIN n USING (employee_id) WHERE rn = 1
"""

EMPLOYEE_RESENT_COPIES_SQL = """
SELECT record_id, count(*) AS copies FROM employee_raw GROUP BY record_id HAVING count(*) > 1
"""

SHARED_ID_CONFLICTS_DUCKDB_SQL = f"""
SELECT lower(employee_id) AS employee_id, count(DISTINCT lower(trim(email))) AS emails,
  count(DISTINCT record_id) AS records
FROM employee_raw WHERE {_DUCKDB_UUID} AND email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT lower(trim(email))) > 1
"""

LONGEST_NAMES_DUCKDB_SQL = """
SELECT record_id, name, CAST(length(name) AS INTEGER) AS n_chars FROM employee_raw
WHERE name IS NOT NULL ORDER BY n_chars DESC, record_id LIMIT 10
"""

ID_HISTORY_WINDOW_DUCKDB_SQL = ID_HISTORY_WINDOW_SQL
DEPARTMENT_TOTALS_DUCKDB_SQL = DEPARTMENT_TOTALS_SQL


# ------------------------------------------------------- load with quarantine


def employee_load_with_quarantine(spark: SparkSession, tables_dir: str, valid_path: str | None = None,
                                  rejects_path: str | None = None, audit: dict | None = None) -> DataFrame:
    """Validate, write valid rows by department and rejects apart, and append reconciled audit rows.

    Validation is one projection; both writes read the same deterministic
    plan. The audit counts rows read, valid and rejected rows, and what each
    sink reads back, in one Spark job; read equals valid plus rejected and
    each sink equals its validate count.
    """
    from conflux.plans.audit import append_audit, audit_rows
    from conflux.session import scratch_path
    from conflux.sinks.writers import read_back, write_sink

    from pyspark import StorageLevel

    raw = _raw(spark, tables_dir)
    checked = V.check(raw, V.EMPLOYEE, keep=["record_id", "file_id", "line_no"], raw_prefix="raw_")
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    valid = V.valid_rows(checked, V.EMPLOYEE, keep=["record_id", "file_id", "line_no"])
    rejects = V.reject_rows(checked, V.EMPLOYEE, keep=["record_id", "file_id", "line_no"])
    valid_sink = {"name": "valid_parquet", "type": "parquet", "partition_by": ["department"],
                  "options": {"path": valid_path or scratch_path(spark, "employees-valid")}}
    rejects_sink = {"name": "rejects_json", "type": "json", "options": {"path": rejects_path or scratch_path(spark, "employees-rejected")}}
    write_sink(valid, valid_sink)
    write_sink(rejects, rejects_sink)
    rows = audit_rows(
        spark,
        "employee_load",
        [
            ("load", "employee_raw", raw),
            ("validate", "valid", checked.filter(F.col("valid"))),
            ("validate", "rejected", checked.filter(~F.col("valid"))),
            ("write", "valid_parquet", read_back(spark, valid_sink)),
            ("write", "rejects_json", read_back(spark, rejects_sink)),
        ],
    )
    audit = audit or {"name": "audit", "type": "parquet", "options": {"path": scratch_path(spark, "employee-audit")}}
    appended = append_audit(rows, audit)
    checked.unpersist()
    return appended.select("job", "stage", "name", "row_count")
