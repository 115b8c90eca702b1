"""CRM customer jobs: delimited extracts and the JSON change feed.

Delimited extracts are landed as ``customer_lines`` (physical lines) with
their preset and header flag in ``landing_files``; API change files as
``customer_json_lines``. Jobs that report per line parse the line tables
directly (see :mod:`conflux.sources.delimited`), so each file keeps its own
preset and line numbers, all in one pass. Per-customer results take the
latest version with one aggregate, which is safe for a customer that
appears in many files. Where one parse feeds two sinks, the checked rows
are persisted (memory, then disk) for the two writes; a lost copy is
recomputed from the same deterministic plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions import json_fields as J
from conflux.functions import paths as P
from conflux.functions.once import with_column_once
from conflux.functions.validation import parse_date
from conflux.operators.latest import latest_per_key, merge_latest
from conflux.plans.audit import append_audit, audit_rows
from conflux.session import read_table, scratch_path
from conflux.sinks.parted_table import KeyedTable
from conflux.sinks.writers import materialise, read_back, write_sink
from conflux.sources.delimited import check_presets, parse_landed_lines

CUSTOMER_FIELDS = ["customer_id", "name", "email", "country", "segment", "balance", "signup_date", "active"]
TEXT_FIELDS = ["customer_id", "name", "email", "country", "segment"]

# A plain signed amount with dot decimals and at most two fraction digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]+([.][0-9]{1,2})?\z"

TYPED_COLUMNS = (
    "customer_id string, name string, email string, country string, segment string, "
    "balance decimal(18,2), signup_date date, active boolean"
)


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def extract_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimited CRM extract deliveries with their preset and header flag."""
    return _t(spark, tables_dir, "landing_files").filter(F.col("source_system") == "crm_extract")


def file_batches(rows: DataFrame) -> list[DataFrame]:
    """The rows in two batches of whole files: the lower half of the file ids, then the upper half."""
    middle = rows.agg(F.expr("(min(file_id) + max(file_id)) div 2")).first()[0]
    return [rows.filter(F.col("file_id") <= middle), rows.filter(F.col("file_id") > middle)]


# ------------------------------------------------------- delimited extracts


def typed_extract_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Data lines of every delivery, typed, with ``status`` loaded or rejected as in ``typed_customers``."""
    return typed_customers(parse_landed_lines(lines, manifest, CUSTOMER_FIELDS), [c for c in manifest.columns if c != "file_id"])


def typed_customers(parsed: DataFrame, carried: Sequence[str], faulty: Column | None = None) -> DataFrame:
    """Customer fields still in text, typed, with ``status`` loaded or rejected; ``carried`` columns stay.

    A row is rejected when ``faulty`` is true, when it has other than eight fields or when a non-empty
    field fails its type: balance a plain amount with at most two decimals,
    signup_date ``yyyy-MM-dd``, active true or false in any case. Empty
    fields are NULL and acceptable. Typed values are NULL on rejected rows.
    """
    balance = F.when(F.col("balance").rlike(AMOUNT_PATTERN), F.col("balance").try_cast("decimal(18,2)"))
    signup = parse_date(F.col("signup_date"))
    active_text = F.lower(F.col("active"))
    active = F.when(active_text == "true", F.lit(True)).when(active_text == "false", F.lit(False))
    typed = with_column_once(
        parsed, "__t", F.struct(balance.alias("balance"), signup.alias("signup_date"), active.alias("active"))
    )
    bad = (
        (F.lit(False) if faulty is None else faulty)
        | (F.col("n_fields") != 8)
        | (F.col("balance").isNotNull() & F.col("__t.balance").isNull())
        | (F.col("signup_date").isNotNull() & F.col("__t.signup_date").isNull())
        | (F.col("active").isNotNull() & F.col("__t.active").isNull())
    )
    typed = with_column_once(typed, "__loaded", ~bad)
    loaded = F.col("__loaded")
    return typed.select(
        "file_id",
        *carried,
        "line_no",
        "line",
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        *[F.when(loaded, F.col(c)).alias(c) for c in TEXT_FIELDS],
        F.when(loaded, F.col("__t.balance")).alias("balance"),
        F.when(loaded, F.col("__t.signup_date")).alias("signup_date"),
        F.when(loaded, F.col("__t.active")).alias("active"),
    )


def quarantine_extracts(spark: SparkSession, tables_dir: str, target: dict, rejects: dict) -> DataFrame:
    """Load typed extract lines to ``target`` and raw rejected lines to ``rejects``; return the status per line."""
    manifest = extract_manifest(spark, tables_dir).select("file_id", "preset", "header")
    check_presets(manifest)
    typed = typed_extract_lines(_t(spark, tables_dir, "customer_lines"), manifest).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_sink(typed.filter(F.col("status") == "loaded").select("file_id", "line_no", *CUSTOMER_FIELDS), target)
        write_sink(typed.filter(F.col("status") == "rejected").select("file_id", "line_no", "line"), rejects)
    finally:
        typed.unpersist()
    loaded = read_back(spark, target).select("file_id", "line_no", F.lit("loaded").alias("status"))
    rejected = read_back(spark, rejects).select("file_id", "line_no", F.lit("rejected").alias("status"))
    return loaded.unionByName(rejected)


def customer_files_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status per extract line, after loading typed lines and setting rejects aside."""
    target = {"name": "customers", "type": "parquet", "options": {"path": scratch_path(spark, "customers-loaded")}}
    rejects = {"name": "rejects", "type": "parquet", "options": {"path": scratch_path(spark, "customers-rejected")}}
    return quarantine_extracts(spark, tables_dir, target, rejects)


def extract_changes(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Loaded extract lines with a customer_id, with their delivery's arrival time; by default of all lines."""
    manifest = extract_manifest(spark, tables_dir).select("file_id", "preset", "header", "arrived_at")
    check_presets(manifest)
    typed = typed_extract_lines(_t(spark, tables_dir, "customer_lines") if lines is None else lines, manifest)
    return typed.filter((F.col("status") == "loaded") & F.col("customer_id").isNotNull())


SNAPSHOT_ORDER = ["arrived_at", "file_id", "line_no"]


def customer_snapshot(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Current customers: per customer_id the latest delivered line (arrival, then file, then line)."""
    cols = ["customer_id", *CUSTOMER_FIELDS[1:], "file_id", "arrived_at", "line_no"]
    return merge_latest(current, changes.select(*cols), "customer_id", SNAPSHOT_ORDER)


def customer_snapshot_from_extracts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the extracts, in batches of files, into the current table stored at ``path`` and read it back."""
    table = KeyedTable(spark, path or scratch_path(spark, "customer-current"), "customer_id")
    for lines in file_batches(_t(spark, tables_dir, "customer_lines")):
        table.merge(extract_changes(spark, tables_dir, lines), customer_snapshot)
    return table.read().select(*CUSTOMER_FIELDS, "file_id")


def refresh_customer_table(spark: SparkSession, tables_dir: str, sink: dict) -> DataFrame:
    """Replace the database table of ``sink`` by all loaded extract lines and read it back.

    Readers see the earlier table until the new one is complete; running again gives the same rows.
    """
    manifest = extract_manifest(spark, tables_dir).select("file_id", "preset", "header")
    check_presets(manifest)
    typed = typed_extract_lines(_t(spark, tables_dir, "customer_lines"), manifest)
    sink = {"read_by": "signup_date", **sink, "type": "jdbc", "mode": "replace"}
    write_sink(typed.filter(F.col("status") == "loaded").select(*CUSTOMER_FIELDS), sink)
    return read_back(spark, sink).select(*CUSTOMER_FIELDS)


def customer_extracts_to_lake(spark: SparkSession, tables_dir: str, audit: dict | None = None) -> DataFrame:
    """Loaded extract lines as Parquet partitioned by extract date; rejects apart; counts audited.

    A path delivered more than once is taken from its latest delivery only.
    """
    manifest = extract_manifest(spark, tables_dir)
    latest = latest_per_key(manifest.select("file_name", "arrived_at", "file_id"), "file_name", ["arrived_at", "file_id"])
    kept = manifest.join(latest.select("file_id"), "file_id", "left_semi").select(
        "file_id", "preset", "header", P.path_date(F.col("file_name")).alias("extract_date")
    )
    check_presets(kept)
    typed = typed_extract_lines(_t(spark, tables_dir, "customer_lines"), kept).persist(StorageLevel.MEMORY_AND_DISK)
    lake = {"name": "lake", "type": "parquet", "partition_by": ["extract_date"], "options": {"path": scratch_path(spark, "customer-lake")}}
    rejects = {"name": "rejects", "type": "json", "options": {"path": scratch_path(spark, "customer-lake-rejects")}}
    loaded = typed.filter(F.col("status") == "loaded").select("file_id", "extract_date", *CUSTOMER_FIELDS)
    write_sink(loaded, lake)
    write_sink(typed.filter(F.col("status") == "rejected").select("file_id", "line_no", "line"), rejects)
    back = read_back(spark, lake, schema="file_id bigint, " + TYPED_COLUMNS + ", extract_date date")
    audit = audit or {"name": "audit", "type": "parquet", "options": {"path": scratch_path(spark, "lake-audit")}}
    rows = audit_rows(
        spark,
        "customer_extracts_to_lake",
        [("read", "customer_lines", typed), ("load", "lake", back), ("reject", "rejects", read_back(spark, rejects))],
    )
    append_audit(rows, audit)
    typed.unpersist()
    return back.select("file_id", "extract_date", *CUSTOMER_FIELDS)


# --------------------------------------------------------------- JSON feed

JSON_TEXT_FIELDS = ["customer_id", "name", "email", "segment", "updated_at"]
ADDRESS_FIELDS = ["street", "city", "country"]
BLANK = r"^\s*\z"


def api_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File ids of the customer API deliveries."""
    return _t(spark, tables_dir, "landing_files").filter(F.col("source_system") == "crm_api").select("file_id")


def json_misfits(vv: Column) -> dict[str, Column]:
    """For each field of a change object, whether it has a value of the wrong kind.

    Schema: text for customer_id, name, email, segment and updated_at; an
    object of text street, city and country for address; an array of text
    for tags; a number fitting decimal(18,2) for balance; a boolean for
    active. Missing keys and nulls are acceptable; unknown keys are ignored.
    """
    kinds = {f: J.kind(vv, f"$.{f}") for f in (*JSON_TEXT_FIELDS, "address", "tags", "balance", "active")}
    misfits = {f: ~J.absent_or_null(kinds[f]) & (kinds[f] != F.lit(J.TEXT)) for f in JSON_TEXT_FIELDS}
    is_object = kinds["address"].startswith("OBJECT")
    address = ~J.absent_or_null(kinds["address"]) & ~is_object
    for f in ADDRESS_FIELDS:
        k = J.kind(vv, f"$.address.{f}")
        address = address | (is_object & ~J.absent_or_null(k) & (k != F.lit(J.TEXT)))
    fits = J.is_number_kind(kinds["balance"]) & J.get(vv, "$.balance", "decimal(18,2)").isNotNull()
    misfits |= {
        "address": address,
        "tags": ~J.absent_or_null(kinds["tags"]) & ~kinds["tags"].isin("ARRAY<STRING>", "ARRAY<VOID>"),
        "balance": ~J.absent_or_null(kinds["balance"]) & ~fits,
        "active": ~J.absent_or_null(kinds["active"]) & (kinds["active"] != F.lit("BOOLEAN")),
    }
    return misfits


def json_line_status(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``status``: rejected when not an object or when a field doesn't fit (``json_misfits``)."""
    staged = with_column_once(lines.filter(~F.col("line").rlike(BLANK)), "__v", J.parse_line(F.col("line")))
    bad = ~J.is_object(F.col("__v"))
    for misfit in json_misfits(F.col("__v")).values():
        bad = bad | misfit
    return staged.withColumn("status", F.when(bad, F.lit("rejected")).otherwise(F.lit("loaded")))


def faulty_json_lines(lines: DataFrame) -> DataFrame:
    """(file_line, fields, raw) of the numbered ``lines`` that the schema rejects.

    ``fields`` names those that don't fit, in the order of the schema; it is NULL if the line is no object.
    """
    staged = with_column_once(lines.filter(~F.col("line").rlike(BLANK)), "__v", J.parse_line(F.col("line")))
    misfits = json_misfits(F.col("__v"))
    order = ["customer_id", "name", "email", "segment", "address", "tags", "balance", "active", "updated_at"]
    named = F.array_compact(F.array(*[F.when(misfits[f], F.lit(f)) for f in order]))
    found = with_column_once(staged, "fields", F.when(J.is_object(F.col("__v")), named))
    return found.where("fields IS NULL OR size(fields) > 0").select(F.col("line_no").alias("file_line"), "fields", F.col("line").alias("raw"))


def typed_json_columns(v: Column) -> list:
    """The change object's fields, typed by the fixed schema."""
    return [
        J.get(v, "$.customer_id", "string").alias("customer_id"),
        J.get(v, "$.name", "string").alias("name"),
        J.get(v, "$.email", "string").alias("email"),
        F.struct(*[J.get(v, f"$.address.{f}", "string").alias(f) for f in ADDRESS_FIELDS]).alias("address"),
        J.get(v, "$.segment", "string").alias("segment"),
        J.get(v, "$.tags", "array<string>").alias("tags"),
        J.get(v, "$.balance", "decimal(18,2)").alias("balance"),
        J.get(v, "$.active", "boolean").alias("active"),
        J.get(v, "$.updated_at", "string").alias("updated_at"),
    ]


def customer_json_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change lines to the target, raw rejected lines to a reject sink; status per line.

    Each line is parsed once: the checked lines (status and typed fields in
    one projection) are persisted for the two writes, since filtering them
    directly would make Spark re-parse the JSON inside each filter.
    """
    lines = _t(spark, tables_dir, "customer_json_lines").join(api_manifest(spark, tables_dir), "file_id", "left_semi")
    checked = json_line_status(lines).select(
        "file_id", "line_no", "line", "status", *typed_json_columns(F.col("__v"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    target = {"name": "changes", "type": "parquet", "options": {"path": scratch_path(spark, "changes-loaded")}}
    rejects = {"name": "rejects", "type": "parquet", "options": {"path": scratch_path(spark, "changes-rejected")}}
    try:
        write_sink(checked.filter(F.col("status") == "loaded").drop("line", "status"), target)
        write_sink(checked.filter(F.col("status") == "rejected").select("file_id", "line_no", "line"), rejects)
    finally:
        checked.unpersist()
    loaded = read_back(spark, target).select("file_id", "line_no", F.lit("loaded").alias("status"))
    rejected = read_back(spark, rejects).select("file_id", "line_no", F.lit("rejected").alias("status"))
    return loaded.unionByName(rejected)


def api_customer_id(v: Column) -> Column:
    """customer_id text, or a JSON number written with at least 12 digits with leading zeros."""
    k = J.kind(v, "$.customer_id")
    as_text = J.get(v, "$.customer_id", "string")
    digits = J.get(v, "$.customer_id", "bigint").cast("string")
    as_number = F.lpad(digits, F.greatest(F.length(digits), F.lit(12)), F.lit("0"))
    return F.when(k == F.lit(J.TEXT), as_text).when(J.is_number_kind(k), as_number)


def api_changes(lines: DataFrame) -> DataFrame:
    """Parsed change objects: file_id, line_no, customer_id, fields and updated_at in UTC."""
    staged = with_column_once(lines, "__v", J.parse_line(F.col("line"))).filter(J.is_object(F.col("__v")))
    vv = F.col("__v")
    return staged.select(
        "file_id",
        "line_no",
        "line",
        api_customer_id(vv).alias("customer_id"),
        J.get(vv, "$.name", "string").alias("name"),
        J.get(vv, "$.email", "string").alias("email"),
        J.get(vv, "$.address.city", "string").alias("city"),
        J.get(vv, "$.address.country", "string").alias("country"),
        J.get(vv, "$.segment", "string").alias("segment"),
        J.get(vv, "$.balance", "decimal(18,2)").alias("balance"),
        J.get(vv, "$.active", "boolean").alias("active"),
        J.iso_to_utc(J.get(vv, "$.updated_at", "string")).alias("updated_at"),
    )


UPSERT_COLUMNS = ["customer_id", "name", "email", "city", "country", "segment", "balance", "active", "updated_at"]


def upsert_customers(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply change objects to a current table: latest updated_at wins, ties by (file_id, line_no)."""
    usable = with_column_once(changes, "__usable", F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    usable = usable.filter(F.col("__usable"))
    cols = [*UPSERT_COLUMNS, "file_id", "line_no"]
    return merge_latest(current, usable.select(*cols), "customer_id", ["updated_at", "file_id", "line_no"])


def customer_upsert_from_api(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the API changes, in batches of files, into the customer table stored at ``path`` and read it back."""
    table = KeyedTable(spark, path or scratch_path(spark, "api-current"), "customer_id")
    for lines in file_batches(_t(spark, tables_dir, "customer_json_lines")):
        table.merge(api_changes(lines), upsert_customers)
    return table.read().select(*UPSERT_COLUMNS)


# ------------------------------------------------------------ customer master

MASTER_FIELDS = ["name", "email", "country", "segment", "balance", "active"]
MASTER_ORDER = ["changed_at", "file_id", "line_no"]


def master_versions_from_extracts(changes: DataFrame) -> DataFrame:
    """Customer versions of loaded extract lines, changed when their delivery arrived."""
    dated = changes.withColumn("changed_at", F.col("arrived_at"))
    return dated.select("customer_id", *MASTER_FIELDS, *MASTER_ORDER, "signup_date", F.struct(*MASTER_ORDER).alias("signup_from"))


def master_versions_from_api(changes: DataFrame) -> DataFrame:
    """Customer versions of API changes with an id and a time; the API knows no sign-up date."""
    dated = changes.withColumn("changed_at", F.col("updated_at")).filter("customer_id IS NOT NULL AND changed_at IS NOT NULL")
    return dated.select(
        "customer_id", *MASTER_FIELDS, *MASTER_ORDER, F.lit(None).cast("date").alias("signup_date"),
        F.when(F.lit(False), F.struct(*MASTER_ORDER)).alias("signup_from"),
    )


def merge_master(current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """The newest version of each customer, with the sign-up date of its newest extract line.

    ``signup_from`` keeps that line's place in the order, so batches can come in any order and again.
    """
    both = versions if current is None else current.unionByName(versions)
    newest = F.max_by(F.struct(*MASTER_FIELDS, *MASTER_ORDER), F.struct(*MASTER_ORDER))
    return both.groupBy("customer_id").agg(
        newest.alias("newest"), F.max_by("signup_date", "signup_from").alias("signup_date"), F.max("signup_from").alias("signup_from")
    ).select("customer_id", "newest.*", "signup_date", "signup_from")


def customer_master_merge(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fill the customer table stored at ``path`` from the extracts, merge the API changes and read it back."""
    table = KeyedTable(spark, path or scratch_path(spark, "customer-master"), "customer_id")
    table.merge(master_versions_from_extracts(extract_changes(spark, tables_dir)), merge_master)
    for lines in file_batches(_t(spark, tables_dir, "customer_json_lines")):
        table.merge(master_versions_from_api(api_changes(lines)), merge_master)
    return table.read().select(
        "customer_id", "name", "email", "country", "segment", "balance", "signup_date", "active", *MASTER_ORDER
    )


def customer_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag of each change object, with its position, customer id and city."""
    lines = _t(spark, tables_dir, "customer_json_lines")
    staged = with_column_once(lines, "__v", J.parse_line(F.col("line"))).filter(J.is_object(F.col("__v")))
    vv = F.col("__v")
    return staged.select(
        "file_id",
        "line_no",
        J.text_or_number(vv, "$.customer_id").alias("customer_id"),
        J.get(vv, "$.address.city", "string").alias("city"),
        F.posexplode(J.get(vv, "$.tags", "array<string>")).alias("pos", "tag"),
    )


def sql_nested_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags of each customer change object, one row per tag with its position."""
    return customer_tags(spark, tables_dir)


# ------------------------------------------- cross-check SQL (DuckDB dialect)

CUSTOMER_TAGS_DUCKDB_SQL = """
WITH p AS (
  SELECT file_id, line_no, CAST(trim(line) AS JSON) AS j
  FROM customer_json_lines
  WHERE json_valid(trim(line)) AND json_type(trim(line)) = 'OBJECT'
), t AS (
  SELECT file_id, line_no, j ->> '$.customer_id' AS customer_id, j ->> '$.address.city' AS city,
    json_extract_string(j, '$.tags[*]') AS tags
  FROM p WHERE json_type(j, '$.tags') = 'ARRAY'
)
SELECT file_id, line_no, customer_id, city, CAST(unnest(range(len(tags))) AS INTEGER) AS pos, unnest(tags) AS tag
FROM t
"""


def header_drift(lines: DataFrame, manifest: DataFrame, expected_fields=CUSTOMER_FIELDS) -> DataFrame:
    """Header line of each delivery flagged ``header``: its fields, and those missing or unexpected.

    The header is line 1, split with the delivery's own preset (byte-order
    mark and carriage return removed). ``matches`` is true when the fields
    equal the expected layout in order.
    """
    from conflux.sources.delimited import BOM, split_by_preset

    flagged = manifest.filter(F.col("header")).select("file_id", "preset")
    firsts = lines.filter(F.col("line_no") == 1).join(flagged, "file_id")
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "\r\\z", ""), "^" + BOM, "")
    expected = F.array(*[F.lit(c) for c in expected_fields])
    fields = split_by_preset(text, F.col("preset"))
    return firsts.select("file_id", "preset", fields.alias("header_fields")).select(
        "file_id",
        "preset",
        "header_fields",
        (F.col("header_fields") == expected).alias("matches"),
        F.array_except(expected, F.col("header_fields")).alias("missing"),
        F.array_except(F.col("header_fields"), expected).alias("unexpected"),
    )


def extract_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines of the CRM extract deliveries checked against the customer layout."""
    return header_drift(_t(spark, tables_dir, "customer_lines"), extract_manifest(spark, tables_dir))


# ------------------------------------------------------------ customer history

HISTORY_FIELDS = ["name", "email", "country", "segment", "balance", "active"]


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated customer version from both feeds, with the tracked fields.

    Extract lines date from their delivery's arrival; API changes from their
    own ``updated_at`` (UTC).
    """
    extracts = extract_changes(spark, tables_dir).select(
        "customer_id", *HISTORY_FIELDS, F.col("arrived_at").alias("changed_at"),
        F.lit("extract").alias("source"), "file_id", "line_no",
    )
    api = api_changes(_t(spark, tables_dir, "customer_json_lines")).filter(
        F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull()
    ).select(
        "customer_id", *HISTORY_FIELDS, F.col("updated_at").alias("changed_at"),
        F.lit("api").alias("source"), "file_id", "line_no",
    )
    return extracts.unionByName(api)


def customer_history(versions: DataFrame) -> DataFrame:
    """Type-2 history: one row per version whose tracked fields differ from the previous one.

    Versions of a customer are ordered by (changed_at, file_id, line_no).
    ``valid_to`` is the next kept version's ``valid_from`` (NULL for the
    current one). Both passes number versions per customer in time slices,
    so a customer with very many changes is spread over many tasks.
    """
    from conflux.operators.ranking import ordered_positions

    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("changed_at"))
    base = versions.withColumn("__attrs", F.struct(*[F.col(c) for c in HISTORY_FIELDS]))
    # Each pass reads its input several times, so the parsed versions and the kept ones are stored.
    base = materialise(base)
    minutes = F.timestamp_diff("MINUTE", epoch, F.col("changed_at"))
    order = ["changed_at", "file_id", "line_no"]
    forward = ordered_positions(base, "customer_id", order, "__attrs", [minutes],
                                rn="__rn", prev="__prev", size="__n")
    kept = materialise(forward.filter(~F.col("__attrs").eqNullSafe(F.col("__prev"))).drop("__rn", "__prev", "__n"))
    # Reversed order: the previous version in it is the next one in time.
    backward_in = kept.select("*", (-micros).alias("__o1"), (-F.col("file_id")).alias("__o2"),
                              (-F.col("line_no")).alias("__o3"))
    backward = ordered_positions(backward_in, "customer_id", ["__o1", "__o2", "__o3"], "changed_at",
                                 [-minutes], rn="__rn", prev="__next", size="__n")
    return backward.select(
        "customer_id", *HISTORY_FIELDS,
        F.col("changed_at").alias("valid_from"), F.col("__next").alias("valid_to"),
        F.col("__next").isNull().alias("is_current"), "source", "file_id", "line_no",
    )


def customer_history_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer history over both feeds, stored and read back."""
    sink = {"name": "customer_history", "type": "parquet", "options": {"path": scratch_path(spark, "customer-history")}}
    write_sink(customer_history(customer_versions(spark, tables_dir)), sink)
    return read_back(spark, sink)
