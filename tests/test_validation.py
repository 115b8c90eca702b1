"""Contract rules on small hand-built rows, including odd values."""

import datetime
import math

from pyspark.sql import functions as F

from conflux.functions import validation as V

RAW_SCHEMA = (
    "record_id bigint, employee_id string, name string, email string, date_of_birth string, "
    "salary string, department string, elected_benefits string"
)


def check_rows(spark, rows):
    """Validate made-up employee records (names, emails and ids are invented for the test)."""
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    return {r["record_id"]: r for r in V.validate(df, V.EMPLOYEE, keep=["record_id"]).collect()}


def test_valid_record_gets_typed_values_and_derived_id(spark):
    out = check_rows(spark, [(1, None, "Chris", "c@example.com", "1998-04-02", " 123000.0 ", "IT", " Yes ")])
    r = out[1]
    assert r["valid"] and r["errors"] == []
    assert r["date_of_birth"] == datetime.date(1998, 4, 2)
    assert r["salary"] == 123000.0 and r["elected_benefits"] is True
    assert r["employee_id"] == "c4ca4238-a0b9-2382-0dcc-509a6f75849b"  # md5("1") split 8-4-4-4-12


def test_each_field_reports_at_most_one_error_in_field_order(spark):
    out = check_rows(spark, [
        (2, "n/a", None, "cdetuma", "1998-02-30", "1,000", "it", "on"),
        (3, "{8E60B85E-A736-47F9-85B6-6836F71920CF}", "x", "a@b.co\n", "16/09/2003", "NaN", " HR", "maybe"),
        (4, None, "", "", "", "", "", ""),
    ])
    assert [(e["field"], e["code"]) for e in out[2]["errors"]] == [
        ("employee_id", "uuid"), ("name", "missing"), ("email", "email"), ("date_of_birth", "type"),
        ("salary", "type"), ("department", "enum"), ("elected_benefits", "type"),
    ]
    assert [e["field"] for e in out[3]["errors"]] == ["employee_id", "email", "date_of_birth", "department", "elected_benefits"]
    # empty text is present, so it fails its type instead of being missing
    assert [(e["field"], e["code"]) for e in out[4]["errors"]] == [
        ("email", "email"), ("date_of_birth", "type"), ("salary", "type"), ("department", "enum"), ("elected_benefits", "type"),
    ]
    assert all(out[k]["name"] is None and out[k]["salary"] is None for k in (2, 3, 4))


def test_number_and_boolean_spellings(spark):
    df = spark.createDataFrame(
        [(s,) for s in ["1e3", "-2.5", ".5", "5.", "NaN", "-Infinity", "1d", "0x10", "1 000", "+7"]], "s string"
    )
    got = {r["s"]: r["v"] for r in df.select("s", V.parse_double(F.col("s")).alias("v")).collect()}
    assert got["1e3"] == 1000.0 and got["-2.5"] == -2.5 and got[".5"] == 0.5 and got["5."] == 5.0 and got["+7"] == 7.0
    assert math.isnan(got["NaN"]) and got["-Infinity"] == float("-inf")
    assert got["1d"] is None and got["0x10"] is None and got["1 000"] is None
    b = spark.createDataFrame([(s,) for s in ["TRUE", " y ", "0", "on", "maybe", "No"]], "s string")
    got = {r["s"]: r["v"] for r in b.select("s", V.parse_boolean(F.col("s")).alias("v")).collect()}
    assert got == {"TRUE": True, " y ": True, "0": False, "on": None, "maybe": None, "No": False}


def test_email_is_matched_as_given(spark):
    # Made-up addresses, some deliberately malformed.
    df = spark.createDataFrame(
        [(s,) for s in ["A.B@EXAMPLE.COM", "a..b@x.com", "a@x", "a@x.com ", "ü@x.com", "a+b@sub.x.org", None]], "s string"
    )
    got = {r["s"]: r["ok"] for r in df.select("s", V.email_ok(F.col("s")).alias("ok")).collect()}
    assert got == {"A.B@EXAMPLE.COM": True, "a..b@x.com": False, "a@x": False, "a@x.com ": False,
                   "ü@x.com": False, "a+b@sub.x.org": True, None: None}


def test_validation_is_one_projection_without_python_or_exchange(spark):
    df = spark.createDataFrame([(1, None, "n", "e@x.io", "2000-01-01", "1", "IT", "1")], RAW_SCHEMA)
    plan = V.validate(df, V.EMPLOYEE, keep=["record_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_valid_plus_rejected_equals_rows(spark, sf001):
    from conflux.workloads.hr import employee_validation

    out = employee_validation(spark, sf001)
    total = spark.read.parquet(f"{sf001}/employee_raw.parquet").count()
    assert out.filter("valid").count() + out.filter("not valid").count() == total


def test_json_documents_parse_to_the_typed_values(spark, sf0001):
    import json

    from conflux.workloads.hr import employee_records_to_json, employee_validation

    docs = {r["record_id"]: r for r in employee_records_to_json(spark, sf0001).collect()}
    typed = {r["record_id"]: r for r in employee_validation(spark, sf0001).filter("valid").collect()}
    assert docs.keys() == typed.keys() and docs
    for rid, doc in docs.items():
        a, b = json.loads(doc["json"]), json.loads(doc["pretty"])
        assert a == b
        assert list(a) == [f.name for f in V.EMPLOYEE.fields]
        t = typed[rid]
        assert a["employee_id"] == t["employee_id"] and a["date_of_birth"] == t["date_of_birth"].isoformat()
        assert a["elected_benefits"] == t["elected_benefits"]


def test_ids_without_a_key_are_fresh_and_unique(spark):
    contract = V.Contract("ids", (V.Field("id", "uuid", required=False), V.Field("name", "text")))
    df = spark.createDataFrame([(None, f"n{i}") for i in range(500)], "id string, name string")
    ids = [r.id for r in V.validate(df, contract).collect()]
    assert len(set(ids)) == 500 and all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_column_profile_is_exact_where_stated_and_close_for_distinct_counts(spark, sf001):
    from conflux.workloads.hr import column_profile_approx

    raw = spark.read.parquet(f"{sf001}/employee_raw.parquet")
    got = {r.column_name: r for r in column_profile_approx(spark, sf001).collect()}
    assert list(got) == raw.columns
    for f in raw.schema.fields:
        c = F.col(f.name)
        is_text = f.dataType.simpleString() == "string"
        exp = raw.agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(c.isNull(), 1)).alias("nulls"),
            F.count_distinct(c).alias("d"),
            (F.count(F.when(F.trim(c) == "", 1)) if is_text else F.lit(0)).alias("empties"),
            (F.min(F.char_length(c)) if is_text else F.lit(None)).alias("mn"),
            (F.max(F.char_length(c)) if is_text else F.lit(None)).alias("mx"),
        ).first()
        r = got[f.name]
        assert (r.rows, r.nulls, r.empties, r.min_len, r.max_len) == (exp.rows, exp.nulls, exp.empties, exp.mn, exp.mx)
        assert abs(r.distinct_approx - exp.d) <= 0.05 * exp.d


def test_records_to_struct_packs_the_typed_values(spark, sf0001):
    from conflux.workloads.hr import employee_validation, records_to_struct

    packed = {r.record_id: tuple(r.record) for r in records_to_struct(spark, sf0001).collect()}
    typed = {r.record_id: tuple(r[f.name] for f in V.EMPLOYEE.fields)
             for r in employee_validation(spark, sf0001).filter("valid").collect()}
    assert packed.keys() == typed.keys()
    for rid, values in packed.items():
        assert all((a == b) or (a != a and b != b) for a, b in zip(values, typed[rid]))


def test_load_with_quarantine_reconciles(spark, sf0001):
    from conflux.workloads.hr import employee_load_with_quarantine

    rows = {(r.stage, r.name): r.row_count for r in employee_load_with_quarantine(spark, sf0001).collect()}
    read = rows[("load", "employee_raw")]
    assert read == spark.read.parquet(f"{sf0001}/employee_raw.parquet").count()
    assert rows[("validate", "valid")] + rows[("validate", "rejected")] == read
    assert rows[("write", "valid_parquet")] == rows[("validate", "valid")]
    assert rows[("write", "rejects_json")] == rows[("validate", "rejected")]


def test_an_empty_table_has_a_profile_of_every_column(spark):
    from conflux.workloads.hr import column_profile

    rows = column_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert [tuple(row) for row in rows] == [("a", 0, 0, 0, 0, None, None), ("b", 0, 0, 0, 0, None, None)]
