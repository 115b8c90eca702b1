"""CRM jobs against brute-force Python versions over the same tables."""

import datetime
import json
from collections import Counter

from conflux.workloads import crm


def _pdf(spark, tables_dir, name):
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").toPandas()


def _utc(text):
    t = text.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    d = datetime.datetime.fromisoformat(t)
    if d.tzinfo is not None:
        d = d.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return d


def brute_upsert(lines):
    best = {}
    for fid, ln, line in zip(lines.file_id, lines.line_no, lines.line):
        try:
            o = json.loads(line.strip())
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        cid = o.get("customer_id")
        if isinstance(cid, bool) or cid is None or o.get("updated_at") is None:
            continue
        cid = cid if isinstance(cid, str) else str(int(cid)).zfill(12)
        key = (_utc(o["updated_at"]), fid, ln)
        if cid not in best or key > best[cid][0]:
            best[cid] = (key, o)
    return {cid: (o.get("name"), o.get("email"), k[0]) for cid, (k, o) in best.items()}


def test_upsert_matches_brute_force_and_is_idempotent(spark, sf001):
    got = {r.customer_id: (r.name, r.email, r.updated_at) for r in crm.customer_upsert_from_api(spark, sf001).collect()}
    assert got == brute_upsert(_pdf(spark, sf001, "customer_json_lines"))
    changes = crm.api_changes(spark.read.parquet(f"{sf001}/customer_json_lines.parquet"))
    once = crm.upsert_customers(None, changes)
    twice = crm.upsert_customers(once, changes)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


def test_quarantine_accounts_for_every_data_line(spark, sf001):
    status = crm.customer_files_quarantine(spark, sf001)
    keys = [(r.file_id, r.line_no) for r in status.collect()]
    assert len(keys) == len(set(keys))
    manifest = crm.extract_manifest(spark, sf001).select("file_id", "preset", "header")
    typed = crm.typed_extract_lines(spark.read.parquet(f"{sf001}/customer_lines.parquet"), manifest)
    assert len(keys) == typed.count()


def test_snapshot_keeps_latest_line_per_customer(spark, sf001):
    snap = {r.customer_id: r.file_id for r in crm.customer_snapshot_from_extracts(spark, sf001).collect()}
    changes = crm.extract_changes(spark, sf001).collect()
    best = {}
    for r in changes:
        k = (r.arrived_at, r.file_id, r.line_no)
        if r.customer_id not in best or k > best[r.customer_id][0]:
            best[r.customer_id] = (k, r.file_id)
    assert snap == {c: v[1] for c, v in best.items()}


def test_header_drift_on_made_up_headers(spark):
    # Made-up header lines: one as expected (with a byte-order mark), one renamed, one short.
    lines = spark.createDataFrame(
        [(1, 1, "﻿id|name\r"), (2, 1, "id,full_name"), (3, 1, "id"), (3, 2, "7")],
        "file_id long, line_no long, line string")
    manifest = spark.createDataFrame([(1, "pipe", True), (2, "csv", True), (3, "csv", True), (4, "csv", False)],
                                     "file_id long, preset string, header boolean")
    got = {r.file_id: (r.matches, r.missing, r.unexpected) for r in crm.header_drift(lines, manifest, ["id", "name"]).collect()}
    assert got == {1: (True, [], []), 2: (False, ["name"], ["full_name"]), 3: (False, ["name"], [])}


def _kind_ok(o):
    for k in ("customer_id", "name", "email", "segment", "updated_at"):
        if o.get(k) is not None and not isinstance(o[k], str):
            return False
    a = o.get("address")
    if a is not None and (not isinstance(a, dict) or any(a.get(k) is not None and not isinstance(a[k], str)
                                                        for k in ("street", "city", "country"))):
        return False
    t = o.get("tags")
    if t is not None and (not isinstance(t, list) or any(not isinstance(x, str) for x in t)):
        return False
    b = o.get("balance")
    if b is not None and (isinstance(b, bool) or not isinstance(b, (int, float)) or abs(b) >= 1e16):
        return False
    return o.get("active") is None or isinstance(o["active"], bool)


def test_json_quarantine_matches_brute_force(spark, sf001):
    got = Counter(tuple(r) for r in crm.customer_json_quarantine(spark, sf001).collect())
    lines = _pdf(spark, sf001, "customer_json_lines")
    manifest = _pdf(spark, sf001, "landing_files")
    api = set(manifest[manifest.source_system == "crm_api"].file_id)
    expected = Counter()
    for fid, ln, line in zip(lines.file_id, lines.line_no, lines.line):
        if fid not in api or line.strip() == "":
            continue
        try:
            obj = json.loads(line.strip())
        except ValueError:
            obj = None
        ok = isinstance(obj, dict) and _kind_ok(obj)
        expected[(fid, ln, "loaded" if ok else "rejected")] += 1
    assert got == expected


def test_lake_takes_each_path_from_its_latest_delivery(spark, sf001):
    lake = crm.customer_extracts_to_lake(spark, sf001)
    manifest = _pdf(spark, sf001, "landing_files")
    crm_files = manifest[manifest.source_system == "crm_extract"]
    latest = crm_files.sort_values(["arrived_at", "file_id"]).groupby("file_name").tail(1)
    kept = set(latest.file_id)
    got_files = {r.file_id for r in lake.select("file_id").distinct().collect()}
    assert got_files <= kept and len(got_files) == len(kept)
    typed = crm.typed_extract_lines(spark.read.parquet(f"{sf001}/customer_lines.parquet"),
                                    crm.extract_manifest(spark, sf001).select("file_id", "preset", "header"))
    loaded = typed.filter("status = 'loaded'").filter(typed.file_id.isin(*kept))
    assert lake.count() == loaded.count()
    assert lake.filter("extract_date is null").count() == 0


def test_config_runner_runs_jobs_in_order_with_audit(spark, sf0001):
    from conflux.workloads.config_runner import run_config_jobs

    rows = run_config_jobs(spark, sf0001).collect()
    assert [r.job for r in rows if r.stage == "extract"][:1] == ["validate_records"]
    counts = {(r.job, r.stage, r.name): r.row_count for r in rows}
    raw = spark.read.parquet(f"{sf0001}/employee_raw.parquet").count()
    assert counts[("validate_records", "load", "checked_records")] == raw
    assert counts[("department_summary", "extract", "checked")] == raw


def test_extract_quarantine_status_matches_brute_force(spark, sf001):
    import csv
    import datetime as dt
    import re

    delims = {"csv": ",", "tsv": "\t", "pipe": "|", "colon": ":"}
    amount = re.compile(r"[+-]?[0-9]+([.][0-9]{1,2})?")
    lines = _pdf(spark, sf001, "customer_lines")
    manifest = _pdf(spark, sf001, "landing_files")
    expected = Counter()
    for _, f in manifest[manifest.source_system == "crm_extract"].iterrows():
        part = lines[lines.file_id == f.file_id]
        for ln, line in zip(part.line_no, part.line):
            text = line[:-1] if line.endswith("\r") else line
            text = text[1:] if ln == 1 and text.startswith("﻿") else text
            if text == "" or (ln == 1 and f.header is True):
                continue
            fields = next(csv.reader([text], delimiter=delims[f.preset], strict=False))
            ok = len(fields) == 8
            if ok:
                bal, day, act = fields[5], fields[6], fields[7]
                if bal and not amount.fullmatch(bal):
                    ok = False
                if day:
                    try:
                        ok = ok and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day) is not None and bool(dt.date.fromisoformat(day))
                    except ValueError:
                        ok = False
                if act and act.lower() not in ("true", "false"):
                    ok = False
            expected[(f.file_id, ln, "loaded" if ok else "rejected")] += 1
    got = Counter(tuple(r) for r in crm.customer_files_quarantine(spark, sf001).collect())
    assert got == expected


def test_lake_audit_reconciles(spark, sf0001, tmp_dir):
    audit = {"type": "parquet", "options": {"path": f"{tmp_dir}/audit"}}
    lake = crm.customer_extracts_to_lake(spark, sf0001, audit=audit)
    rows = {(r.stage, r.name): r.row_count for r in spark.read.parquet(f"{tmp_dir}/audit").collect()}
    assert rows[("load", "lake")] == lake.count()
    assert rows[("read", "customer_lines")] == rows[("load", "lake")] + rows[("reject", "rejects")]


def test_snapshot_merge_is_idempotent(spark, sf0001):
    changes = crm.extract_changes(spark, sf0001)
    once = crm.customer_snapshot(None, changes)
    twice = crm.customer_snapshot(once, changes)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


def test_customer_history_matches_brute_force(spark, sf001):
    from collections import defaultdict

    rows = crm.customer_history(crm.customer_versions(spark, sf001)).collect()
    by = defaultdict(list)
    for v in (tuple(r) for r in crm.customer_versions(spark, sf001).collect()):
        by[v[0]].append(v)
    expected = []
    for cid, versions in by.items():
        versions.sort(key=lambda v: (v[7], v[9], v[10]))
        kept = []
        for v in versions:
            if not kept or v[1:7] != kept[-1][1:7]:
                kept.append(v)
        for i, v in enumerate(kept):
            nxt = kept[i + 1][7] if i + 1 < len(kept) else None
            expected.append((cid, *v[1:7], v[7], nxt, nxt is None, v[8], v[9], v[10]))
    assert sorted((tuple(r) for r in rows), key=repr) == sorted(expected, key=repr)
