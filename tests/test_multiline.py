"""Records over several lines against a reader that goes through each file character by character."""

import re
from collections import Counter
from datetime import date

import pytest

from conflux.session import scratch_path
from conflux.workloads.multiline_extracts import load_multiline_extracts

DELIMITERS = {"csv": ",", "tsv": "\t", "pipe": "|", "colon": ":"}


def plain_records(lines):
    record, first = [], None
    for line_no, text in lines:
        if not record:
            first = line_no
        record.append(text)
        if "\n".join(record).count('"') % 2 == 0:
            yield first, len(record), "\n".join(record), True
            record = []
    if record:
        yield first, len(record), "\n".join(record), False


def plain_fields(text, delimiter):
    fields, inside = [""], False
    for letter in text:
        inside ^= letter == '"'
        if letter == delimiter and not inside:
            fields.append("")
        else:
            fields[-1] += letter
    return fields


def plain_status(text, closed, delimiter):
    values = []
    for field in plain_fields(text, delimiter):
        if len(field) > 1 and field[0] == field[-1] == '"' and '"' not in field[1:-1].replace('""', ""):
            field = field[1:-1].replace('""', '"')
        elif '"' in field:
            return "rejected", None, None
        values.append(field or None)
    if not closed or len(values) != 8:
        return "rejected", None, None
    balance, signup, active = values[5:]
    try:
        fits = (
            (balance is None or re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", balance))
            and (signup is None or re.fullmatch(r"\d{4}-\d\d-\d\d", signup) and date.fromisoformat(signup))
            and (active is None or active.lower() in ("true", "false"))
        )
    except ValueError:
        fits = False
    return ("loaded", values[0], values[1]) if fits else ("rejected", None, None)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("chunk_lines", [3, 10_000])
def test_records_equal_a_plain_reader(spark, request, tables, chunk_lines):
    tables_dir = request.getfixturevalue(tables)
    sinks = [{"type": "parquet", "options": {"path": scratch_path(spark, name)}} for name in ("loaded", "rejected")]
    got = load_multiline_extracts(spark, tables_dir, *sinks, chunk_lines)
    assert got.columns == ["file_id", "line_no", "lines", "status", "customer_id", "name"]
    files = {row.file_id: row for row in spark.read.parquet(f"{tables_dir}/multiline_files.parquet").collect()}
    lines = {}
    for row in spark.read.parquet(f"{tables_dir}/multiline_lines.parquet").orderBy("file_id", "line_no").collect():
        text = row.line.removesuffix("\r")
        if row.line_no == 1:
            text = text.removeprefix("\ufeff")
        if row.file_id in files and not (row.line_no == 1 and files[row.file_id].header):
            lines.setdefault(row.file_id, []).append((row.line_no, text))
    want = Counter()
    for file_id, own in lines.items():
        for first, n, text, closed in plain_records(own):
            if text:
                want[(file_id, first, n, *plain_status(text, closed, DELIMITERS[files[file_id].preset]))] += 1
    rows = Counter(map(tuple, got.collect()))
    assert rows == want, (list((rows - want))[:3], list((want - rows))[:3])
    assert any(row[2] > 3 for row in want) and {row[3] for row in want} == {"loaded", "rejected"}
