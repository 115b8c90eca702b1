"""Persons behind employee records, against plain union of sets."""

import re
from collections import defaultdict

import pytest

from conflux.operators.components import components
from conflux.workloads.employee_identity import employee_identity_groups, identity_groups

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I | re.A)
EMAIL = re.compile(r"[\w%+-]+([.][\w%+-]+)*@([a-z0-9-]+[.])+[a-z]{2,}", re.I | re.A)


def persons(rows):
    """(record_id, person_id, records) by merging the sets of records that share a key, one key at a time."""
    rows = {record: (employee or "", (email or "").strip()) for record, employee, email in rows}
    emails, keys = defaultdict(set), defaultdict(set)
    for employee, email in rows.values():
        if UUID.fullmatch(employee) and EMAIL.fullmatch(email):
            emails[employee.lower()].add(email.lower())
    for record, (employee, email) in rows.items():
        if UUID.fullmatch(employee) and len(emails[employee.lower()]) <= 5:
            keys[employee.lower()].add(record)
        if EMAIL.fullmatch(email):
            keys[email.lower()].add(record)
    group = {record: {record} for record in rows}
    for shared in keys.values():
        merged = set().union(*(group[record] for record in shared))
        for record in merged:
            group[record] = merged
    return sorted((record, min(members), len(members)) for record, members in group.items())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_persons_of_all_records(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    records = spark.read.parquet(f"{tables_dir}/employee_raw.parquet").select("record_id", "employee_id", "email")
    found = sorted(map(tuple, employee_identity_groups(spark, tables_dir).collect()))
    assert found == persons(map(tuple, records.collect()))
    assert any(n > 1 for _, _, n in found)


def test_chains_placeholders_and_missing_keys(spark):
    # Ids and addresses made up for this test.
    def uid(n):
        return f"00000000-0000-0000-0000-00000000ab{n:02d}"

    chain = [(100 - i, uid(i // 2), f"p{(i + 1) // 2}@example.org") for i in range(40)]
    shared = [(200 + i, uid(90), f"s{i}@example.org") for i in range(6)] + [(210, uid(90), None), (211, uid(90), " S3@Example.org\t")]
    five = [(300 + i, uid(91).upper(), f"f{i}@example.org") for i in range(5)] + [(310, uid(91), "not an address")]
    alone = [(400, None, None), (401, "", ""), (402, "", ""), (403, uid(92) + "\n", None), (404, uid(92), None)]
    rows = chain + shared + five + alone + chain[:3]
    found = sorted(map(tuple, identity_groups(spark.createDataFrame(rows, "record_id long, employee_id string, email string")).collect()))
    assert found == persons(rows)
    by_record = {record: (person, n) for record, person, n in found}
    assert by_record[100] == (61, 40) and by_record[211] == (203, 2) and by_record[210] == (210, 1) and by_record[310] == (300, 6)
    assert identity_groups(spark.createDataFrame([], "record_id long, employee_id string, email string")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 300), (None, 1), (201, 200), (201, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}
