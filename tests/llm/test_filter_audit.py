"""The filter audit against a plain count over every order. All rows are made up."""

import re
from collections import Counter
from itertools import permutations

from conflux.llm.filter_audit import COPIES, FILTERS, failure_counts, lattice, removals, steps

ROWS = [
    (1, "en", "Ab cd " * 120), (2, "en", "Ab cd " * 120), (2, "de", "Ab cd " * 120), (3, None, None), (4, "", ""),
    (None, "en", "Ab cd " * 120), (None, "en", ""), (5, "de", " ".join(map(str, range(300)))), (5, "de", "x # y"),
    (6, "de", " ".join(map(str, range(300)))), (7, "fr", "\x0b a\x0ba \t"), (0, "fr", " ".join(map(str, range(199))) + " A$"),
    (8, "en", "ÉÀ " * 250), (9, "en", "A" * 3 + "é" * 97), (10, "en", "A" * 4 + "é" * 96), (11, "fr", "x " * 100_000),
]
LABELS = [(1, 1, 0), (2, 0, 1), (2, 1, None), (5, 1, 1), (None, 1, 1), (99, 1, 1)]


def failed(doc_id, text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    rules = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in ROWS),
    }
    return {name for name, fails in rules.items() if fails}


def test_every_order_equals_a_plain_count(spark):
    documents = spark.createDataFrame([(*row, 1, 2) for row in ROWS], "doc_id long, lang string, text string, n int, failed int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    names = [*FILTERS, COPIES]
    got = steps(removals(failure_counts(documents, labels), len(names)), names).collect()

    want = set()
    for part in {lang or "" for _, lang, _ in ROWS}:
        docs = [
            (failed(i, t or ""), any(i == d and q for d, q, _ in LABELS if i), any(i == d and x for d, _, x in LABELS if i))
            for i, lang, t in ROWS if (lang or "") == part
        ]
        rows, shapley = [], Counter()
        for order in permutations(names):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [doc for doc in docs if name in doc[0] and not doc[0] & before]
                shapley[name] += len(removed)
                rows.append((name, (
                    part, "".join(order), step,
                    sum(not fails & (before | {name}) for fails, _, _ in docs), len(removed),
                    sum(name in fails and bool(fails & before) for fails, _, _ in docs),
                    sum(fails == {name} for fails, _, _ in docs),
                    sum(good for _, good, _ in removed), sum(toxic for _, _, toxic in removed),
                )))
        want |= {(*row, shapley[name]) for name, row in rows}
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(row[c] for c in columns) for row in got} == want and len(got) == len(want)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert steps(removals(failure_counts(documents, labels), 5), "ABCDE").isEmpty()


def test_edges_carry_every_order():
    for n in (1, 3, 5):
        edges, orders = lattice(n), len(list(permutations(range(n))))
        for size in range(n):
            assert sum(ways for done, _, ways in edges if done.bit_count() == size) == orders
