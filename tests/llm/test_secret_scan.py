"""The secret scan and its automaton against Python's own regular expressions. All secrets are made up."""

import random
import re

import pytest

from conflux.llm.automaton import compiled, together
from conflux.llm.secret_scan import GENERAL_RULES, ISSUED_RULES, Scanner, secret_spans

ASSIGN = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?)([A-Za-z0-9+/_.=-]+)"""
PIECES = [
    "password", "passwd", "secret", "Token", "api_key", "APIKEY", "api", "_", "key", "pass", '"', "'", " ", "  ", ":", "=",
    "AKIA", "AKI", "A", "Z9", "QWERTY12345", "deadbeef", "0123456789abcdef", "f" * 31, "g", "-", ".", "\n", "é", "ſ", "K", "日本", "x1",
]


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(GENERAL_RULES[rule].kind, start, end) for start, rule, end in sorted(found)]


def test_general_rules_equal_regular_expressions(spark):
    dice = random.Random(3)
    texts = ["".join(dice.choices(PIECES, k=dice.randrange(40))) for _ in range(4000)]
    texts += ["token: token: abcdefghij", "token==abcdefgh", "token==abcdefg", "secret=" * 3, "a" * 70_000, "token" + " " * 9000 + "= abcdefgh", "", None]
    documents = spark.createDataFrame([(i or None, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, spans string, kind int")
    documents = documents.union(documents.limit(1))
    rows = secret_spans(documents, GENERAL_RULES).collect()
    assert len(rows) == len(texts) + 1
    n_found = 0
    for row in rows:
        want = plain(texts[row.doc_id or 0] or "")
        assert [tuple(span) for span in row.spans] == want, texts[row.doc_id or 0]
        n_found += len(want)
    assert n_found > 1000
    assert secret_spans(documents.limit(0)).isEmpty()


@pytest.mark.parametrize(("kind", "text"), [
    ("github", "use ghp_" + "a1B2" * 9 + " here"),
    ("slack", "xoxb-123456789012-abc"),
    ("google", "(AIza" + "Ab_-9" * 7 + ")"),
    ("stripe", "sk_test_" + "x1" * 8),
    ("jwt", "Bearer eyJhbGci.eyJzdWIi." + "s_-9" * 5),
    ("private_key", "-----BEGIN RSA PRIVATE KEY-----\n" + "MIIB" * 16 + "\n-----END RSA PRIVATE KEY-----"),
])
def test_issued_credentials(kind, text):
    rules = [*GENERAL_RULES, *ISSUED_RULES]
    scanner = Scanner(rules)
    assert kind in {rules[rule].kind for _, rule, _ in scanner.spans(text.encode())}
    assert not scanner.spans(text[: len(text) // 2 - 6].encode())


@pytest.mark.parametrize("pattern", ["ab|a*c", "(a|b)+c?a", "a{3}b", "[a-c]+b", "(ab?){2}c", "a(b|c)*a"])
def test_automaton_accepts_what_the_expression_does(pattern):
    dice = random.Random(pattern)
    whole, inside = compiled(together([(pattern, False)]), False), compiled(together([(pattern, False)]), True)
    for _ in range(500):
        text = "".join(dice.choices("abc", k=dice.randrange(1, 9)))
        ends = []
        for automaton in (whole, inside):
            state = automaton.start
            for byte in text.encode():
                state = automaton.next[state, byte]
            ends.append(state >= automaton.first_end)
        assert ends == [bool(re.fullmatch(pattern, text)), bool(re.search(f"({pattern})$", text))]
