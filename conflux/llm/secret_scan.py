"""Secrets in documents, found for all rules in one pass over the bytes of each text.

A rule is a head, such as the name of a password and an equals sign, and the characters of the value
after it. One automaton for all rules reports where a value begins; the value's end and the head's
beginning are then read from there. Texts without secrets, nearly all of them, cost one lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm.automaton import Automaton, compiled, together
from conflux.llm.words import in_parts
from conflux.session import read_table


@dataclass(frozen=True)
class Rule:
    """A head and at least `at_least` characters of the class `value`; any_case holds for letters of the head.

    Both are patterns over ASCII. The head may be empty, but otherwise it must not end inside a value.
    """

    kind: str
    head: str
    value: str
    at_least: int
    any_case: bool = False


#: Values under a telling name, AWS access keys and long hexadecimal runs.
GENERAL_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", "[A-Za-z0-9+/_.=-]", 8, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
)
#: Credentials that their issuers mark by a prefix.
ISSUED_RULES = (
    Rule("github", "gh(p|o|u|s|r)_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox(a|b|p|r|s)-", "[A-Za-z0-9-]", 10),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("stripe", "(s|r)k_(live|test)_", "[A-Za-z0-9]", 16),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----(\r|\n)+", r"[A-Za-z0-9+/=\r\n]", 64),
)

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def _lookup(automaton: Automaton) -> list[int]:
    """All moves in one list: from state s, counted in steps of 256, byte b leads to the state at s + b."""
    states = [256 * state for state in range(len(automaton.next))]
    return [states[state] for state in automaton.next.ravel().tolist()]


class Scanner:
    """Finds the spans of all rules in UTF-8 texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        # A value without a head is counted by the automaton, or every short run would be reported.
        starts = [(rule.head + rule.value if rule.head else f"{rule.value}{{{rule.at_least}}}", rule.any_case) for rule in rules]
        self.forward = compiled(together(starts), anywhere=True)
        self.moves = _lookup(self.forward)
        self.backward = [compiled(together([start]).backwards(), anywhere=False) for start in starts]
        self.heads = [compiled(together([(rule.head, rule.any_case)]), anywhere=False) if rule.head else None for rule in rules]
        self.values = [together([(rule.value, rule.any_case)]).takes[0] for rule in rules]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) in bytes, in order; spans of one rule don't overlap.

        Each rule takes the first match, all of its value, and goes on behind it. Matches with too short
        a value are left out at the end, so they hide what lies within them.
        """
        moves, first_end, ends = self.moves, 256 * self.forward.first_end, self.forward.ends
        state, free, found = 256 * self.forward.start, [0] * len(self.rules), []
        for at, byte in enumerate(text):
            state = moves[state + byte]
            if state >= first_end:
                for rule in ends[state >> 8]:
                    if at < free[rule]:
                        continue
                    start = self.start(rule, text, at, free[rule])
                    if start is None:
                        continue
                    end, value = at + 1, self.values[rule]
                    while end < len(text) and text[end] in value:
                        end += 1
                    free[rule] = end
                    if end - self.value_start(rule, text, start, at) >= self.rules[rule].at_least:
                        found.append((start, rule, end))
        return sorted(found)

    def start(self, rule: int, text: bytes, at: int, free: int) -> int | None:
        """The earliest start, from `free` on, of a match whose value was noticed at `at`."""
        automaton, start = self.backward[rule], None
        state = automaton.start
        while at >= free and state != automaton.dead:
            state = automaton.next[state, text[at]]
            if state >= automaton.first_end:
                start = at
            at -= 1
        return start

    def value_start(self, rule: int, text: bytes, start: int, noticed: int) -> int:
        """Where the value of a match begins: behind the longest head that leaves it a character."""
        automaton, begin = self.heads[rule], start
        if automaton is not None:
            state = automaton.start
            for at in range(start, noticed):
                state = automaton.next[state, text[at]]
                if state >= automaton.first_end:
                    begin = at + 1
        return begin


def in_characters(text: bytes, spans: Iterable[tuple[int, int, int]]) -> dict[int, int]:
    """The number of characters before each byte offset of `spans`."""
    places, characters, before = {}, 0, 0
    for place in sorted({place for start, _, end in spans for place in (start, end)}):
        characters += len(text[before:place].decode())
        places[place] = characters
        before = place
    return places


def secret_spans(
    documents: DataFrame,
    rules: Sequence[Rule] = GENERAL_RULES + ISSUED_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the secrets of every document: one row each with the id column and `spans`.

    A span has a kind, a start and an end (exclusive), counted in characters. Spans are sorted by start,
    then in the order of the rules; those of different kinds may overlap. A null text has none. Repeated
    rows stay, other columns are ignored, and an empty table gives an empty result.
    """
    scanner = Scanner(rules)
    kind = documents.schema[id_column].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1, 1000):
            rows = []
            for value in batch.column(1).cast(pa.large_binary()):
                text = value.as_py() or b""
                found = scanner.spans(text)
                places = in_characters(text, found)
                rows.append([
                    {"kind": rules[rule].kind, "start": places[start], "end": places[end]} for start, rule, end in found
                ])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, spans_type)], ["id", "spans"])

    return (
        documents.select(F.col(id_column).alias("id"), text_column)
        .mapInArrow(scanned, f"id {kind}, spans {SPANS}")
        .withColumnRenamed("id", id_column)
    )


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the secrets of every document."""
    kinds = [rule.kind for rule in GENERAL_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return secret_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(as_text(of(*kinds)), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
