"""Regular expressions over bytes as one deterministic automaton.

Several patterns are compiled together: their positions become the states of a nondeterministic
automaton, subset construction makes it deterministic, and minimisation merges equal states. The
result is a table with the next state for every state and byte, so that reading a byte costs one lookup,
however many patterns there are.

Patterns may use literals, escapes, classes, groups, |, ?, *, + and {n}.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_LITERAL = {"n": "\n", "r": "\r", "t": "\t"}


@dataclass
class _Part:
    """A part of a pattern: whether it can be empty, and the positions where it can begin and end."""

    empty: bool
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


@dataclass
class Positions:
    """The positions of patterns: the bytes that each takes, which may follow it, and where patterns begin and end."""

    takes: list[frozenset[int]] = field(default_factory=list)
    follow: list[set[int]] = field(default_factory=list)
    begins: set[int] = field(default_factory=set)
    #: The number of the pattern that can end at a position.
    ends: dict[int, int] = field(default_factory=dict)

    def add(self, pattern: str, any_case: bool = False) -> None:
        """Add a pattern, numbered in the order of adding."""
        whole = _Reader(pattern, any_case, self).alternatives()
        if whole.empty:
            raise ValueError(f"a pattern must not match the empty text: {pattern!r}")
        number = len(set(self.ends.values()))
        self.begins |= whole.first
        self.ends |= dict.fromkeys(whole.last, number)

    def backwards(self) -> Positions:
        """The same patterns for reading from their end to their beginning; all count as pattern 0."""
        follow = [set() for _ in self.follow]
        for position, later in enumerate(self.follow):
            for one in later:
                follow[one].add(position)
        return Positions(self.takes, follow, set(self.ends), dict.fromkeys(self.begins, 0))


class _Reader:
    """Reads one pattern and adds its positions."""

    def __init__(self, pattern: str, any_case: bool, positions: Positions):
        self.pattern, self.any_case, self.positions, self.at = pattern, any_case, positions, 0

    def peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def link(self, before: _Part, after: _Part) -> None:
        for position in before.last:
            self.positions.follow[position] |= after.first

    def alternatives(self) -> _Part:
        whole = self.sequence()
        while self.peek() == "|":
            self.take()
            other = self.sequence()
            whole = _Part(whole.empty or other.empty, whole.first | other.first, whole.last | other.last)
        return whole

    def sequence(self) -> _Part:
        whole = _Part(True)
        while self.peek() and self.peek() not in "|)":
            whole = self.joined(whole, self.repeated())
        return whole

    def joined(self, before: _Part, after: _Part) -> _Part:
        self.link(before, after)
        return _Part(
            before.empty and after.empty,
            before.first | after.first if before.empty else before.first,
            before.last | after.last if after.empty else after.last,
        )

    def repeated(self) -> _Part:
        begin = self.at
        part = self.single()
        sign = self.peek()
        if sign and sign in "?*+":
            self.take()
            if sign != "?":
                self.link(part, part)
            return _Part(part.empty or sign != "+", part.first, part.last)
        if sign == "{":
            end = self.pattern.index("}", self.at)
            for _ in range(int(self.pattern[self.at + 1 : end]) - 1):
                self.at = begin
                part = self.joined(part, self.single())
            self.at = end + 1
        return part

    def single(self) -> _Part:
        sign = self.take()
        if sign == "(":
            part = self.alternatives()
            self.take()
            return part
        if sign == "[":
            taken = set()
            while self.peek() != "]":
                low = high = self.letter()
                if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                    self.take()
                    high = self.letter()
                taken |= set(range(low, high + 1))
            self.take()
        else:
            self.at -= 1
            taken = {self.letter()}
        if self.any_case:
            taken |= {ord(chr(byte).swapcase()) for byte in taken if chr(byte).isalpha()}
        self.positions.takes.append(frozenset(taken))
        self.positions.follow.append(set())
        here = frozenset([len(self.positions.takes) - 1])
        return _Part(False, here, here)

    def letter(self) -> int:
        sign = self.take()
        if sign == "\\":
            sign = self.take()
            sign = _LITERAL.get(sign, sign)
        if ord(sign) > 127:
            raise ValueError(f"patterns are over ASCII: {self.pattern!r}")
        return ord(sign)


@dataclass
class Automaton:
    """next[state, byte] is the next state and ends[state] the patterns that end there; reading starts in `start`.

    States where patterns end come last, from `first_end` on. `dead` is the state that nothing leaves, or -1.
    """

    next: np.ndarray
    ends: list[tuple[int, ...]]
    start: int
    first_end: int
    dead: int


def compiled(positions: Positions, anywhere: bool) -> Automaton:
    """The minimal automaton for patterns that begin anywhere in what is read, or only at its first byte."""
    begin = frozenset()  # what can follow nothing: the beginnings, added below
    numbers, rows, todo = {begin: 0}, [], [begin]
    if not anywhere:
        # A state of its own for the first byte, since patterns don't begin later.
        begin = frozenset([-1])
        numbers, todo = {begin: 0}, [begin]
    while len(rows) < len(todo):
        state = todo[len(rows)]
        open_positions = set().union(*(positions.follow[p] for p in state if p >= 0))
        if anywhere or state == begin:
            open_positions |= positions.begins
        reached = {}
        for position in open_positions:
            for byte in positions.takes[position]:
                reached.setdefault(byte, []).append(position)
        row = np.empty(256, np.int64)
        for byte in range(256):
            after = frozenset(reached.get(byte, ()))
            if after not in numbers:
                numbers[after] = len(todo)
                todo.append(after)
            row[byte] = numbers[after]
        rows.append(row)
    table = np.array(rows)
    ends = [tuple(sorted({positions.ends[p] for p in state if p in positions.ends})) for state in todo]
    return _minimal(table, ends)


def _minimal(table: np.ndarray, ends: list[tuple[int, ...]]) -> Automaton:
    """Merge states that no further reading tells apart."""
    kinds = {kind: i for i, kind in enumerate(sorted(set(ends)))}  # () sorts first
    block = np.array([kinds[kind] for kind in ends])
    while True:
        seen = np.column_stack([block, block[table]])
        _, finer = np.unique(seen, axis=0, return_inverse=True)  # sorted by block first, so () stays first
        finer = finer.reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    _, member = np.unique(block, return_index=True)
    merged = block[table[member]]
    ends = [ends[i] for i in member]
    alone = [i for i, row in enumerate(merged) if not ends[i] and (row == i).all()]
    return Automaton(merged, ends, int(block[0]), sum(not end for end in ends), alone[0] if alone else -1)


def together(patterns: Sequence[tuple[str, bool]]) -> Positions:
    """The positions of several (pattern, any_case)."""
    positions = Positions()
    for pattern, any_case in patterns:
        positions.add(pattern, any_case)
    return positions
