"""Counting quotient filters: exact and compact counters for phrases of word ids.

A phrase of word ids is a row of 64-bit numbers. It is permuted so that its first number is spread evenly
over all 64-bit values, whatever the words. The highest bits of that number are the quotient, the place in
the filter; the rest of the row is the remainder, which is kept in full, so that the permutation can be
undone and no two phrases share a counter. Within a place, entries are sorted, so that filters of
different shards merge place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from conflux.llm.words import mixed

#: Phrases that a shard holds before it hands on its filter.
SHARD_PHRASES = 3_000_000


def _spread(rest: np.ndarray) -> np.ndarray:
    """A hash of each row of ids."""
    total = np.zeros(len(rest), np.uint64)
    for column in rest.T:
        total = mixed(total + column)
    return total


def permuted(phrases: np.ndarray) -> np.ndarray:
    """Spread the first id of each phrase by the others. Applied again, it gives back the phrases."""
    keys = phrases.copy()
    keys[:, 0] ^= _spread(phrases[:, 1:])
    return keys


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys, keep each once and add up its counts."""
    order = np.argsort(keys[:, 0], kind="stable")
    keys, counts = keys[order], counts[order]
    same_first = keys[1:, 0] == keys[:-1, 0]
    same = same_first & (keys[1:] == keys[:-1]).all(axis=1)
    if (same != same_first).any():  # different phrases with an equal first number
        order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
        same = (keys[1:] == keys[:-1]).all(axis=1)
    begins = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), ~same]))
    return keys[begins], np.add.reduceat(counts, begins) if len(begins) else counts


def _places(phrases: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """The filter of a shard: one row per quotient, with its remainders and counts column by column."""
    keys = permuted(np.concatenate(phrases))
    keys, counts = counted(keys, np.ones(len(keys), np.uint64))
    quotients, begins = np.unique(keys[:, 0] >> np.uint64(64 - bits), return_index=True)
    ends = np.append(begins[1:], len(keys))
    entries = [
        np.vstack([keys[begin:end].T, counts[begin:end]]).tobytes() for begin, end in zip(begins, ends, strict=True)
    ]
    return pa.RecordBatch.from_arrays([pa.array(quotients.view(np.int64)), pa.array(entries, pa.large_binary())], ["quotient", "entries"])


def shard_filters(phrases: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of a shard into filters of 2 to the power of `bits` places."""
    held, n = [], 0
    for some in phrases:
        held.append(some)
        n += len(some)
        if n >= SHARD_PHRASES:
            yield _places(held, bits)
            held, n = [], 0
    if n:
        yield _places(held, bits)


FILTER_SCHEMA = "quotient bigint, entries binary"


def merged(filters: DataFrame, size: int, at_least: int) -> DataFrame:
    """(phrase, n) for the phrases of `size` ids that all shards together counted often enough."""

    def merge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part.as_py(), np.uint64).reshape(size + 1, -1).T for part in table.column("entries")]
        entries = np.concatenate(parts)
        keys, counts = counted(entries[:, :size], entries[:, size])
        often = counts >= at_least
        phrases = permuted(keys[often])
        ends = np.arange(0, size * len(phrases) + 1, size, dtype=np.int32)
        return pa.table({
            "phrase": pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases.ravel().view(np.int64))),
            "n": pa.array(counts[often].astype(np.int64)),
        })

    return filters.groupBy("quotient").applyInArrow(merge, "phrase array<bigint>, n bigint")
