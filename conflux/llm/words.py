"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A text's words are runs of bytes of its UTF-8 form that belong to a class. Texts are read in blocks
that end between words, so memory beyond one hash per word stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: white space only, or everything in ASCII but digits and letters.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Bytes of text in one part of a batch, and in one block of hashing.
PART_BYTES = 16_000_000
_BLOCK = 2_000_000
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACES = _random.integers(0, 1 << 64, 4096, dtype=np.uint64) | np.uint64(1)
_GRAM_PLACES = _random.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


def in_parts(batches: Iterator[pa.RecordBatch], column: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most `rows` rows and about PART_BYTES of text in a column.

    A longer text is alone in its batch. At the end, memory of earlier batches goes back to the system, as the
    worker process waits for other tasks and would keep it from them.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            full = np.searchsorted(ends, (ends[at - 1] if at else 0) + PART_BYTES, side="right")
            stop = min(max(int(full), at + 1), at + rows)
            yield batch.slice(at, stop - at)
            at = stop
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Word hashes of a batch of texts; text i has the words from first[i] up to first[i + 1].

    Word w begins at byte starts[w] of data, where text i lies from bounds[i] up to bounds[i + 1].
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def hashed_words(texts: pa.Array, separators: bytes) -> Words:
    """Hash every word of every text, with A to Z as lower case. A null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        stop = min(at + _BLOCK, end)
        while stop < end and inside[data[stop]]:
            stop += 1
        block = data[at:stop]
        word = inside[block]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        edges = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)] - at
        begins[edges] = word[edges]
        start = np.flatnonzero(begins)
        if len(start):
            place = np.arange(len(block))
            place[start[0] :] -= np.repeat(start, np.diff(start, append=len(block)))
            values = _BYTE_VALUES[block] * _PLACES[place & 4095]
            values[~word] = 0
            hashes.append(mixed(np.add.reduceat(values, start)))
            starts.append(start + at)
        at = stop
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(starts, bounds), starts, data, bounds)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words of one sequence."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _GRAM_PLACES[0]
    for i in range(1, size):
        total += words[i : i + n] * _GRAM_PLACES[i]
    return mixed(total)
