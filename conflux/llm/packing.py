"""Packing tokenized documents into fixed-length training sequences by minimum bin slack.

Every document is encoded and closed with an end token. Full sequences are cut off its front;
what remains joins a pool of remainders. For each sequence a subset-sum program over a bitset of
reachable lengths picks the multiset of remaining lengths that fills it closest to capacity. Any
slack left is filled by cutting one more remainder, so only the last tokens of a task are short of
a sequence; they go into sequences whose lengths are powers of two, which need no padding.

One task packs the documents of its own partition and never spreads a sequence over tasks. There
is no shuffle, memory is bounded by the pool, and a lost task is repeated as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm.tokens import encoder, tokenizer_path
from conflux.session import read_table

CAPACITY = 2048
END_TOKEN = 1
#: Tokens a task gathers before it packs them, and bytes of ids in one batch of results.
POOL_TOKENS = 4_000_000
BATCH_BYTES = 8_000_000

PIECES = (
    "start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def best_fill(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length fill `capacity` best: {length: count}, never more than there are.

    `lengths` maps a length to how many remainders have it. The longest one that fits is always
    taken, as it is the hardest to place. The others come from the reachable sums, a bitset with
    bit s set if some multiset sums to s. Backtracking over the bitsets yields the counts.
    """
    first = max((length for length in lengths if length <= capacity), default=0)
    if not first:
        return {}
    target = capacity - first
    within = (1 << (target + 1)) - 1
    reachable, steps = 1, []
    for length in sorted(lengths, reverse=True):
        left = min(lengths[length] - (length == first), target // length)
        part = 1
        while left > 0 and not reachable >> target & 1:
            take = min(part, left)
            steps.append((reachable, length, take))
            reachable |= reachable << length * take & within
            left -= take
            part *= 2
    total, chosen = reachable.bit_length() - 1, {first: 1}
    for before, length, count in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + count
            total -= length * count
    return chosen


class Packer:
    """Packs pieces of documents; a piece is (document, start, length)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pool: dict[int, list[tuple]] = {}
        self.tokens = 0

    def add(self, document, start: int, length: int) -> None:
        if length:
            self.pool.setdefault(length, []).append((document, start, length))
            self.tokens += length

    def take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.tokens -= length
        return piece

    def cut(self, room: int) -> tuple:
        """The first `room` tokens of the shortest remainder longer than that."""
        document, start, length = self.take(min(length for length in self.pool if length > room))
        self.add(document, start + room, length - room)
        return document, start, room

    def full_sequences(self) -> Iterator[list[tuple]]:
        """Sequences filled to capacity, until less than one is left in the pool."""
        while self.tokens >= self.capacity:
            chosen = best_fill({length: len(pieces) for length, pieces in self.pool.items()}, self.capacity)
            times = min(len(self.pool[length]) // count for length, count in chosen.items())
            room = self.capacity - sum(length * count for length, count in chosen.items())
            for _ in range(1 if room else times):
                sequence = [self.take(length) for length, count in chosen.items() for _ in range(count)]
                while room:
                    if any(length > room for length in self.pool):
                        sequence.append(self.cut(room))
                        room = 0
                    else:
                        sequence.append(self.take(max(self.pool)))
                        room -= sequence[-1][2]
                yield sequence

    def last_sequences(self) -> Iterator[list[tuple]]:
        """What is left, in sequences whose lengths are powers of two."""
        while self.tokens:
            room, sequence = 1 << self.tokens.bit_length() - 1, []
            while room:
                longest = max(self.pool)
                sequence.append(self.take(longest) if longest <= room else self.cut(room))
                room -= sequence[-1][2]
            yield sequence


def pack(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Pack all documents into sequences of `capacity` tokens; one row per piece of a document.

    Returns the id column, start (the document's tokens before the piece), length, token_ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (within the sequence).
    Every token lies in exactly one piece; sequences have no padding. A null or empty text is a
    document of just the end token. Repeated rows are packed once each; other columns are ignored.
    """
    # The largest power of two is the capacity itself, so it must be one for the short tail.
    if capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    source = documents.select(F.col(id_column), F.col(text_column).alias("__text"))
    schema = source.select(id_column).schema.simpleString()[len("struct<") : -1].replace(":", " ", 1)
    end = end_token.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, drops_space=True).encode
        packer = Packer(capacity)
        sequence_id = TaskContext.get().partitionId() << 33
        columns: list[list] = [[] for _ in range(7)]
        size = 0
        id_type = None

        def rows() -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
            for values in columns:
                values.clear()
            return pa.RecordBatch.from_arrays(
                arrays, [id_column, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            )

        def lay_out(sequences: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id, size
            for sequence in sequences:
                offset = 0
                for (doc_id, ids), start, length in sequence:
                    part = ids[4 * start : 4 * (start + length)]
                    row = (doc_id, start, length, part, len(ids) // 4, sequence_id, offset)
                    for values, value in zip(columns, row, strict=True):
                        values.append(value)
                    offset += length
                    size += len(part)
                sequence_id += 1
                if size >= BATCH_BYTES:
                    size = 0
                    yield rows()

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                document = (doc_id, encode(text.as_py()) + end)
                n = len(document[1]) // 4
                whole = n - n % capacity
                yield from lay_out([(document, start, capacity)] for start in range(0, whole, capacity))
                packer.add(document, whole, n - whole)
                if packer.tokens >= POOL_TOKENS:
                    yield from lay_out(packer.full_sequences())
        if id_type is not None:
            yield from lay_out(packer.full_sequences())
            yield from lay_out(packer.last_sequences())
            yield rows()

    return source.mapInArrow(packed, f"{schema}, {PIECES}")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
