"""Token sequences as length-delimited binary records, with an offset index for shuffled reads.

A shard file is a run of records, each framed like a TFRecord: the payload's length (unsigned
64-bit), the masked CRC-32C of those eight bytes, the payload, and the masked CRC-32C of the
payload, all little-endian. A payload is one document's token ids, two bytes each if the
vocabulary fits, else four. The index is a table with one row per record, so that a reader can
fetch any record alone, in any order.

Files carry a name of their own for each attempt at a task, and the index names only those of the
attempts that counted. Files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.llm.stored import stored
from conflux.llm.tokens import encoder, tokenizer_path
from conflux.session import read_table, scratch_path

END_TOKEN = 0
#: The polynomial of CRC-32C, bits reversed, and the constant that masks stored checksums.
CRC32C_POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
HEADER, FOOTER = 12, 4
_LANE = 64

INDEX = (
    "shard int, path string, byte_offset bigint, byte_length bigint, "
    "shard_start bigint, n_tokens bigint, id_bytes int"
)


@cache
def _two_byte_steps() -> np.ndarray:
    """What the checksum register becomes after two bytes, by its low 16 bits."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = np.where(table & 1, table >> 1 ^ CRC32C_POLYNOMIAL, table >> 1).astype(np.uint32)
    return table


@cache
def _zeros(power: int) -> np.ndarray:
    """Tables that move a register past 2**power zero bytes: one per byte of the register."""
    if power == 0:
        steps = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            steps = np.where(steps & 1, steps >> 1 ^ CRC32C_POLYNOMIAL, steps >> 1).astype(np.uint32)
        byte = np.arange(256, dtype=np.uint32)
        return np.stack([steps, byte, byte << 8, byte << 16])
    half = _zeros(power - 1)
    return np.stack([_past_zeros(row, half) for row in half])


def _past_zeros(register: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return (
        tables[0][register & 255]
        ^ tables[1][register >> 8 & 255]
        ^ tables[2][register >> 16 & 255]
        ^ tables[3][register >> 24]
    )


def _moved(register: np.ndarray, counts: np.ndarray, unit: int) -> np.ndarray:
    """Each register moved past its own count of zero bytes, in units of 2**unit bytes."""
    for bit in range(int(counts.max(initial=0)).bit_length()):
        chosen = counts >> bit & 1 == 1
        register[chosen] = _past_zeros(register[chosen], _zeros(unit + bit))
    return register


def masked_crc32c(parts: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each part, computed for all of them side by side.

    The checksum is linear, so 64-byte lanes of every part run through it in step and are then
    moved to their places and combined.
    """
    if not parts:
        return np.zeros(0, np.uint32)
    sizes = np.array([len(part) for part in parts])
    lanes = np.maximum(-(-sizes // _LANE), 1)
    padded = b"".join([bytes(int(n) * _LANE - len(part)) + part for n, part in zip(lanes, parts, strict=True)])
    words = np.frombuffer(padded, "<u2").reshape(-1, _LANE // 2)
    steps, register = _two_byte_steps(), np.zeros(len(words), np.uint32)
    for column in np.ascontiguousarray(words.T):
        register = steps[(register ^ column) & 0xFFFF] ^ register >> 16
    first = np.cumsum(lanes) - lanes
    after = np.repeat(first + lanes, lanes) - np.arange(len(words)) - 1
    joined = np.bitwise_xor.reduceat(_moved(register, after, _LANE.bit_length() - 1), first)
    begun = _moved(np.full(len(parts), 0xFFFFFFFF, np.uint32), sizes, 0)
    crc = joined ^ begun ^ np.uint32(0xFFFFFFFF)
    return (crc >> 15 | crc << 17) + np.uint32(MASK_DELTA)


def framed(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a record."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    heads, tails = masked_crc32c(lengths).astype("<u4"), masked_crc32c(payloads).astype("<u4")
    return [
        length + head.tobytes() + payload + tail.tobytes()
        for length, head, payload, tail in zip(lengths, heads, payloads, tails, strict=True)
    ]


def unframed(records: list[bytes]) -> list[bytes]:
    """The payloads of records; a record that doesn't match its checksums is an error."""
    payloads = [record[HEADER:-FOOTER] for record in records]
    for record, right in zip(records, framed(payloads), strict=True):
        if record != right:
            raise ValueError("a record does not match its length or checksums")
    return payloads


def write_records(
    documents: DataFrame,
    tokenizer: str,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Encode all documents, write them to shard files in ascending id order, and return the index.

    The index has the id column, shard (in order), path, byte_offset, byte_length, shard_start
    (token ids of the shard before the record), n_tokens and id_bytes. A null or empty text is a
    record of just the end token. Null ids come first; rows with the same id are ordered by their
    text's hash. Other columns are ignored. The index is stored; `folder` must be reachable by all
    executors, as a path or URI that pyarrow can open.
    """
    ordered = (
        documents.select(F.col(id_column), F.col(text_column).alias("__text"))
        .withColumn("__tie", F.xxhash64("__text"))
        .repartitionByRange(F.col(id_column).asc_nulls_first(), "__tie")
        .sortWithinPartitions(F.col(id_column).asc_nulls_first(), "__tie")
        .drop("__tie")
    )
    schema = ordered.select(id_column).schema.simpleString()[len("struct<") : -1].replace(":", " ", 1)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer, drops_space=False)
        id_bytes = 2 if texts.known.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = end_token.to_bytes(4, "little")
        shard = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        place = start = 0
        stream = None
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                if stream is None:
                    store.create_dir(path, recursive=True)
                    name = f"shard-{shard:06d}-{uuid.uuid4().hex}.rec"
                    stream = store.open_output_stream(f"{path}/{name}")
                ids = [np.frombuffer(texts.encode(text.as_py()) + end, "<u4") for text in batch.column(1)]
                records = framed([each.astype(f"<u{id_bytes}").tobytes() for each in ids])
                stream.write(b"".join(records))
                sizes = np.array([len(record) for record in records])
                counts = np.array([len(each) for each in ids])
                n = len(records)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(n, shard), pa.int32()),
                        pa.array([f"{folder}/{name}"] * n),
                        pa.array(place + np.cumsum(sizes) - sizes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(start + np.cumsum(counts) - counts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(np.full(n, id_bytes), pa.int32()),
                    ],
                    [id_column, *(column.split()[0] for column in INDEX.split(", "))],
                )
                place += int(sizes.sum())
                start += int(counts.sum())
        if stream is not None:
            stream.close()

    return stored(ordered.mapInArrow(written, f"{schema}, {INDEX}"), "record-index")


def read_records(index: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Fetch the records that rows of an index name, in any order, and check them.

    Returns the id column, shard, shard_start and token_ids (little-endian unsigned 32-bit).
    Records that follow each other in a file are fetched in one read.
    """
    source = index.select(id_column, "shard", "shard_start", "path", "byte_offset", "byte_length", "id_bytes")
    schema = source.select(id_column).schema.simpleString()[len("struct<") : -1].replace(":", " ", 1)

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                path, offset, size, id_bytes = (batch.column(i).to_pylist() for i in range(3, 7))
                records: list[bytes] = []
                while len(records) < batch.num_rows:
                    first = last = len(records)
                    while (
                        last + 1 < batch.num_rows
                        and path[last + 1] == path[first]
                        and offset[last + 1] == offset[last] + size[last]
                    ):
                        last += 1
                    if opened != path[first]:
                        store, name = fs.FileSystem.from_uri(path[first])
                        opened, stream = path[first], store.open_input_file(name)
                    data = stream.read_at(offset[last] + size[last] - offset[first], offset[first])
                    for i in range(first, last + 1):
                        begin = offset[i] - offset[first]
                        records.append(data[begin : begin + size[i]])
                ids = [
                    np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes()
                    for payload, width in zip(unframed(records), id_bytes, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(ids, pa.binary())],
                    [id_column, "shard", "shard_start", "token_ids"],
                )

    return source.mapInArrow(fetched, f"{schema}, shard int, shard_start bigint, token_ids binary")


def shard_starts(index: DataFrame) -> DataFrame:
    """Token ids in all shards before each one: (shard, before). One row per shard file."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def written_and_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary records and describe each document as read from the files."""
    folder = scratch_path(spark, "records")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    index = write_records(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), folder)
    read = read_records(index).select(
        "doc_id", "shard", "shard_start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
    return read.join(shard_starts(index), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )
