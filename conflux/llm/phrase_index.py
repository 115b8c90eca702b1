"""A positional inverted index over training documents, and phrase search in it.

The index is cut into segments of up to a thousand documents. A segment stores each distinct word's
hash with the ascending positions where it stands, so building one needs no shuffle and searching
reads only the index. A phrase is found from its rarest word: that word's positions, less its place
in the phrase, are intersected with the likewise adjusted positions of the next rarest words. What
is left after the last word are the matches. Each word may stray by a few places in a proximity
match; an exact match is one where none does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm.stored import stored
from conflux.llm.words import PUNCTUATION, gram_hashes, hashed_words, in_parts
from conflux.session import read_table

WINDOW_WORDS = 10
#: Places that each word of a proximity match may stray from its place in the phrase.
STRAY = 2
#: Unused positions between two documents, so that no match spans both.
GAP = WINDOW_WORDS + 2 * STRAY
#: Words of test items that are searched for at a time.
BLOCK_WORDS = 2_000_000


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index all words of all documents and store the index; one row per segment.

    Returns segment, ids and n_words (one entry per document), words (the distinct word hashes,
    ascending), counts (positions per word) and positions (one word's after the other's), the last
    three as little-endian integers. Words are runs of ASCII letters, digits and non-ASCII
    characters, without regard to ASCII case. A null text has no words. Other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in in_parts(batches, 1, 1000):
            found = hashed_words(batch.column(1), PUNCTUATION)
            n_words = np.diff(found.first)
            order = np.argsort(found.hashes, kind="stable")
            ordered = found.hashes[order]
            begin = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
            counts = np.diff(begin, append=len(ordered))
            positions = order + GAP * (np.searchsorted(found.first, order, side="right") - 1)
            one = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment], pa.int64()),
                    pa.ListArray.from_arrays(one, batch.column(0)),
                    pa.ListArray.from_arrays(one, pa.array(n_words, pa.int64())),
                    pa.array([ordered[begin].astype("<u8").tobytes()], pa.binary()),
                    pa.array([counts.astype("<u4").tobytes()], pa.binary()),
                    pa.array([positions.astype("<u4").tobytes()], pa.binary()),
                ],
                ["segment", "ids", "n_words", "words", "counts", "positions"],
            )
            segment += 1

    schema = f"segment bigint, ids array<{kind}>, n_words array<bigint>, words binary, counts binary, positions binary"
    return stored(documents.select(id_column, text_column).mapInArrow(indexed, schema), "phrase-index")


class Postings:
    """One segment's lists of positions."""

    def __init__(self, words: bytes, counts: bytes, positions: bytes):
        self.words = np.frombuffer(words, "<u8")
        self.counts = np.frombuffer(counts, "<u4").astype(np.int64)
        self.begin = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(positions, "<u4").astype(np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the list of each word begins, and how long it is (0 if the word is absent)."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.begin[at], np.where(self.words[at] == words, self.counts[at], 0)

    def holds(self, begin: np.ndarray, count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the list at `begin` with `count` positions has one from low to high."""
        first, last = begin.copy(), begin + count
        while (searching := first < last).any():
            middle = (first + last) // 2
            below = self.positions[np.minimum(middle, len(self.positions) - 1)] < low
            first = np.where(searching & below, middle + 1, first)
            last = np.where(searching & ~below, middle, last)
        found = self.positions[np.minimum(first, len(self.positions) - 1)]
        return (first < begin + count) & (found <= high)

    def matches(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, start, exact) of every match of phrases that have the same number of words."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        begin, count = self.find(phrases)
        possible = np.flatnonzero(count.min(axis=1) > 0)
        begin, count = begin[possible], count[possible]
        rarest = np.argsort(count, axis=1, kind="stable")
        rows = np.arange(len(possible))
        place = rarest[:, 0]
        n = count[rows, place]
        phrase = np.repeat(rows, n)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
        start = self.positions[begin[phrase, place[phrase]] + within] - place[phrase]
        exact = np.ones(len(start), bool)
        for i in range(1, phrases.shape[1]):
            place = rarest[phrase, i]
            due, lists = start + place, (begin[phrase, place], count[phrase, place])
            kept = self.holds(*lists, due - STRAY, due + STRAY)
            exact &= self.holds(*lists, due, due)
            phrase, start, exact = phrase[kept], start[kept], exact[kept]
        return possible[phrase], start, exact


def item_windows(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct windows of test items, by length: (item number of each, word hashes of each)."""
    found = hashed_words(texts, PUNCTUATION)
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i in range(len(texts)):
        words = found.of(i)
        size = min(len(words), WINDOW_WORDS)
        if size:
            _, distinct = np.unique(gram_hashes(words, size), return_index=True)
            windows = np.lib.stride_tricks.sliding_window_view(words, size)[distinct]
            by_length.setdefault(size, []).append((i, windows))
    return [
        (np.concatenate([np.full(len(w), i) for i, w in parts]), np.concatenate([w for _, w in parts]))
        for parts in by_length.values()
    ]


def search(index: DataFrame, items: list[str], texts: list[str | None]) -> DataFrame:
    """Find test items in an index: (segment, document, item_id, spans, near) per document and item.

    document counts from 0 within the segment. spans are the stretches of its words inside exact
    matches (first word, and one past the last), merged and ascending. An item with an empty list
    has proximity matches only. Pairs without any match have no row.
    """
    sent = index.sparkSession.sparkContext.broadcast((items, item_windows(pa.array(texts, pa.string()))))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, windows = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                segment, n_words, *lists = (column[row].as_py() for column in batch.columns)
                first = np.cumsum([0, *n_words]) + GAP * np.arange(len(n_words) + 1)
                postings, matches = Postings(*lists), []
                for item, phrases in windows:
                    phrase, start, exact = postings.matches(phrases)
                    document = np.searchsorted(first, np.maximum(start, 0) + STRAY, side="right") - 1
                    begin = start - first[document]
                    matches.append(np.stack([document, item[phrase], begin, begin + phrases.shape[1], exact], axis=1))
                spans: dict[tuple[int, int], list[list[int]]] = {}
                joined = np.concatenate(matches) if matches else np.zeros((0, 5), np.int64)
                for document, item, begin, end, exact in joined[np.lexsort(joined.T[::-1])].tolist():
                    span = spans.setdefault((document, item), [])
                    if exact and span and begin <= span[-1][1]:
                        span[-1][1] = max(span[-1][1], end)
                    elif exact:
                        span.append([begin, end])
                pairs = pa.list_(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment] * len(spans), pa.int64()),
                        pa.array([document for document, _ in spans], pa.int32()),
                        pa.array([items[item] for _, item in spans], pa.string()),
                        pa.array(list(spans.values()), pairs),
                    ],
                    ["segment", "document", "item_id", "spans"],
                )

    return index.select("segment", "n_words", "words", "counts", "positions").mapInArrow(
        found, "segment bigint, document int, item_id string, spans array<array<bigint>>"
    )


def contaminated_words(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Say for every document which test items it holds, and how many of its words they cover.

    A window is 10 consecutive words of an item, or the whole of a shorter one. Returns the id
    column, n_words, n_hit (words inside any occurrence of a window), item_ids (sorted as text) and
    near_item_ids (items with a window whose words all stand within two places of where they
    should). Items are searched for in blocks of a bounded number of words. An item without an id
    counts under the id ''. Null texts have no words. Repeated documents each have a row; items
    with the same id count once. Other columns are ignored.
    """
    index = build_index(documents, id_column, text_column)
    ids, texts, size, found = [], [], 0, []
    for item_id, text in items.select(F.col(item_column).cast("string"), item_text_column).toLocalIterator():
        ids.append(item_id or "")
        texts.append(text)
        size += len(text or "") // 2
        if size >= BLOCK_WORDS:
            found.append(search(index, ids, texts))
            ids, texts, size = [], [], 0
    found.append(search(index, ids, texts))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    covered = """aggregate(array_sort(flatten(collect_list(spans))), array(0L, 0L),
        (done, span) -> array(done[0] + greatest(0L, span[1] - greatest(span[0], done[1])),
                              greatest(done[1], span[1])),
        done -> done[0])"""
    hits = matches.groupBy("segment", "document").agg(
        F.expr(covered).alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("spans") > 0, F.col("item_id")))).alias("item_ids"),
        F.array_sort(F.collect_set("item_id")).alias("near_item_ids"),
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("document", "row"))
    none = F.array().cast("array<string>")
    return rows.join(hits, ["segment", "document"], "left").select(
        F.col("row.ids").alias(id_column),
        F.col("row.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, and which ones, as a digest of their ids."""
    found = contaminated_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
