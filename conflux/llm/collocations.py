"""Phrases whose words stand together more often than by chance, from exact counts over all documents.

Phrases are counted by length, from one word to five. A phrase can only be frequent if the phrases one
word shorter at its front and back are, so each pass counts only those. Which phrases a pass may skip is
told by a bitmap of fixed size; what it lets through wrongly is counted and then dropped, so counts are exact
whatever the bitmap holds. Shards count into quotient filters, which are merged place by place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.llm.counting_filter import FILTER_SCHEMA, merged, shard_filters
from conflux.llm.stored import stored
from conflux.llm.words import Words, gram_hashes, hashed_words, in_parts
from conflux.session import read_table

#: Bytes that end a piece of text, which no phrase crosses, and those that separate words within it.
PIECE_ENDS = b".,;:!?\n\x0b\f\r"
WORD_ENDS = b" \t"
MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Bits of the map of frequent phrases that every task holds: 8 MB.
MAP_BITS = 26
#: Phrases of all shards in one place of the merged filter, on average and at most.
PLACE_PHRASES = 1_000_000


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of (lang, text) rows, the id of each word in its language, and the piece that it is in."""
    words = hashed_words(batch.column(1), PIECE_ENDS + WORD_ENDS)
    langs = batch.column(0).dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in langs.dictionary.to_pylist()]
    text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    ids = words.hashes ^ np.array(salts, np.uint64)[langs.indices.to_numpy(zero_copy_only=False)][text]
    ending = np.zeros(256, bool)
    ending[list(PIECE_ENDS)] = True
    # Both parts grow along the batch, so the sum differs wherever the text or the piece does.
    return words, ids, text + np.searchsorted(np.flatnonzero(ending[words.data]), words.starts)


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, lang, word, n) for the different words of each part of the rows."""
    ending = np.zeros(256, bool)
    ending[list(PIECE_ENDS + WORD_ENDS)] = True
    for batch in in_parts(batches, 1, 100_000):
        words, ids, _ = _words(batch)
        ids, places, counts = np.unique(ids, return_index=True, return_counts=True)
        starts = words.starts[places]
        text = np.searchsorted(words.bounds, starts, side="right")
        gaps = np.append(np.flatnonzero(ending[words.data]), len(words.data))
        ends = np.minimum(gaps[np.searchsorted(gaps, starts)], words.bounds[text])
        data = words.data.tobytes()
        texts = [data[start:end].lower() for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), pc.take(batch.column(0), pa.array(text - 1)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)],
            ["id", "lang", "word", "n"],
        )


def word_counts(texts: DataFrame) -> DataFrame:
    """(id, lang, word, n) for every word of every language in (lang, text) rows."""
    return (
        texts.mapInArrow(_word_rows, "id bigint, lang string, word string, n bigint")
        .groupBy("id").agg(F.min("lang").alias("lang"), F.min("word").alias("word"), F.max("word").alias("other"), F.sum("n").alias("n"))
    )


def frequency_map(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for the hash of every phrase of `size` ids: 2 to the power of MAP_BITS bits, however many there are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            place = gram_hashes(ids, size)[::size] >> np.uint64(64 - MAP_BITS)
            bits = np.uint64(1) << (place & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], ["cell", "bits"])

    rows = phrases.select("phrase").mapInArrow(places, "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    cells[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return cells


def phrases_of(texts: DataFrame, size: int, shorter: DataFrame, at_least: int, bits: int) -> DataFrame:
    """(phrase, n) for the frequent phrases of `size` words, given those one word shorter."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequency_map(shorter, size - 1))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in in_parts(batches, 1, 100_000):
            _, ids, pieces = _words(batch)
            place = gram_hashes(ids, size - 1) >> np.uint64(64 - MAP_BITS)
            known = (frequent.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
            whole = pieces[size - 1 :] == pieces[: len(pieces) - size + 1]
            at = np.flatnonzero(whole & known[:-1] & known[1:]) if len(whole) else np.zeros(0, np.int64)
            yield np.column_stack([ids[at + i] for i in range(size)])

    filters = texts.mapInArrow(lambda batches: shard_filters(phrases(batches), bits), FILTER_SCHEMA)
    found = stored(merged(filters, size, at_least), f"phrases-{size}")
    frequent.unpersist()
    return found


def collocations(
    documents: DataFrame,
    at_least: int = MIN_COUNT,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Score the phrases of two to five words that occur `at_least` times in their language.

    Returns lang, phrase, a (its count), l and r (the counts of its parts at the weakest cut), n (all words of
    the language) and score, 1000 * a * n / (l * r) rounded down. A phrase is left out if a longer one
    contains it each time. A to Z count as lower case, a null text is empty, a null language is "und", and
    other columns are ignored. An empty table gives an empty result.
    """
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(word_counts(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = sum(row["n"] for row in totals.collect())  # one row per language
    bits = max(1, (n_words // PLACE_PHRASES).bit_length())

    words = words.where(F.col("n") >= at_least)
    clash = words.where("word != other").first()
    if clash:
        raise ValueError(f"two words have one id: {clash['word']!r} and {clash['other']!r}")
    found = [words.select(F.array("id").alias("phrase"), "n")]
    for size in range(2, MAX_WORDS + 1):
        found.append(phrases_of(texts, size, found[-1], at_least, bits))
    return scored(found, words, totals)


def scored(found: list[DataFrame], words: DataFrame, totals: DataFrame) -> DataFrame:
    """Score the phrases of two words and more. `found` has the phrases of each length, from one on."""
    # A phrase inside a longer one is inside one that is longer by a word, with at least as many occurrences.
    phrases, parts = [], found[0]
    for size, (own, longer) in enumerate(zip(found[1:], [*found[2:], None], strict=True), 2):
        parts = parts.union(own)
        if longer is not None:
            inside = longer.select(F.explode(F.array(F.slice("phrase", 1, size), F.slice("phrase", 2, size))).alias("phrase"), "n")
            own = own.join(inside, ["phrase", "n"], "left_anti")
        phrases.append(own)
    phrases = reduce(DataFrame.union, phrases).withColumnRenamed("n", "a")

    named = (
        phrases.select("phrase", "a", F.posexplode("phrase").alias("place", "id"))
        .join(words.select("id", "lang", "word"), "id")
        .groupBy("phrase", "a").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .withColumn("text", F.array_join("words.word", " "))
        .join(totals, "lang")
    )
    cuts = (
        named.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
        .withColumn("left", F.slice("phrase", F.lit(1), F.col("cut")))
        .withColumn("right", F.slice("phrase", F.col("cut") + 1, F.size("phrase") - F.col("cut")))
        .join(parts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
        .join(parts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
        # Decimals of 38 digits, as the products pass 64 bits; div drops the fraction.
        .withColumn("score", F.expr("(1000BD * a * n) div (cast(l as decimal(19, 0)) * r)"))
    )
    return (
        cuts.groupBy("lang", F.col("text").alias("phrase"), "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def best_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language, ranked by score."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        collocations(read_table(spark, tables_dir, "documents"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
