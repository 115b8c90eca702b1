"""Document quality by ordinal regression on graded ratings.

A cumulative-link model gives each document one score, the sum of shared weights of its hashed words
and of its layout, and places ordered thresholds on it: the probability of reaching grade k is the
logistic function of score - threshold[k]. From these tail probabilities follow the expected grade
and the choice of documents.

The model is fitted on a bounded sample of rated documents. Everything else covers all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from conflux.llm.words import PUNCTUATION, hashed_words, in_parts
from conflux.session import read_table

#: Rated documents that the model is fitted on, at most.
SAMPLE = 20_000
WORD_BUCKETS = 1 << 18
#: A word has a weight if at least so many documents of the sample have it.
MIN_DOCUMENTS = 15
STEPS, RATE, DECAY = 300, 0.1, 1e-3

#: Characters whose share of a text tells about its layout, by kind.
_KINDS = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "mark": b"#*$%&|<>{}[]=_~^\\/",
    "shout": b"!?",
    "stop": b".,;:",
    "line": b"\n",
}
_SHARES = np.array([0.002, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.6])
_LENGTHS = np.array([1, 5, 10, 20, 50, 100, 300, 1000, 3000])
_LAYOUT = (len(_KINDS) + 2) * 10
FEATURES = WORD_BUCKETS + _LAYOUT


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) for each distinct word bucket and each trait of layout of each text.

    The traits are classes of: the share of each kind of character, the number of words, and the
    share of words that repeat earlier ones.
    """
    words = hashed_words(texts, PUNCTUATION)
    counts = np.diff(words.first)
    bucket = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    pairs = np.unique(np.repeat(np.arange(len(texts)), counts) * WORD_BUCKETS + bucket)
    document, bucket = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    repeated = 1 - np.bincount(document, minlength=len(texts)) / np.maximum(counts, 1)
    shares = np.zeros((len(_KINDS), len(texts)))
    for i, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        for kind, letters in enumerate(_KINDS.values()):
            shares[kind, i] = (len(data) - len(data.translate(None, letters))) / max(len(data), 1)
    traits = [np.searchsorted(_SHARES, share, side="right") for share in shares]
    traits += [np.searchsorted(_LENGTHS, counts, side="right"), np.minimum(repeated * 10, 9).astype(np.int64)]
    layout = [WORD_BUCKETS + 10 * i + trait for i, trait in enumerate(traits)]
    rows = np.tile(np.arange(len(texts)), len(layout))
    return np.concatenate([document, rows]), np.concatenate([bucket, *layout])


@dataclass
class GradeModel:
    """Weights of features and ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """The probability of reaching each grade above the lowest, one row per text."""
        document, feature = features(texts)
        score = np.bincount(document, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def fit(grades: np.ndarray, document: np.ndarray, feature: np.ndarray, n_grades: int) -> GradeModel:
    """Fit by gradient steps on the likelihood of the grades; (document, feature) as from features()."""
    common = np.bincount(feature, minlength=FEATURES) >= min(MIN_DOCUMENTS, max(len(grades) // 20, 1))
    kept = common[feature]
    document, feature = document[kept], feature[kept]
    names, column = np.unique(feature, return_inverse=True)
    weights, gaps = np.zeros(len(names)), np.zeros(n_grades - 1)
    moment, spread = np.zeros(len(names) + n_grades - 1), np.zeros(len(names) + n_grades - 1)
    for step in range(1, STEPS + 1):
        # The first gap is the lowest threshold; the others are logarithms of distances between them.
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        score = np.bincount(document, weights[column], minlength=len(grades))
        reach = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        tail = np.hstack([np.ones((len(grades), 1)), reach, np.zeros((len(grades), 1))])
        slope = tail * (1 - tail)
        rows = np.arange(len(grades))
        likely = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        by_score = (slope[rows, grades] - slope[rows, grades + 1]) / likely / len(grades)
        by_threshold = np.zeros((len(grades), n_grades + 1))
        by_threshold[rows, grades] -= slope[rows, grades] / likely / len(grades)
        by_threshold[rows, grades + 1] += slope[rows, grades + 1] / likely / len(grades)
        onward = np.cumsum(by_threshold.sum(axis=0)[1:-1][::-1])[::-1]
        onward[1:] *= np.exp(gaps[1:])
        ascent = np.concatenate([np.bincount(column, by_score[document], minlength=len(names)) - DECAY * weights, onward])
        moment = 0.9 * moment + 0.1 * ascent
        spread = 0.99 * spread + 0.01 * ascent**2
        move = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights += move[: len(names)]
        gaps += move[len(names) :]
    everything = np.zeros(FEATURES)
    everything[names] = weights
    return GradeModel(everything, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def fit_grades(
    documents: DataFrame, ratings: DataFrame, n_grades: int, sample: int = SAMPLE,
    id_column: str = "doc_id", text_column: str = "text", grade_column: str = "grade",
) -> GradeModel:
    """Fit the model on at most `sample` rated documents, chosen by a hash of their ids.

    Grades run from 0 to n_grades - 1. A document with several ratings has the lowest of them.
    Ratings without an id or a grade, and those without a document, are left out.
    """
    rated = ratings.select(F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")).dropna()
    chosen = rated.groupBy("id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("id"), "id").limit(sample)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1, 500):
            document, feature = features(batch.column(1))
            order = np.argsort(document, kind="stable")
            ends = np.searchsorted(document[order], np.arange(batch.num_rows + 1))
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature[order], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["grade", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema({"grade": pa.int32(), "features": pa.list_(pa.int32())}))
        if table.num_rows:
            found = table.column("features").combine_chunks()
            document = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            model = fit(table.column("grade").to_numpy(), document, found.flatten().to_numpy(), n_grades)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tolist()]), pa.array([model.thresholds.tolist()])], ["weights", "thresholds"])

    # The sample is bounded, so it can be broadcast, and one task can fit the model on its features.
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described_sample = texts.join(F.broadcast(chosen), "id").select("grade", "text").mapInArrow(described, "grade int, features array<int>")
    model = described_sample.repartition(1).mapInArrow(fitted, "weights array<double>, thresholds array<double>").toArrow()
    if not model.num_rows:
        return GradeModel(np.zeros(FEATURES), np.arange(n_grades - 1) - 30.0)
    return GradeModel(*(model.column(name)[0].values.to_numpy() for name in ("weights", "thresholds")))


def graded(documents: DataFrame, model: GradeModel, text_column: str = "text") -> DataFrame:
    """Add expected_grade and tail_probabilities (of reaching grade 1, 2, ...) to every document.

    All columns stay. A null text counts as empty. Columns with these two names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("expected_grade", "tail_probabilities")
    place = kept.columns.index(text_column)
    added = [StructField("expected_grade", DoubleType()), StructField("tail_probabilities", ArrayType(DoubleType()))]
    schema = StructType([*kept.schema.fields, *added])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, place, 1000):
            tails = sent.value.tails(batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))],
                schema.names,
            )

    return kept.mapInArrow(scored, schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from two-way labels: 0 for toxic, 1 for poor and 2 for good documents."""
    return labels.select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade")
    )


def accepted():
    """Whether a graded document is more likely good than not."""
    return F.element_at("tail_probabilities", -1) >= 0.5


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document by a model of the rated ones, and say which to keep."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_grades(documents, label_grades(read_table(spark, tables_dir, "labels")), n_grades=3)
    return graded(documents, model).select(
        "doc_id", "expected_grade", "tail_probabilities", accepted().alias("kept")
    )
