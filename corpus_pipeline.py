"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it keeps, with the same
columns; the last returns the packed sequences. Stages are written as Parquet and read again, so a lost
executor costs no more than the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm.graded_quality import accepted, fit_grades, graded, label_grades
from conflux.llm.packing import pack
from conflux.llm.parity_join import near_duplicates
from conflux.llm.phrase_index import contaminated_words
from conflux.llm.stored import stored
from conflux.llm.surrogates import surrogate_key, with_surrogates
from conflux.llm.tokens import tokenizer_path
from conflux.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good."""
    model = fit_grades(docs, label_grades(read_table(spark, tables_dir, "labels")), n_grades=3)
    return graded(docs, model).where(accepted()).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and all without words."""
    groups = stored(near_duplicates(docs), "groups").where("group is not null")
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    spare = (
        groups.join(first, "group").where("not (doc_id <=> first.doc_id and text_hash = first.text_hash)")
        .select("doc_id", "text_hash").distinct()
    )
    # Rows repeated with their id can't be told apart: all of them go, and one of each comes back.
    repeated = groups.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")
    same = F.expr("docs.doc_id <=> spare.doc_id and xxhash64(docs.text) = spare.text_hash")
    if repeated.isEmpty():
        return docs.alias("docs").join(spare.alias("spare"), same, "left_anti")
    kept = docs.alias("docs").join(spare.union(repeated).distinct().alias("spare"), same, "left_anti")
    back = docs.alias("docs").join(repeated.exceptAll(spare).alias("spare"), same, "left_semi")
    return kept.union(back.dropDuplicates(["doc_id", "text"]))


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Documents are told apart by id and text, so one without such a passage stays even if it shares its id, or
    the lack of one, with one that goes.
    """
    key = F.sha2(F.concat_ws("|", F.xxhash64("doc_id"), F.col("doc_id").isNull(), "text"), 256)
    found = contaminated_words(docs.select(key.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, key == F.col("leaked"), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates and bring n_chars up to date."""
    private = with_surrogates(docs, surrogate_key(spark)).drop("n_entities")
    return private.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_test_items),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
