"""Each stage of the corpus pipeline on repeated, missing and shared ids. All texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

WORDS = [a + b for a in "ba de fi go ku la me no".split() for b in "ran sel tim vok pur".split()]


def prose(seed, n=80):
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) for _ in range(n)) + "."


PASSAGE = prose(99, 12)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('tables')}"
    spark.createDataFrame([("i", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 2), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in rows], SCHEMA)


def kept(df):
    return Counter((row.doc_id, row.text) for row in df.collect())


def test_only_contaminated_documents_go(spark, tables):
    clean = [(1, prose(1)), (None, prose(2)), (3, None), (3, ""), (4, prose(4)), (4, prose(4))]
    leaking = [(1, f"{prose(5)} {PASSAGE}"), (None, PASSAGE), (7, PASSAGE)]
    docs = documents(spark, clean + leaking)
    result = pipeline.drop_test_items(spark, docs, tables)
    assert kept(result) == Counter(clean) and result.columns == docs.columns


def test_one_document_of_each_group_stays(spark, tables):
    rows = [(5, prose(1)), (2, prose(1)), (2, prose(3)), (None, prose(3)), (8, prose(4)), (8, prose(4)), (9, None), (10, "")]
    left = kept(pipeline.keep_one_of_each_group(spark, documents(spark, rows), tables))
    assert left == Counter([(2, prose(1)), (2, prose(3)), (8, prose(4)), (9, None), (10, "")])


def test_good_documents_stay(spark, tables):
    rows = [(i, prose(i) if i % 2 else "BUY $$$ ### NOW !!! " * 20) for i in range(60)] + [(None, prose(70)), (61, prose(71)), (61, prose(71))]
    left = kept(pipeline.keep_good(spark, documents(spark, rows), tables))
    assert left == Counter(row for row in rows if row[1].islower())


def test_personal_data_goes_and_all_else_stays(spark, tables):
    rows = [(1, prose(1)), (None, "Write to ann.lee@mail.example now"), (1, None), (2, ""), (2, "")]
    result = pipeline.replace_personal_data(spark, documents(spark, rows), tables)
    left = result.collect()
    assert len(left) == 5 and result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert not any("ann.lee" in (row.text or "") for row in left)
    assert {(1, prose(1)), (1, None), (2, "")} <= set(kept(result))


def test_every_document_is_packed(spark, tables):
    rows = [(1, prose(1)), (None, prose(2)), (1, None), (2, ""), (2, "")]
    packed = pipeline.pack_sequences(spark, documents(spark, rows), tables).collect()
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter([1, None, 1, 2, 2])


def test_stages_take_empty_tables(spark, tables):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).isEmpty()
