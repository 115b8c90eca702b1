"""License notices in documents, found by diagonal voting of word k-grams.

Every run of three words of a document is joined with the same runs in a table of license texts. A
match at document position p and template position t votes for the diagonal p - t: all words of one
verbatim copy vote for the same diagonal, and an inserted or missing word moves the rest of the copy
to a neighbouring one. Votes are counted per diagonal before anything is gathered, neighbouring
diagonals are merged, and a span is accepted if its votes cover enough of the template within about
the template's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.llm.words import PUNCTUATION, gram_hashes, hashed_words, in_parts
from conflux.session import read_table

GRAM_WORDS = 3
#: Words that an inserted or missing stretch may have, and the share of a notice that must be found.
MAX_SHIFT = 3
MIN_COVERAGE = 0.7

#: Phrases that name a license by themselves wherever their words stand together.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or characteristic sentences of public licenses and their usual notices.
LICENSE_NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}

#: Ends every document's runs and matches a template row of its own, so that documents without any
#: license stay in the result.
_DOCUMENT_END = 0


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(gram, template, label, exact, place, n_grams) for every run of words of every template."""
    rows = [(_DOCUMENT_END, None, None, None, 0, 1)]
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        grams = gram_hashes(hashed_words(pa.array([text]), PUNCTUATION).hashes, GRAM_WORDS).view(np.int64).tolist()
        if not grams:
            raise ValueError(f"a license text needs at least {GRAM_WORDS} words: {text!r}")
        rows += [(gram, number, label, number < len(phrases), i, len(grams)) for i, gram in enumerate(grams)]
    return spark.createDataFrame(
        rows, "gram bigint, template int, label string, exact boolean, place int, n_grams int"
    )


def document_grams(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(row, id, n_words, grams) per document; row tells repeated documents apart."""
    kind = documents.schema[id_column].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 2, 1000):
            words = hashed_words(batch.column(2), PUNCTUATION)
            grams = [
                np.append(gram_hashes(words.of(i), GRAM_WORDS).view(np.int64), _DOCUMENT_END)
                for i in range(batch.num_rows)
            ]
            ends = np.cumsum([0, *map(len, grams)])
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(grams))),
                ],
                ["row", "id", "n_words", "grams"],
            )

    return documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text_column
    ).mapInArrow(hashed, f"row bigint, id {kind}, n_words bigint, grams array<bigint>")


def license_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: dict[str, str] = LICENSE_PHRASES,
    notices: dict[str, str] = LICENSE_NOTICES,
) -> DataFrame:
    """Find license phrases and notices in every document.

    Returns the id column, n_words and spans: an array of (first, last, label, exact, coverage) with
    the first and last word, counted from 0. exact spans are verbatim phrases; the others are notices
    that may differ from their template in some words. Documents without any have an empty array; a
    null text has no words. Repeated rows stay apart and other columns are ignored. `documents` must
    give its rows in the same order when read again, as tables do.
    """
    templates = template_grams(documents.sparkSession, phrases, notices)
    grams = document_grams(documents, id_column, text_column)
    # The templates are a parameter of a few hundred rows, so they are small enough to broadcast.
    votes = (
        grams.select("row", "id", "n_words", F.posexplode("grams").alias("at", "gram"))
        .join(F.broadcast(templates), "gram")
        .withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("at") - F.col("place")))
        .groupBy("row", "id", "n_words", "template", "label", "exact", "n_grams", "diagonal")
        .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(
        F.col("exact")
        | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
        | (F.col("first") - F.lag("last").over(along) > GRAM_WORDS + MAX_SHIFT),
        F.lit(True),
    )
    merged = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "id", "n_words", "template", "label", "exact", "n_grams", "copy")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
    )
    length = F.col("last") - F.col("first") + 1
    accepted = F.when(F.col("exact"), F.col("votes") == F.col("n_grams")).otherwise(
        (F.col("coverage") >= MIN_COVERAGE) & (length <= F.col("n_grams") + 2 * MAX_SHIFT)
    )
    span = F.struct(
        F.col("first").cast("long").alias("first"),
        (F.col("last") + GRAM_WORDS - 1).cast("long").alias("last"),
        "label", "exact", "coverage",
    )
    spans = merged.groupBy("row", "id", "n_words").agg(
        F.array_sort(F.collect_list(F.when(F.col("template").isNotNull() & accepted, span))).alias("spans")
    )
    # Similar notices match in the same place; the one with the best coverage stands.
    best = """filter(spans, span -> span.exact or not exists(spans, other -> not other.exact
        and other.first <= span.last and other.last >= span.first and other.coverage > span.coverage))"""
    return spans.select(F.col("id").alias(id_column), "n_words", F.expr(best).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the license phrases of every document, and name its licenses."""
    found = license_spans(read_table(spark, tables_dir, "documents")).withColumn(
        "phrases", F.filter("spans", lambda span: span.exact)
    )

    def labels(spans: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span.label))), ",")

    starts = F.transform("phrases", lambda span: span.first)
    return found.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span.coverage)), F.lit(0.0)).alias("score"),
    )
