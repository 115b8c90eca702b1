"""How filters interact: what each removes in every order that they could run in.

Filters overlap, so what one removes depends on those before it. The sets of filters that have run form
a lattice with an edge for each filter that can run next. Documents are counted once by the set of filters
that they fail; these counts give the removals on every edge, whatever the path that led there. Counting
the orders that reach an edge and those that leave it weights its removals for the Shapley value, and
the steps of any single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.functions.once import with_column_once
from conflux.session import read_table

SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A document fails a filter if its condition over text, words and n_capitals is true.
FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * n_capitals > 3 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter that removes every document whose text also stands under a smaller id.
COPIES = "E"


def lattice(n_filters: int) -> list[tuple[int, int, int]]:
    """(done, next, orders) for every edge: the filters that have run, the next one, the orders with this step.

    Sets of filters are bit masks, and so is the next filter.
    """
    everything = (1 << n_filters) - 1
    bits = [1 << i for i in range(n_filters)]
    reaching, leaving = [1] + [0] * everything, [0] * everything + [1]
    for done in range(everything):
        for bit in bits:
            if not done & bit:
                reaching[done | bit] += reaching[done]
    for done in reversed(range(everything)):
        leaving[done] = sum(leaving[done | bit] for bit in bits if not done & bit)
    return [
        (done, bit, reaching[done] * leaving[done | bit])
        for done in range(everything) for bit in bits if not done & bit
    ]


def failure_counts(
    documents: DataFrame,
    labels: DataFrame,
    filters: dict[str, str] = FILTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
) -> DataFrame:
    """(part, failed, n, n_good, n_toxic): documents of each part by the set of filters that they fail.

    failed is a bit mask in the order of `filters`, with the filter for copies as the last bit. A null
    text is empty and a null part is the empty string. Of equal texts, those with the smallest id are no
    copies, nor are those without an id. Labels of an id count if any of its rows has them; other
    columns are ignored.
    """
    own = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    bare = F.btrim("text", F.lit(SPACE))
    own = with_column_once(own, "words", F.when(bare != "", F.split(bare, f"[{SPACE}]+")).otherwise(F.expr("cast(array() as array<string>)")))
    own = own.withColumn("n_capitals", F.length("text") - F.length(F.translate("text", CAPITALS, "")))
    failed = sum((F.expr(f"if({rule}, {1 << i}, 0)") for i, rule in enumerate(filters.values())), F.lit(0))
    own = own.select("id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("same"))

    labelled = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic")
    )
    kinds = ["same", "part", "failed", "good", "toxic"]
    # Equal texts meet as one row per kind, so a text that fills much of the table costs no more than others.
    texts = (
        own.join(labelled, "id", "left").fillna(False, ["good", "toxic"])
        .groupBy("id", *kinds).agg(F.count("*").alias("n"))
        .groupBy(*kinds).agg(
            F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"),
            F.sum(F.expr("if(id is null, n, 0)")).alias("n_without_id"),
        )
        .withColumn("first_of_all", F.min("first").over(Window.partitionBy("same")))
        .withColumn("n_originals", F.expr("n_without_id + if(first = first_of_all, n_first, 0)"))
    )
    copies = 1 << len(filters)
    return (
        texts.select(
            "part", "good", "toxic",
            F.inline(F.array(
                F.struct("failed", F.col("n_originals").alias("n")),
                F.struct((F.col("failed") + copies).alias("failed"), (F.col("n") - F.col("n_originals")).alias("n")),
            )),
        )
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *[F.sum(F.expr(f"if({label}, n, 0)")).alias(f"n_{label}") for label in ("good", "toxic")])
    )


def removals(counts: DataFrame, n_filters: int) -> DataFrame:
    """What the next filter removes on every edge of the lattice, for each part of failure_counts().

    kept are the documents left after it, removed those that it removes, redundant those that fail it
    but were removed before, unique_fails those that fail no other filter. shapley adds up what the
    filter removes over all orders.
    """
    edges = F.array(*[
        F.struct(F.lit(done).alias("done"), F.lit(bit).alias("next"), F.lit(orders).cast("long").alias("orders"))
        for done, bit, orders in lattice(n_filters)
    ])
    removed = "failed & done = 0 and failed & next > 0"
    sums = {
        "kept": ("failed & (done | next) = 0", "n"),
        "removed": (removed, "n"),
        "redundant": ("failed & done > 0 and failed & next > 0", "n"),
        "unique_fails": ("failed = next", "n"),
        "good_lost": (removed, "n_good"),
        "toxic_lost": (removed, "n_toxic"),
    }
    return (
        counts.select("*", F.inline(edges))
        .groupBy("part", "done", "next", "orders")
        .agg(*[F.sum(F.expr(f"if({where}, {n}, 0)")).alias(name) for name, (where, n) in sums.items()])
        .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "next")))
    )


def steps(edges: DataFrame, names: Iterable[str]) -> DataFrame:
    """The rows of removals() along every order of the named filters, as filter_order and step."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    rows = [
        ("".join(order), step + 1, sum(bits[name] for name in order[:step]), bits[order[step]])
        for order in permutations(bits) for step in range(len(bits))
    ]
    # As many rows as there are orders times filters: 600 for five filters.
    paths = edges.sparkSession.createDataFrame(rows, "filter_order string, step int, done int, next int")
    return edges.join(F.broadcast(paths), ["done", "next"]).drop("done", "next", "orders")


def filters_in_every_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every filter removes from the documents of each language, in every order of the filters."""
    counts = failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    names = [*FILTERS, COPIES]
    return steps(removals(counts, len(names)), names).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
