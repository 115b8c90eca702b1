"""Document quality by weak supervision: heuristic rules vote, and the votes decide by their accuracy.

Each rule votes that a document is good, votes that it is poor, or abstains. How often a rule is right
is not known beforehand. Expectation-maximisation estimates it from how the rules agree over all
documents: given the accuracies, each pattern of votes has a probability of being good, and given
those probabilities, each rule has its accuracies. A document is kept unless that probability is low.

Rules are column expressions. Documents are counted by pattern of votes before the estimation, which
therefore works on a table whose size depends on the number of rules only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.once import with_column_once
from conflux.llm.stored import stored
from conflux.session import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A document fails outright with fewer words, or with more of its words in repeated phrases (percent).
MIN_WORDS, MAX_REPEATED = 50, 50
#: Documents whose probability of being good is at least this are kept.
KEEP = 0.5
ROUNDS = 50
#: The largest share of good documents on which a rule votes poor.
MISFIRE = 0.001

#: A rule is (poor if, good if), over the columns of text_statistics(); otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.10 * word_chars", "n_symbols <= 0.01 * word_chars"),
    "repeated_lines": ("n_lines > 3 and n_dup_lines > 0.3 * n_lines", "n_lines > 3 and n_dup_lines = 0"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "word_length": ("word_chars > 12 * n_words or word_chars < 2.5 * n_words", "word_chars between 3.5 * n_words and 9 * n_words"),
    "capitals": ("n_capitals > 0.4 * word_chars", "n_capitals <= 0.1 * word_chars"),
    "sentences": ("n_stops = 0 or n_words > 120 * n_stops", "n_stops > 0 and n_words <= 50 * n_stops"),
}


def text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text by counts over the whole of it; other columns stay.

    Words are runs between white space. word_chars counts their characters, n_symbols the characters
    #*$%&|<>, n_lines the lines with a word and n_dup_lines those equal to an earlier one,
    n_repeat_words the words inside three-word phrases that occur twice or more, n_capitals upper-case
    ASCII letters and n_stops sentence ends. A null text has no words.
    """
    space = F.lit(SPACE)

    def without(text: Column, letters: str) -> Column:
        return F.length(F.translate(text, letters, ""))

    text = F.coalesce(F.col(text_column), F.lit(""))
    held = documents.withColumn("__text", text).drop(text_column)
    flat = F.btrim(F.translate("__text", SPACE, " " * len(SPACE)))
    words = F.when(flat == "", F.array().cast("array<string>")).otherwise(F.split(flat, " +"))
    held = with_column_once(held, "__words", words)
    phrases = """if(size(__words) < 3, cast(array() as array<bigint>),
        transform(sequence(1, size(__words) - 2), i -> xxhash64(__words[i - 1], __words[i], __words[i + 1])))"""
    held = with_column_once(held, "__phrases", F.expr(phrases))
    # Sorted with their places, equal phrases are neighbours. The places of repeated ones, in order,
    # each add up to three words, fewer where the next place is nearer.
    repeated = """aggregate(
        array_sort(flatten(transform(array(array_sort(transform(__phrases, (phrase, i) -> struct(phrase, i)))), all ->
            transform(filter(transform(all, (one, k) -> struct(one.i as i,
                (k > 0 and all[greatest(k - 1, 0)].phrase = one.phrase)
                or (k < size(all) - 1 and all[least(k + 1, size(all) - 1)].phrase = one.phrase) as twice)),
                one -> one.twice), one -> one.i)))),
        array(0, 0), (done, i) -> array(done[0] + i + 3 - greatest(i, done[1]), i + 3), done -> done[0])"""
    held = with_column_once(
        held, "n_repeat_words",
        F.when(F.size(F.array_distinct("__phrases")) == F.size("__phrases"), 0).otherwise(F.expr(repeated)).cast("long"),
    )
    lines = F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, space) != "")
    held = with_column_once(held, "__lines", lines)
    length = F.length("__text")
    return held.select(
        "*",
        F.size("__words").cast("long").alias("n_words"),
        without(F.col("__text"), SPACE).cast("long").alias("word_chars"),
        (length - without(F.col("__text"), SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        (length - without(F.col("__text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
        (length - without(F.col("__text"), ".!?。")).cast("long").alias("n_stops"),
    ).drop("__text", "__words", "__phrases", "__lines")


def votes(rules: dict[str, tuple[str, str]] = RULES) -> Column:
    """One letter per rule: + for good, - for poor, 0 for none."""
    return F.concat(*[F.expr(f"case when {poor} then '-' when {good} then '+' else '0' end") for poor, good in rules.values()])


def estimate(patterns: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """The probability that documents with each pattern of votes are good.

    `patterns` says how many documents have each pattern. Every rule has two accuracies: how often it
    votes poor on poor documents and on good ones, where it votes at all. An abstention says nothing.
    Rules are written to be precise, so a rule votes poor on at most MISFIRE of the good documents;
    without that bound, a fault that only one rule sees would pass as the rule's own error.
    """
    n_rules = len(next(iter(patterns), ""))
    on_poor, on_good = [0.6] * n_rules, [MISFIRE] * n_rules
    good, posterior = 0.8, {}
    for _ in range(rounds):
        for pattern in patterns:
            odds = math.log(good / (1 - good))
            for vote, poor, wrong in zip(pattern, on_poor, on_good, strict=True):
                if vote == "-":
                    odds += math.log(wrong / poor)
                elif vote == "+":
                    odds += math.log((1 - wrong) / (1 - poor))
            posterior[pattern] = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
        n_good = sum(n * posterior[pattern] for pattern, n in patterns.items())
        good = (n_good + 1) / (sum(patterns.values()) + 2)
        for i in range(n_rules):
            voted = [(pattern[i], n, posterior[pattern]) for pattern, n in patterns.items() if pattern[i] != "0"]
            against = [(n, p) for vote, n, p in voted if vote == "-"]
            wrong = (sum(n * p for n, p in against) + 0.5) / (sum(n * p for _, n, p in voted) + 1)
            poor = (sum(n * (1 - p) for n, p in against) + 0.5) / (sum(n * (1 - p) for _, n, p in voted) + 1)
            on_good[i], on_poor[i] = min(wrong, MISFIRE), max(poor, 2 * MISFIRE)
    return posterior


def judged(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Judge every document by its text statistics, which replace the text.

    Adds base_failed (too few words or too many repeated ones), votes, good_probability and kept.
    Other columns stay; those with the names of added ones must be dropped before. An empty table
    gives an empty result.
    """
    counted = stored(text_statistics(documents, text_column).withColumn("votes", votes()), "text-statistics")
    # At most three to the power of the number of rules.
    patterns = {row["votes"]: row["count"] for row in counted.groupBy("votes").count().collect()}
    posterior = estimate(patterns)
    table = counted.sparkSession.createDataFrame(list(posterior.items()), "votes string, good_probability double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        counted.join(F.broadcast(table), "votes", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("good_probability") >= KEEP))
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judged(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability", "votes",
    )
