"""The language of web pages, by Bayesian fusion of what a page says and where it stands.

Four kinds of evidence are combined by Bayes' rule:

- the text, by its likelihood under a model of byte trigrams per language,
- the language that the markup declares,
- the address: its country suffix, or the language code that its path starts with,
- the host: which languages its other pages have, smoothed by those of its domain and of all pages.

How far a declaration or an address can be trusted is counted over all pages, not assumed. Hosts and
domains are counted by grouped aggregation, so a host with a third of all pages adds one row per task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.llm.stored import stored
from conflux.llm.words import in_parts
from conflux.session import read_table

#: Labelled texts that the trigram model is fitted on, at most, and hash buckets for trigrams.
SAMPLE = 5_000
BUCKETS = 1 << 16
#: Text counts by its trigrams as if they were this much fewer, because neighbours depend on each other,
#: and by no more than so many of them.
INDEPENDENT, MOST_TRIGRAMS = 0.1, 200
#: Pages' worth of weight that a domain's languages have on a host, and all pages' on a domain.
HOST_PRIOR, DOMAIN_PRIOR = 5.0, 20.0

_MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|$)|<!--.*?(?:-->|$)|<[^>]*>", re.S | re.I)


def trigrams(text: str | None) -> np.ndarray:
    """The bucket of each byte trigram in the letters of a text."""
    letters = re.sub(r"[\W\d_]+", " ", text or "").lower().encode()
    data = np.frombuffer(letters, np.uint8).astype(np.int64)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    return ((data[:-2] * 961 + data[1:-1]) * 961 + data[2:]) % BUCKETS


def fit_trigrams(
    documents: DataFrame, sample: int = SAMPLE, text_column: str = "text", language_column: str = "lang"
) -> tuple[list[str], np.ndarray]:
    """All languages of labelled texts, and log-probabilities of trigrams in each.

    The model is fitted on about `sample` different texts chosen by hash, as many of each language.
    """
    texts = documents.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    texts = texts.withColumn("place", F.xxhash64("text"))
    places = stored(texts.select("lang", "place").distinct(), "text-places")
    sizes = places.groupBy("lang").count()
    languages = sorted(row.lang for row in sizes.select("lang").collect())
    each = -(-sample // max(len(languages), 1))
    # Only the front of each language's order, about twice what is needed, is sorted.
    front = places.join(F.broadcast(sizes), "lang").where(f"(place / 18446744073709551616D + 0.5D) * count <= {2 * each + 50}")
    order = Window.partitionBy("lang").orderBy("place")
    chosen = front.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= each).select("lang", "place")
    counts = {lang: np.full(BUCKETS, 0.1) for lang in languages}
    for row in texts.join(F.broadcast(chosen), ["lang", "place"]).dropDuplicates(["lang", "place"]).toLocalIterator():
        np.add.at(counts[row.lang], trigrams(row.text), 1)
    table = np.array([counts[lang] / counts[lang].sum() for lang in languages]).reshape(len(languages), BUCKETS)
    return languages, np.log(table)


def page_evidence(pages: DataFrame, languages: list[str], log_chances: np.ndarray) -> DataFrame:
    """(id, url, declared, by_text) per page; by_text has a log-likelihood per language."""
    sent = pages.sparkSession.sparkContext.broadcast(log_chances)
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 3, 500):
            found = []
            for page in batch.column(3).to_pylist():
                seen = trigrams(html.unescape(_MARKUP.sub(" ", page or "")))
                weight = INDEPENDENT * min(len(seen), MOST_TRIGRAMS) / max(len(seen), 1)
                found.append(sent.value[:, seen].sum(axis=1) * weight)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.list_(pa.float64()))], ["id", "url", "declared", "by_text"]
            )

    kind = pages.schema["id"].dataType.simpleString()
    source = pages.select("id", "url", declared.alias("declared"), "html")
    return source.mapInArrow(weighed, f"id {kind}, url string, declared string, by_text array<double>")


def normalized(logs: str | Column) -> Column:
    """Probabilities from an array of logarithms of their ratios."""
    logs = F.col(logs) if isinstance(logs, str) else logs
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda total, each: total + each))


def page_language(
    pages: DataFrame, documents: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Name the language of every page: (id, lang, probability, text_lang, declared).

    `documents` holds labelled texts (lang, text), which also say which languages there are. A page
    with neither text nor other evidence gets the commonest language of its host. Null pages and
    addresses count as empty. Repeated rows are judged each; other columns are ignored. Without labelled
    texts there are no languages to name, so lang, probability and text_lang are null.
    """
    languages, log_chances = fit_trigrams(documents)
    n = len(languages)
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]*)", 1))
    path_code = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://[^/]*/([a-z]{2})(?:[/?#-]|$)", 1)
    if not languages:
        declared = page_evidence(pages, languages, log_chances).select("id", F.coalesce("declared", F.lit("")).alias("declared"))
        return declared.selectExpr(
            f"id AS `{id_column}`", "CAST(NULL AS string) AS lang", "CAST(NULL AS double) AS probability",
            "CAST(NULL AS string) AS text_lang", "declared",
        )
    known = page_evidence(pages, languages, log_chances).select(
        "id",
        F.coalesce("declared", F.lit("")).alias("declared"),
        "by_text",
        normalized("by_text").alias("chances"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("domain"),
        F.when(path_code != "", path_code).otherwise(F.regexp_extract(host, r"\.([a-z]{2})$", 1)).alias("address"),
    )
    known = stored(known, "page-evidence")
    sums = [F.sum(F.col("chances")[i]).alias(f"n{i}") for i in range(n)]

    def counted(by: str, name: str) -> DataFrame:
        return known.groupBy(by).agg(*sums).select(by, F.array(*[f"n{i}" for i in range(n)]).alias(name))

    everywhere = F.array(*[F.lit(float(x or 0) + 1) for x in known.agg(*sums).first()])
    total = F.aggregate(everywhere, F.lit(0.0), lambda a, x: a + x)
    joined = (
        known.join(counted("host", "of_host"), "host").join(counted("domain", "of_domain"), "domain")
        .join(counted("declared", "of_declared"), "declared").join(counted("address", "of_address"), "address")
    )

    def fused(i: int) -> Column:
        own, overall = F.col("chances")[i], everywhere[i] / total
        # A page doesn't vouch for itself: its own share is taken out of every count.
        size = F.aggregate("of_domain", F.lit(0.0), lambda a, x: a + x) - 1
        domain = (F.col("of_domain")[i] - own + DOMAIN_PRIOR * overall) / (size + DOMAIN_PRIOR)
        size = F.aggregate("of_host", F.lit(0.0), lambda a, x: a + x) - 1
        by_host = (F.col("of_host")[i] - own + HOST_PRIOR * domain) / (size + HOST_PRIOR)
        by_name = [
            F.when(F.col(name) == "", 0.0).otherwise(F.log((F.col(counts)[i] - own + overall) / everywhere[i]))
            for name, counts in (("declared", "of_declared"), ("address", "of_address"))
        ]
        return F.col("by_text")[i] + F.log(F.greatest(by_host, F.lit(1e-9))) + by_name[0] + by_name[1]

    names = F.array(*[F.lit(lang) for lang in languages])

    def best(chances: str) -> Column:
        return F.element_at(names, F.array_position(chances, F.array_max(chances)).cast("int"))

    return joined.withColumn("fused", normalized(F.array(*[fused(i) for i in range(n)]))).select(
        F.col("id").alias(id_column), best("fused").alias("lang"), F.array_max("fused").alias("probability"),
        best("chances").alias("text_lang"), "declared",
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page."""
    return page_language(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
