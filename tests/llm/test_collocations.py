"""Collocations against plain counting. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from conflux.llm import collocations as co
from conflux.llm.counting_filter import counted, permuted


def plain(rows, at_least):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {phrase: n for phrase, n in counts.items() if n >= at_least and len(phrase) > 2}
    covered = {
        (phrase[0], *phrase[i : i + k]) for phrase, n in often.items() for k in range(2, len(phrase) - 1) for i in range(1, len(phrase) - k + 1)
        if n >= counts[(phrase[0], *phrase[i : i + k])]
    }
    found = set()
    for phrase, a in often.items():
        if phrase not in covered:
            lang, n = phrase[0], total[phrase[0]]
            cuts = [(counts[phrase[:k]], counts[(lang, *phrase[k:])]) for k in range(2, len(phrase))]
            score, _, (left, right) = min((1000 * a * n // (l * r), i, (l, r)) for i, (l, r) in enumerate(cuts))
            found.add((lang, " ".join(phrase[1:]), a, left, right, n, score))
    return found


@pytest.mark.parametrize(("shard", "place"), [(3_000_000, 1_000_000), (500, 100)])
def test_scores_equal_plain_counts(spark, monkeypatch, shard, place):
    monkeypatch.setattr("conflux.llm.counting_filter.SHARD_PHRASES", shard)
    monkeypatch.setattr(co, "PLACE_PHRASES", place)
    dice = random.Random(4)
    words = ["New", "York", "new", "the", "of", "É", "é", "日本", "a-b", "\x85", "x" * 5000]
    rows = [
        (dice.choice(["en", "de", None, "und", ""]), "".join(dice.choice(words) + dice.choice([" ", " ", "  ", "\t", ", ", "\n", " . "]) for _ in range(dice.randrange(60))))
        for _ in range(300)
    ]
    rows += [("en", None), (None, ""), ("en", "to be or not to be " * 900), *[("en", "once upon a time")] * 30, ("de", "a a a a a a a a a " * 5)]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    got = co.collocations(documents, at_least=20).collect()
    want = plain(rows, 20)
    assert {tuple(row) for row in got} == want and len(got) == len(want) > 50


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_filters_lose_nothing():
    keys = np.random.default_rng(1).integers(0, 4, (5000, 3)).astype(np.uint64)
    assert (permuted(permuted(keys)) == keys).all()
    # Few different first numbers, so that many phrases share one.
    once, counts = counted(keys, np.ones(len(keys), np.uint64))
    assert {(*map(int, key), int(n)) for key, n in zip(once, counts)} == {(*k, n) for k, n in Counter(map(tuple, keys.tolist())).items()}
