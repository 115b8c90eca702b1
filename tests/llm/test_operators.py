"""Training-data operators against brute force, exact round trips and held-out accuracy.

All documents, names and numbers here are made up for the tests.
"""

import ipaddress
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from conflux.llm import (
    graded_quality, license_scan, packing, page_language, page_text, parity_join, phrase_index, quality_votes,
    sequence_records, surrogates,
)
from conflux.llm.tokens import TextEncoder, tokenizer_path

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed, n):
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) + str(dice.randrange(30)) for _ in range(n))


ODD_TEXTS = ["", " ", None, "a", "a  b\n\n c \n", "é" * 300, prose(1, 9000), prose(2, 40), prose(2, 40), "<|endoftext|> don't 日本語 x"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i if i != 3 else None, text, 1, 2) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id bigint, text string, start int, n_words int")


@pytest.mark.parametrize(("name", "drops_space"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_those_of_the_whole_text(name, drops_space):
    whole = Tokenizer.from_file(tokenizer_path(name))
    encode = TextEncoder(tokenizer_path(name), drops_space).encode
    for text in [*ODD_TEXTS, " x", "x ", "　a  \tb", "Éa ü \x85 y", "a <|endoftext|><|endoftext|> B<|endoftext|>é", "[UNK] [SEP]x"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_best_fill_is_optimal():
    dice = random.Random(5)
    for _ in range(200):
        lengths = Counter(dice.randrange(1, 40) for _ in range(dice.randrange(1, 9)))
        chosen = packing.best_fill(dict(lengths), 50)
        first = max(lengths)
        sums = {first}
        for length in (lengths - Counter([first])).elements():
            sums |= {s + length for s in sums}
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 50)
        assert all(n <= lengths[length] for length, n in chosen.items())


def test_packing_places_every_token_once(odd_documents):
    rows = packing.pack(odd_documents, tokenizer_path("word_bpe_49k.json")).collect()
    sequences, documents = {}, Counter()
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        documents[row.doc_id] += row.length
        assert len(row.token_ids) == 4 * row.length
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert documents[0] == 1 and len(documents) == len(ODD_TEXTS)


def test_records_round_trip(spark, odd_documents, tmp_path):
    index = sequence_records.write_records(odd_documents, tokenizer_path("byte_bpe_50k.json"), f"file://{tmp_path}/records")
    read = sequence_records.read_records(index.orderBy("n_tokens")).collect()
    encode = TextEncoder(tokenizer_path("byte_bpe_50k.json"), False).encode
    want = Counter((row.doc_id, encode(row.text) + bytes(4)) for row in odd_documents.collect())
    assert Counter((row.doc_id, bytes(row.token_ids)) for row in read) == want


def test_masked_crc32c_known_answer():
    masked = int(sequence_records.masked_crc32c([b"123456789"])[0])
    turned = (masked - sequence_records.MASK_DELTA) & 0xFFFFFFFF
    assert (turned >> 17 | turned << 15) & 0xFFFFFFFF == 0xE3069283


def near_groups(texts):
    """(number of shingles, smallest linked index) of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    low, before = list(range(len(texts))), None
    while low != before:
        before = low.copy()
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    return [(len(found), least) for found, least in zip(sets, low, strict=True)]


def test_documents_that_share_a_passage_do_not_meet(spark, monkeypatch):
    dice = random.Random(8)
    passage = " ".join(f"common{i}" for i in range(30))
    texts = [f"{passage} {' '.join(str(dice.random()) for _ in range(50))}" for _ in range(60)]
    met, in_blocks = [], parity_join.in_blocks
    monkeypatch.setattr(parity_join, "in_blocks", lambda wide, trees: met.append(wide.count()) or in_blocks(wide, trees))
    found = parity_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert met == [0] and all(row.component_id == row.doc_id for row in found)


def test_near_duplicates_by_brute_force(spark):
    dice = random.Random(3)
    texts = ["", None, "one two", "One  two", "one two three"]
    for seed in range(12):
        words = prose(seed, dice.choice([6, 12, 40, 150, 400])).split()
        for _ in range(6):
            changed = [w if dice.random() > 0.03 else "changed" for w in words]
            texts.append(" ".join(changed))
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    found = parity_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, node int")).collect()
    assert [(r.n_shingles, r.component_id) for r in sorted(found, key=lambda r: r.doc_id)] == near_groups(texts)


def test_large_group_of_barely_linked_copies(spark):
    dice = random.Random(11)
    # Each text differs from one template in a few places, so many pairs lie just below the limit.
    template, texts = prose(11, 72).split(), []
    for i in range(500):
        words = template.copy()
        for place in dice.sample(range(72), dice.choice([1, 2, 3, 3, 3, 3, 4])):
            words[place] = f"new{i}x{place}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = parity_join.near_duplicates(rows).collect()
    assert [(r.n_shingles, r.component_id) for r in sorted(found, key=lambda r: r.doc_id)] == near_groups(texts)


def test_hot_cell_meets_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(parity_join, "BLOCK", 20)
    wide = spark.createDataFrame([(node, 7, 50) for node in range(150)], "node bigint, cell bigint, n bigint")
    trees = spark.createDataFrame([(node, 0) for node in range(60)], "node bigint, tree bigint")
    groups = {}
    for row in parity_join.in_blocks(wide, trees).collect():
        groups.setdefault(row.shared, []).append(row)
    met = Counter(
        (min(a.node, b.node), max(a.node, b.node))
        for rows in groups.values() for i, a in enumerate(rows) for b in rows[:i]
        if a.tree != b.tree and (a.side != b.side or a.side < 0)
    )
    assert max(map(len, groups.values())) < 80
    assert met == Counter((a, b) for b in range(60, 150) for a in range(b))


def test_groups_give_fewer_links_than_nodes(spark):
    template = prose(12, 120).split()
    texts = [" ".join([*template[:50], f"new{i}", *template[51:]]) for i in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    described = parity_join.shingle_nodes(documents).persist()
    members = described.selectExpr("1L as shared", "node", "node as tree", "-1L as side")
    links = parity_join.joining_links(members, described, documents).collect()
    assert len(links) == 299 and len({node for link in links for node in link}) == 300


def test_phrases_by_brute_force(spark, odd_documents):
    long = prose(1, 9000).split()
    items = [(1, " ".join(long[50:75])), (2, "A"), (3, None), (4, " ".join([*long[90:95], long[96], long[95], *long[97:103]])), (1, "x y z")]
    found = phrase_index.contaminated_words(odd_documents, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    by_id = {row.doc_id: row for row in found}
    assert by_id[6].n_hit == 25 and by_id[6].item_ids == ["1"] and "4" in by_id[6].near_item_ids
    assert by_id[4].n_hit == 1 and by_id[4].item_ids == ["2"] and by_id[2].n_words == 0


def test_licenses(spark):
    texts = [
        "x Under the MIT License. under the mit license", "Apache License, Version 2", "cc-by-nc", None, "",
        "this program is free software you can redistribute it and or modify it under the same terms of the GNU General Public License",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.first, s.label, s.exact) for s in r.spans] for r in license_scan.license_spans(df).collect()}
    assert found[0] == [(1, "mit", True), (5, "mit", True)] and found[1] == [(0, "apache-2", True)]
    assert found[2] == [(0, "cc-by-nc", True)] and found[3] == found[4] == []
    assert [(label, exact) for _, label, exact in found[5]] == [("gpl", False)]


def test_grades_on_held_out_documents(spark):
    dice = random.Random(1)

    def document(i):
        grade = dice.randrange(3)
        words = prose(1000 + i, 60).split()
        words[dice.randrange(60)] = ["dreadful", "###", "fine"][grade]
        return i, " ".join(w + "***" if grade == 1 else w for w in words), grade

    rows = spark.createDataFrame([*map(document, range(2400)), (None, None, None)], "doc_id int, text string, grade int")
    model = graded_quality.fit_grades(rows.where("doc_id < 2000"), rows, n_grades=3)
    found = graded_quality.graded(rows, model).collect()
    assert len(found) == 2401
    tested = [row for row in found if row.doc_id is not None and row.doc_id >= 2000]
    assert sum((row.tail_probabilities[1] >= 0.5) == (row.grade == 2) for row in tested) > 0.95 * len(tested)


def test_votes(spark, odd_documents):
    found = quality_votes.judged(odd_documents.select("doc_id", "text")).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row, text in [(row, ODD_TEXTS[row.doc_id] or "") for row in found if row.doc_id is not None]:
        words = text.split()
        counts = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if counts[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
    chances = quality_votes.estimate({"+++": 800, "-++": 60, "---": 100})
    assert chances["+++"] > 0.5 > chances["---"]
    assert quality_votes.estimate({}) == {}


def test_surrogates_keep_kind_and_identity(spark):
    text = "Mrs. Jane Doe, Mr Jim Poe: +1 (743) 555-3824, 743-555-3824, 4111 1111 1111 1111, 10.0.0.1, J.D@x.org j.d@x.org. Jane Doe"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "n_entities int, text string")
    found = [row for row in surrogates.with_surrogates(df, "key").collect()]
    assert [row.n_entities for row in found] == [8, 0, 0] and found[1].text is None
    new = found[0].text
    for old in ("Doe", "Poe", "555-3824", "1111 1111", "10.0.0.1", "x.org"):
        assert old not in new
    first, second = re.findall(r"\(?(\d{3})\)?[ -](\d{3}-\d{4})", new)[:2]
    assert first == second
    mails = re.findall(r"\S+@example\.com", new)
    assert len(mails) == 2 and mails[0] == mails[1]
    digits = [int(d) for d in re.search(r"(?:\d{4} ){3}\d{4}", new)[0] if d != " "]
    assert sum(d if i % 2 else d * 2 // 10 + d * 2 % 10 for i, d in enumerate(digits)) % 10 == 0


def test_names_stay_apart_and_together(spark):
    # People and secrets made up for the test.
    text = "Mr. Smith met Mr. John Smith and Dr. Aabaa Mr. Cobb. Later Smith and John Smith left, not Smithson. " + "0a" * 90 + " xoxb-12345678-abc"
    new = surrogates.with_surrogates(spark.createDataFrame([(1, text)], "doc_id int, text string"), "k").first().text
    assert not re.search("Smith(?!son)|Aabaa|Cobb|John|0a0a|12345678", new) and "Smithson" in new
    full = re.search(r"met Mr\. (\w+) (\w+) and Dr\. (\w+) Mr\. (\w+)\. Later (\w+) and (\w+ \w+) left", new)
    assert full and full[5] == full[2] and full[6] == f"{full[1]} {full[2]}" and new.startswith(f"Mr. {full[2]} met")
    assert len({full[2], full[3], full[4]}) == 3 and len(new.split()[-2]) == 180


def test_surrogates_for_long_names_and_upper_case_secrets(spark):
    # The names and the secret are made up for the test.
    secret = "9A3B" * 10
    text = f"Mr. John F. Kenning, Mr. J. Smithers and Mrs Ana Maria Lopera Ruiz met Mr J F Poe I think. {secret} {secret.lower()}"
    new, n = surrogates.with_surrogates(spark.createDataFrame([(text,)], "text string"), "key").first()
    assert n == 6 and " I think. " in new
    for old in ("John", "F.", "Kenning", "J.", "Smithers", "Ana", "Lopera", "Ruiz", "Poe", secret, secret.lower()):
        assert old not in new
    upper, lower = new.split()[-2:]
    assert len(upper) == 40 and upper == lower.upper() and lower == lower.lower()


def test_surrogates_of_accounts_and_long_addresses_stay_valid(spark):
    # Account numbers from public format examples; addresses and telephone numbers made up for this test.
    def valid(account):
        plain = account.replace(" ", "")
        return int("".join(str(int(letter, 36)) for letter in plain[4:] + plain[:4])) % 97 == 1

    texts = [
        "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "DE90 3704 0044 0532 0130 00",
        "2001:db8:85a3::8a2e:370:7334", "2001:0DB8:85a3:0:0:8a2e:0370:7334", "fe80::1", "0171 5554321", "030/555 12345", "0044 20 5555 0199",
    ]
    df = spark.createDataFrame([(i, f"at {text}, then") for i, text in enumerate(texts)], "doc_id int, text string")
    found = {row.doc_id: row for row in surrogates.with_surrogates(df, "key").collect()}
    new = [found[i].text.removeprefix("at ").removesuffix(", then") for i in range(len(texts))]
    assert all(found[i].n_entities == 1 and new[i] != text for i, text in enumerate(texts))
    assert [valid(each) for each in new[:4]] == [True, True, True, False] and new[0].replace(" ", "") == new[1]
    assert new[4] == new[5] != new[6] and all(ipaddress.ip_address(each) for each in new[4:7])
    assert [re.sub(r"\d", "0", each) for each in new[7:]] == [re.sub(r"\d", "0", each) for each in texts[7:]]

    plain = ["std::vector", "12:30:45", "01.02.2024 12:30", "2024-01-15 123456", "0.1234 5678", "AB12 CDEF GHIJ", "01-02-2024", "a::b"]
    df = spark.createDataFrame([(text,) for text in plain], "text string")
    assert [row.text for row in surrogates.with_surrogates(df, "key").collect()] == plain


def test_main_text_of_held_out_layouts(spark):
    model, dice, exact = page_text.page_model(), random.Random(99), 0
    for _ in range(150):
        page = page_text.sample_page(dice)
        wanted = re.findall(r"\bz[b-j]+", re.sub("<[^>]*>", " ", page))
        exact += re.findall(r"\b[az][b-j]+", page_text.extract([page], model)[0]) == wanted
    assert exact > 135
    pages = ["<nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>One\n two.<p>Three<br>four.</article><footer>c</footer>", None, ""]
    df = spark.createDataFrame([(i, page) for i, page in enumerate(pages)], "text int, html string")
    assert [row.text for row in page_text.with_main_text(df).collect()] == ["T & U\nOne two.\nThree four.", "", ""]


def test_faulty_markup_costs_no_text_and_little_time():
    page = """<article><p>One <a href="/x"">two</a>.</p><p class=it's>Three</p><p title="a > b">Four <math><mi>x</mi></math></p></article>"""
    def text(element):
        return element if isinstance(element, str) else "".join(map(text, element.children))
    assert text(page_text.parse(page)) == "One two.ThreeFour x"
    start = time.time()
    page_text.parse("<b>" * 100_000 + "</i>" * 100_000)
    assert time.time() - start < 20


def test_page_language_prefers_agreeing_evidence(spark):
    samples = {"en": "the cat sat on the mat and the dog ran with them", "de": "der Hund und die Katze sind nicht auf der Matte"}
    labelled = spark.createDataFrame([(lang, text) for lang, text in samples.items()] * 5 + [(None, "x")], "lang string, text string")
    pages = [(i, f"https://a.example.org/{lang}/{i}", f'<html lang="{lang}"><p>{samples[lang]}') for i, lang in enumerate(["en", "de"] * 10)]
    pages += [(20, "https://a.example.org/de/9", '<html lang="de">'), (21, None, None)]
    found = page_language.page_language(spark.createDataFrame(pages, "page_id int, url string, html string"), labelled)
    by_id = {row.page_id: row.lang for row in found.collect()}
    assert len(by_id) == 22 and by_id[0] == "en" and by_id[1] == "de" and by_id[20] == "de"


def test_rare_languages_are_known_beside_many_copies(spark):
    rows = [("en", "the same text again")] * 300 + [("en", prose(i, 9)) for i in range(300)] + [("is", "hvar er bókin mín")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    languages, log_chances = page_language.fit_trigrams(labelled, sample=4)
    seen = page_language.trigrams("hvar er bókin")
    assert languages == ["en", "is"] and log_chances[1, seen].sum() > log_chances[0, seen].sum()


def test_empty_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    path = tokenizer_path("word_bpe_49k.json")
    assert packing.pack(none, path).isEmpty() and parity_join.near_duplicates(none).isEmpty()
    assert license_scan.license_spans(none).isEmpty() and quality_votes.judged(none.select("doc_id", "text")).isEmpty()
    assert phrase_index.contaminated_words(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert len(page_text.extract([], page_text.page_model())) == 0
    assert surrogates.with_surrogates(none, "key").isEmpty()
    pages = spark.createDataFrame([(1, None, "<p>Hello"), (2, "http://a.example", None)], "page_id int, url string, html string")
    unlabelled = page_language.page_language(pages, none.selectExpr("text", "'en' AS lang"))
    assert sorted(map(tuple, unlabelled.collect())) == [(1, None, None, None, ""), (2, None, None, None, "")]
