"""Ranked search and license statements, compared with brute force over rows made up for the tests and given tables."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from snapshot_lake.llm import licenses, queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def best(docs, text, top=10):
    """(rank, id, score) of the best documents, by scoring them all."""
    counts = [(i, Counter(w.translate(LOWER) for w in TERM.findall(t or ""))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    scored = []
    for i, c in counts:
        m, score = 25 + 75 * sum(c.values()) * n // length, 0
        for w in TERM.findall(text or ""):
            w = w.translate(LOWER)
            holding = sum(w in other for _, other in counts)
            if c[w]:
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
        scored += [(-score, i)] * (score > 0)
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]


@pytest.mark.parametrize("entries", [50, 4_000_000])
def test_search_equals_scoring_all_documents(spark, monkeypatch, entries):
    monkeypatch.setattr(search, "ENTRIES", entries)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    monkeypatch.setattr(search, "PIECE", 100)
    random = np.random.default_rng(4)
    vocabulary = [*"abcdefghijkl", "É", "é", "漢字", "x1"]
    texts = [" ".join(random.choice(vocabulary, random.integers(1, 40))) for _ in range(120)]
    texts += ["A, b;c!\n\x1cD"] * 15 + [None, "", " .-", "é" * 5000 + " a", "a b " * 3000]
    docs = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], "doc_id long, text string, score string, rank int")
    asked = ["a b c d", "É x1 x1 x1 漢字", "nowhere", None, "", "k K l-a", "a"]
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "item_id long, text string, doc_id string")
    found = search.search(docs, items).collect()
    for i, text in enumerate(asked):
        assert sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == i) == best(list(enumerate(texts)), text), text


def test_search_in_blocks_of_queries_and_without_rows(spark, monkeypatch):
    docs = spark.createDataFrame([("p", "one two"), ("q", "two three"), (None, "two two")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "one"), (1, "three"), (None, "one")], "item_id int, text string")
    whole = sorted(search.search(docs, items).collect(), key=str)
    assert [(r.item_id, r.doc_id) for r in whole] == [(1, "p"), (1, "q"), (None, "p")]
    monkeypatch.setattr(search, "QUERY_BYTES", 1)
    assert sorted(search.search(docs, items).collect(), key=str) == whole
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0


def held(text, template):
    """The greatest part of a template's words in the overlapping runs of words made for its size."""
    found, of = licenses.split_words(text), set(licenses.split_words(template))
    size = 1 << (len(licenses.split_words(template)) - 1).bit_length()
    return max((len(of & set(found[i : i + 2 * size])) / len(of) for i in range(0, len(found), size)), default=0)


def test_licenses_equal_comparing_all_blocks_with_all_templates(spark):
    random = np.random.default_rng(6)
    vocabulary = sorted({w for _, t in licenses.TEMPLATES for w in licenses.split_words(t)})
    texts = [None, "", "MIT", "...", "cc by", "CC-BY and cc by", "Apache\nLicense é", "the mit licenses", "mit license mit license"]
    for _, template in licenses.TEMPLATES:
        parts = template.split()
        for part in (0.5, 0.75, 0.85, 1.0):
            kept = [w if random.random() < part else "other" for w in parts]
            texts.append(" ".join([*random.choice(vocabulary, random.integers(0, 90)), *kept, *["filler"] * random.integers(0, 300)]))
    docs = spark.createDataFrame([(i % 70, t, "own", 1) for i, t in enumerate(texts)], "doc_id int, text string, label string, words int")
    found = {(r.doc_id, r.n_words, tuple((m.label, round(m.containment, 9)) for m in r.matches)) for r in licenses.find_licenses(docs).collect()}
    wanted = set()
    for i, text in enumerate(texts):
        parts = {label: max(held(text or "", t) for other, t in licenses.TEMPLATES if other == label) for label, _ in licenses.TEMPLATES}
        matches = tuple((label, round(part, 9)) for label, part in sorted(parts.items()) if part >= licenses.THRESHOLD - 1e-12)
        wanted.add((i % 70, len(licenses.split_words(text or "")), matches))
    assert found == wanted and sum(bool(m) for *_, m in wanted) > 20
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_license_phrases_of_given_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = queries.run_licenses(spark, tables).collect()
    assert len(found) == len(texts)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].translate(LOWER))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_search_results_of_given_items(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    found = queries.run_search_results(spark, tables).collect()
    for item in spark.read.parquet(f"{tables}/benchmark.parquet").orderBy("item_id").limit(2).collect():
        assert sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item.item_id) == best(docs, item.text)
