"""Exact and near copies, compared with brute force over small rows made up for the tests."""

import itertools
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from snapshot_lake.llm import exact_dedup, lines, links, queries, simhash, vectors
from snapshot_lake.operators.graph import components
from tests.oracle import duck

SCHEMA = "doc_id long, text string, keep_id string, block int, suspect boolean"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su") for b in ("n", "r", "st", "l", "m", "")]


def prose(seed, length, edits=0):
    random = np.random.default_rng(seed)
    found = list(random.choice(WORDS, length))
    for at in np.random.default_rng([seed, edits]).choice(length, edits, replace=False):
        found[at] = "changed"
    return " ".join(found)


def reached(ids, near):
    """The least id that each id reaches through the pairs for which `near` holds."""
    least = dict(zip(ids, ids, strict=True))
    pairs = [(a, b) for a, b in itertools.combinations(ids, 2) if near(a, b)]
    for _ in ids:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["Same Text", "same text", "SAME TEXT", "É", "é", None, "", "one", "x" * 300_000, "x" * 300_000, " one", "one\n"]
    return spark.createDataFrame([(i, t, "own", 1, None) for i, t in enumerate(texts)], SCHEMA)


def test_equal_texts_keep_the_largest_id(docs):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found[0] == (2, 3, False) and found[2] == (2, 3, True)
    assert found[3][1] == found[4][1] == 1  # only A-Z are lower-cased
    assert found[5] == (6, 2, False) and found[8] == (9, 2, False)
    assert len(found) == 12


def test_dropping_copies_keeps_all_columns(docs):
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 6, 7, 9, 10, 11]


def test_dropping_copies_keeps_other_texts_of_their_ids(spark):
    rows = [(None, "a"), (1, "A"), (None, "b"), (None, "B"), (2, "c"), (3, "c"), (2, "d"), (1, "d"), (None, "e")]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, "A"), (None, "b"), (None, "B"), (3, "c"), (2, "d"), (None, "e")], key=str)


def test_exact_duplicates_equal_their_statement(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.run_exact_duplicates(spark, tables).collect()
    source = f"WITH documents AS (FROM read_parquet('{tables}/documents.parquet')), "
    _, wanted = duck(tables, queries.EXACT_DUPLICATES_SQL.replace("WITH ", source, 1))
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_many_copies_of_one_text(spark):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_dedup.exact_duplicates(many)
    assert found.where("text_sha256 = sha2('hot', 256)").select("keep_id", "group_size").distinct().collect() == [(4999, 3333)]
    assert found.where("kept").count() == 1668


@pytest.mark.parametrize("find", [exact_dedup.exact_duplicates, simhash.near_duplicates, lines.repeated_lines])
def test_empty_tables_give_no_rows(docs, find):
    assert find(docs.limit(0)).count() == 0


def test_fingerprints_follow_their_definition():
    text = "The  quick\tBrown fox\njumps over the lazy dog"
    found = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 4]), 42) for i in range(len(found) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.majority(simhash.shingle_hashes(text, 4, 42)) % 2**64 == bits
    assert simhash.majority(simhash.shingle_hashes("Two words", 4, 42)) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.majority(simhash.shingle_hashes(" \n", 4, 42)) == 0


def test_near_fingerprints_link_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 16)  # so that lists of near copies are cut
    random = np.random.default_rng(3)
    centres = random.integers(-(2**63), 2**63 - 1, 30)
    flips = [sum(1 << int(b) for b in random.choice(63, random.integers(0, 6), replace=False)) for _ in range(400)]
    prints = sorted({int(centres[i % 30 if i % 2 else 0]) ^ f for i, f in enumerate(flips)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.id: r.component for r in components(links).collect()}
    wanted = reached(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert {p: found.get(p, p) for p in prints} == wanted


def test_near_copies_keep_one_document_with_all_columns(spark):
    rows = [(i, prose(i // 4, 2000, i % 4 and 1), "own", 1, None) for i in range(12)] + [(12, None, "", 0, None), (13, " ", "", 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.majority(simhash.shingle_hashes(t or "", 4, 42)) % 2**64 for i, t, *_ in rows}
    assert found == reached(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(found.values())


def test_dropping_near_copies_keeps_other_texts_of_their_ids(spark):
    a, b, c = prose(1, 400), prose(2, 400), prose(3, 400)
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c + " end"), (3, None), (4, "")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in left} >= {(1, a), (2, b), (3, None)} and len(left) == 4
    assert sum(r.doc_id is None and r.text.startswith(c) for r in left) == 1


def test_spanning_links_keep_connections():
    a, b = np.array([5, 7, 9, 2, 9]), np.array([7, 9, 5, 3, 11])
    assert sorted(zip(*(x.tolist() for x in links.spanning_links(a, b)), strict=True)) == [(3, 2), (7, 5), (9, 5), (11, 5)]


def test_near_vectors_link_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 64)
    monkeypatch.setattr(vectors, "LIST_LENGTH", 40)
    random = np.random.default_rng(5)
    x = random.normal(size=(500, 20))
    x[100:300] = x[0] + random.normal(size=(200, 20)) * 0.2  # many near copies of one
    x[300:340], x[340:360] = x[1], 3 * x[2]
    rows = [(i, [float(f) for f in np.float32(v)], "own") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [float("inf")] * 20, [None] * 20, [1.0, 2.0]]
    rows += [(500 + i, v, "own") for i, v in enumerate(odd)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, links string")).collect()
    x = np.float32(x).astype(float)
    cosine = x @ x.T / np.linalg.norm(x, axis=1) / np.linalg.norm(x, axis=1)[:, None]
    wanted = reached(range(500), lambda a, b: cosine[a, b] >= 0.95)
    near = (cosine >= 0.95).sum(axis=1) - 1
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_links, r.component_id) == ((near[r.vec_id], wanted[r.vec_id]) if r.vec_id < 500 else (0, r.vec_id)), r
        assert r.kept == (r.vec_id == r.component_id)


def test_near_vectors_that_differ_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_LENGTH", 40)
    random = np.random.default_rng(8)
    x = np.float32(random.normal(size=(1500, 3)) @ random.normal(size=(3, 256))).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), threshold=0.99).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(((x @ x.T >= 0.99).sum(axis=1) - 1).tolist()))


def test_vectors_of_each_size_link_among_themselves(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [2.0, 0.0]), (6, [1.0]), (7, None)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}


def test_alike_lines_keep_the_first(spark, monkeypatch):
    monkeypatch.setattr(lines, "PART", 4)
    texts = [f"{prose(1, 60)}\n\nshort\nonly here", prose(2, 60), None, ""]
    texts += [f"  {prose(1, 60, 1 + k)}\n{prose(10 + k, 60)}" for k in range(12)] + ["short\n" + prose(2, 60, 2)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    places = {(i, n): line.strip() for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.strip()}
    runs = {p: {line[k : k + 8] for k in range(max(1, len(line) - 7))} for p, line in places.items()}
    wanted = reached(sorted(places), lambda a, b: len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]))
    found = {(r.doc_id, r.line_no): (r.first_id, r.first_line_no) for r in lines.repeated_lines(docs).collect()}
    assert found == wanted and len(set(wanted.values())) < len(wanted) - 3
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert left[0] == texts[0] and left[2] is None and left[4] == prose(10, 60) and left[16] == ""
