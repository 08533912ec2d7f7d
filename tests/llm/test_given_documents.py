"""Whole queries over given tables, compared with plain Python that looks at every row or pair."""

import base64
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from snapshot_lake.llm import bpe, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def least_reachable(ids, linked):
    """The least id that each id reaches, over an array of ids and a function from a position to those linked with it."""
    component = {}
    for start in np.argsort(ids, kind="stable"):
        if start in component:
            continue
        component[start], todo = ids[start], [start]
        while todo:
            for other in linked(todo.pop()):
                if other not in component:
                    component[other] = ids[start]
                    todo.append(other)
    return {int(ids[i]): int(c) for i, c in component.items()}


def test_token_digests(spark, tables, texts):
    ranks = {t: i for i, t in enumerate(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)))}
    encoding = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = set()
    for doc, text in texts.items():
        ids = encoding.encode_ordinary(text)
        wanted.add((doc, len(ids), sha(" ".join(map(str, ids))), sha(text)))
    found = queries.run_token_digests(spark, tables).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert {tuple(r) for r in found.collect()} == wanted


def test_near_duplicates(spark, tables, texts):
    prints = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(1, len(words))))]
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
        prints[doc] = sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))
    ids, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    component = least_reachable(ids, lambda i: np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4))
    found = queries.run_near_duplicates(spark, tables).select("doc_id", "fingerprint", "component_id").collect()
    assert {tuple(r) for r in found} == {(d, f"{p:016x}", component[d]) for d, p in prints.items()}


def test_near_vectors(spark, tables):
    rows = [r for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    column = next(c for c in rows[0].asDict() if isinstance(rows[0][c], list))
    sound = [r for r in rows if r[column] and None not in r[column] and np.isfinite(r[column]).all() and np.any(r[column])]
    ids, x = np.array([r.vec_id for r in sound]), np.array([r[column] for r in sound], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = [np.flatnonzero(x @ v >= 0.95) for v in x]
    component = least_reachable(ids, linked.__getitem__)
    links = {int(i): len(of) - 1 for i, of in zip(ids, linked, strict=True)}
    wanted = {(r.vec_id, links.get(r.vec_id, 0), component.get(r.vec_id, r.vec_id)) for r in rows}
    found = queries.run_near_vectors(spark, tables).select("vec_id", "n_links", "component_id", "kept").collect()
    assert {tuple(r[:3]) for r in found} == wanted and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_page_archives(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()}
    first = defaultdict(lambda: float("inf"))
    for page, data in pages.items():
        first[data] = min(first[data], page)
    wanted = {
        (p, len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(), "response" if first[d] == p else "revisit", None if first[d] == p else first[d])
        for p, d in pages.items()
    }
    found = queries.run_page_archives(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert {tuple(r) for r in found.collect()} == wanted


def test_secrets(spark, tables, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    forms = [("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    wanted = set()
    for doc, text in texts.items():
        spans = [(m.start(), k, m.end(), name) for k, (name, form, group, least) in enumerate(forms) for m in form.finditer(text) if len(m[group]) >= least]
        counts = [sum(s[1] == k for s in spans) for k in range(3)]
        wanted.add((doc, *counts, sha(",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(spans)))))
    found = queries.run_secrets(spark, tables).collect()
    assert {tuple(r[:5]) for r in found} == wanted
    for r in found:
        assert len(r.spans.split(",")) >= r.n_assign + r.n_access + r.n_hex or not r.spans


def test_pipeline_over_reused_ids_nulls_and_long_texts(spark, tables, scratch_dir):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = docs.orderBy("doc_id").limit(300).collect()
    # Made-up rows: an id on two texts, a missing text, a missing id and a very long text.
    long = rows[0].asDict() | {"doc_id": 900_001, "text": " ".join(r.text or "" for r in rows) * 5}
    odd = [rows[1].asDict() | {"doc_id": rows[0].doc_id}, rows[2].asDict() | {"text": None}, rows[3].asDict() | {"doc_id": None}, long]
    added = spark.createDataFrame([tuple(r[c] for c in docs.columns) for r in odd], docs.schema)
    docs.unionByName(added).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch_dir)
    kept = found.select("doc_id", "n_tokens", "intact").collect()
    assert len(kept) > 200 and all(r.intact and r.n_tokens for r in kept)
    assert {r.doc_id for r in kept} <= {r.doc_id for r in docs.select("doc_id").collect()} | {None, 900_001}
