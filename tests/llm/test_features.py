"""Features of texts, over rows made up for the tests."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from snapshot_lake.llm import features, quality


def _features(texts, bits=16):
    found = [(block.texts, *features.text_features(block, bits)) for block in features.text_blocks(pa.array(texts, pa.string()))]
    trigrams = [features.trigram_counts(block, 10) for block in features.text_blocks(pa.array(texts, pa.string()))]
    rows, at = [], 0
    for n, x, _ in found:
        rows += [(int(o) + at, int(f), float(v)) for o, f, v in zip(x.owner, x.feature, x.value, strict=True)]
        at += n
    return rows, np.concatenate([w for *_, w in found]).tolist(), np.concatenate(trigrams)


def test_pieces_of_a_long_text_add_up(monkeypatch):
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcÄé1,.A", k=draw.randrange(1, 9))) for _ in range(n)) + end for n, end in ((0, ""), (900, "\n"), (3, "."), (400, "!"))]
    whole = _features([*texts, None])
    monkeypatch.setattr(features, "BLOCK_BYTES", 100)
    rows, n_words, trigrams = _features([*texts, None])
    assert rows == whole[0] and n_words == whole[1] == [0, 900, 3, 400, 0] and (trigrams == whole[2]).all()


@pytest.mark.parametrize("text", ["some words, repeated. " * 1_500_000, "x" * 30_000_000])
def test_long_texts_take_bounded_memory(text):
    texts = pa.array([text])
    tracemalloc.start()
    for block in features.text_blocks(texts):
        features.text_features(block, 18)
        features.trigram_counts(block, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_scores_equal_the_sum_over_all_pairs():
    draw = np.random.default_rng(5)
    n = (1 << quality.BITS) + len(features.STRUCTURE)
    machine = quality.Machine(0.3, draw.normal(0, 0.1, n), draw.normal(0, 0.1, (n, quality.RANK)))
    [block] = features.text_blocks(pa.array(["one two two Three,", None, "four\nfive 6 seven"]))
    x = features.text_features(block, quality.BITS)[0]
    for text, score in enumerate(machine.raw(x)[0]):
        f, v = x.feature[x.owner == text], x.value[x.owner == text].astype(float)
        pairs = sum(v[i] * v[j] * (machine.factors[f[i]] @ machine.factors[f[j]]) for i in range(len(f)) for j in range(i))
        assert score == pytest.approx(machine.bias + v @ machine.weights[f] + pairs, rel=1e-5)
