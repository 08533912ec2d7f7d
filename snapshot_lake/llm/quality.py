"""Text quality scored by a factorisation machine.

A text's features are its distinct hashed words, statistics of its structure
and numeric metadata columns.  Every pair of features interacts through the
product of their low-rank vectors; the sum over all pairs is half of the
squared sum less the sum of squares, so a score costs time in proportion to
the text.  The machine is fitted by AdaGrad on a bounded sample of the labelled
texts, drawn by a hash of their id.

Null texts count as empty and null metadata as zero.  Without labelled texts of
both kinds every score is the share of the kind that there is, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.llm.features import STRUCTURE, Sparse, text_blocks, text_features

BITS = 16
RANK = 8
#: Labelled texts that the machine is fitted on, at most.
SAMPLE = 4000
EPOCHS = 12
BATCH = 32
RATE = 0.1


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each text, and the sum of its features' vectors."""
        starts = np.flatnonzero(np.diff(x.owner, prepend=-1))
        vectors = x.value[:, None] * self.factors[x.feature]
        summed = np.add.reduceat(vectors, starts)
        pairs = (summed**2 - np.add.reduceat(vectors**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(x.value * self.weights[x.feature], starts) + pairs, summed


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def with_metadata(x: Sparse, metadata: list[np.ndarray]) -> Sparse:
    """The features with log-scaled metadata values after all others."""
    if not metadata:
        return x
    first, texts = (1 << BITS) + len(STRUCTURE), len(metadata[0])
    owner = np.concatenate([x.owner, np.tile(np.arange(texts), len(metadata))])
    feature = np.concatenate([x.feature, np.repeat(first + np.arange(len(metadata)), texts)])
    value = np.concatenate([x.value, *(np.sign(m) * np.log1p(np.abs(m)) / 12 for m in metadata)]).astype(np.float32)
    order = np.argsort(owner, kind="stable")
    return Sparse(owner[order], feature[order], value[order])


def _featurised(texts: pa.Array, metadata: list[pa.Array]) -> Iterator[tuple[int, Sparse]]:
    known = [np.nan_to_num(np.asarray(m.cast(pa.float64()).fill_null(0)), posinf=0, neginf=0) for m in metadata]
    at = 0
    for block in text_blocks(texts):
        yield block.texts, with_metadata(text_features(block, BITS)[0], [m[at : at + block.texts] for m in known])
        at += block.texts


def sparse_rows(texts: DataFrame) -> pa.Table:
    """(label, feature list, value list) of a bounded number of texts, given by label, text and metadata."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n, x in _featurised(batch.column(1), batch.columns[2:]):
                ends = pa.array(np.searchsorted(x.owner, np.arange(n + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (x.feature.astype(np.int32), x.value)]
                yield pa.record_batch([batch.column(0).cast(pa.int32()).slice(at, n), *lists], ["label", "feature", "value"])
                at += n

    return texts.mapInArrow(rows, "label int, feature array<int>, value array<float>").toArrow()


def fit(
    docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ()
) -> Machine:
    """Learn `labels(id, label)`, where the label is 1 or 0, from the texts of those documents."""
    known = labels.select(F.col(id).alias("labelled_id"), F.col(label).alias("label")).where("labelled_id IS NOT NULL AND label IN (0, 1)")
    drawn = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(SAMPLE)
    texts = docs.join(F.broadcast(drawn), docs[id] == drawn["labelled_id"])
    table = sparse_rows(texts.select(drawn["label"], docs[text], *(docs[m] for m in metadata)))
    y = table["label"].to_numpy().astype(float)
    n_features = (1 << BITS) + len(STRUCTURE) + len(metadata)
    random = np.random.default_rng(7)
    share = float(y.mean()) if len(y) else 0.5
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    weights, factors = np.zeros(n_features, np.float32), np.zeros((n_features, RANK), np.float32)
    if not 0 < share < 1:
        return Machine(bias, weights, factors)
    factors[:] = random.normal(0, 0.05, factors.shape)
    seen = np.full((n_features, 1 + RANK), 1e-4, np.float32)  # squared gradients so far
    features, values = (table[c].combine_chunks() for c in ("feature", "value"))
    for _ in range(EPOCHS):
        order = random.permutation(len(y))
        for part in (order[i : i + BATCH] for i in range(0, len(y), BATCH)):
            f, v = features.take(pa.array(part)), values.take(pa.array(part))
            x = Sparse(np.repeat(np.arange(len(part)), f.value_lengths()), f.flatten().to_numpy(), v.flatten().to_numpy())
            z, summed = Machine(bias, weights, factors).raw(x)
            off = (sigmoid(z) - y[part]).astype(np.float32)
            bias -= 0.05 * float(off.mean())
            pull = (off[x.owner] * x.value)[:, None]
            step = np.hstack([pull, pull * (summed[x.owner] - x.value[:, None] * factors[x.feature])])
            by = np.argsort(x.feature, kind="stable")
            used, starts = np.unique(x.feature[by], return_index=True)
            step = np.add.reduceat(step[by], starts)
            seen[used] += step**2
            step *= RATE / np.sqrt(seen[used])
            weights[used] -= step[:, 0]
            factors[used] -= step[:, 1:]
    return Machine(bias, weights, factors)


def score(machine: Machine, text: str = "text", metadata: tuple[str, ...] = ()) -> Column:
    """The chance from 0 to 1 that a text's label is 1."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array, *known: pa.Array) -> pa.Array:
        found = [sigmoid(machine.raw(x)[0]) for _, x in _featurised(texts, list(known))]
        return pa.array(np.concatenate([np.empty(0), *found]).astype(float))

    return scored(F.col(text), *(F.col(m).cast("double") for m in metadata))
