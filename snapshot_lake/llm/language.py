"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and scaled to
length one.  Each language has a few centroids, clustered from a bounded
sample of labelled texts; document frequencies count every labelled text.  A
text gets the language of the centroid with the greatest cosine.  It is
rejected when it has no letter or is far outside the distance at which the
language's own texts lie; a short text, whose few trigrams cover little of a
centroid, may lie farther off in proportion.

Null texts and texts without a letter get `UNKNOWN`.  So does every text when
no labelled text was given.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.llm.features import text_blocks, trigram_counts

UNKNOWN = "und"
BITS = 12
CENTROIDS = 4
#: At most this many labelled texts per language are clustered.
SAMPLE = 256
#: A text may have this share of the least cosine seen within the language's sample.
SLACK = 0.5
#: Texts with fewer distinct trigrams count as short.
FULL_BREADTH = 128


class Model(NamedTuple):
    idf: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    reach: np.ndarray  # least cosine that each centroid's language accepts


def _vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors of the texts, and the share of a full text's cosine that each can reach."""
    for block in text_blocks(texts):
        counts = trigram_counts(block, BITS)
        x = np.log1p(counts.astype(np.float32)) * idf
        breadth = np.sqrt(np.minimum(1, np.count_nonzero(counts, axis=1) / FULL_BREADTH))
        yield x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12), breadth


def _inverse_frequencies(labelled: DataFrame) -> np.ndarray:
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << BITS) + 1, np.int64)  # the last counts texts
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                seen[:-1] += (trigram_counts(block, BITS) > 0).sum(axis=0)
                seen[-1] += block.texts
        used = np.flatnonzero(seen)
        yield pa.record_batch({"slot": pa.array(used), "texts": pa.array(seen[used])})

    counted = labelled.select("text").mapInArrow(partial, "slot long, texts long").groupBy("slot").agg(F.sum("texts"))
    seen = np.zeros((1 << BITS) + 1)
    for slot, texts in counted.collect():  # one row per hashed slot at most
        seen[slot] = texts
    return np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1


def _cluster(x: np.ndarray) -> np.ndarray:
    """Spherical k-means that starts from texts far apart."""
    centres = x.mean(axis=0, keepdims=True)
    while len(centres) < min(CENTROIDS, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = np.stack([x[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit(labelled: DataFrame) -> Model:
    """Learn from `labelled(text, lang)`; rows with a null or a text without letters teach nothing."""
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    idf = _inverse_frequencies(labelled)
    drawn = labelled.withColumn("h", F.xxhash64("text"))
    chosen = drawn.groupBy("lang", F.pmod("h", F.lit(SAMPLE))).agg(F.min("h").alias("h")).select("lang", "h")
    sample = drawn.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"])

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        vectors, breadths = zip(*_vectors(pa.array(texts["text"], pa.string()), idf), strict=True)
        x = np.vstack(vectors)
        centres = _cluster(x)
        reach = SLACK * float(((x @ centres.T).max(axis=1) / np.concatenate(breadths)).min())
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centre": list(centres), "reach": reach})

    rows = sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>, reach float").collect()
    rows.sort(key=lambda r: (r["lang"], r["centre"]))
    centres = np.array([r["centre"] for r in rows], np.float32).reshape(len(rows), 1 << BITS)
    return Model(idf, [r["lang"] for r in rows], centres, np.array([r["reach"] for r in rows], np.float32))


def identify(text: Column | str, model: Model) -> Column:
    """A struct with the language, the cosine as score from 0 to 1, and whether the text is accepted."""

    @F.arrow_udf("struct<lang string, score double, accepted boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        best, score, breadth = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]
        for x, reachable in _vectors(texts, model.idf):
            cosines = x @ model.centroids.T
            best.append(cosines.argmax(axis=1))
            score.append(cosines.max(axis=1))
            breadth.append(reachable)
        best, score = np.concatenate(best), np.clip(np.concatenate(score).astype(float), 0, 1)
        languages = pa.array(model.languages, pa.string()).take(pa.array(best))
        accepted = pa.array(score >= model.reach[best] * np.concatenate(breadth))
        return pa.StructArray.from_arrays([languages, pa.array(score), accepted], ["lang", "score", "accepted"])

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)
