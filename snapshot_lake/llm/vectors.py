"""Near-duplicate embeddings through a product-quantised inverted index.

Vectors of length one lie in the list of their nearest coarse centroid, which
holds the codes of their residual's subspaces and the codes' own error.  Two
vectors with a cosine of at least t are at most e = sqrt(2 - 2t) apart, and both
bounds of the search follow from that:

* A query probes every list whose border with its own is within e / 2 of it.  Of
  two linked vectors in different lists, at least one lies that near to the
  border between them and finds the other.  Where only one does, the link is
  counted for both there.
* Within a list, the distance from the query to a coded vector, summed from
  tables, may exceed e by the code's error at most.  Such pairs are compared by
  their exact cosine in double precision.

Neither bound loses a pair.

Equal vectors are one entry.  Long lists meet their queries part by part, and a
task returns counts and one connecting link per vector, never all pairs.  The
centroids and code books come from a bounded sample.

Vectors of different numbers of components never link, and each number has an
index of its own.  Vectors that are null, zero or hold null or non-finite
components link with nothing; so do rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.llm.links import Links
from snapshot_lake.operators.graph import components
from snapshot_lake.operators.skew import join_groups

#: Vectors that centroids and code books are fitted on, at most.
SAMPLE = 8192
LIST_LENGTH = 1000
SUBSPACES, CODES = 8, 64
#: Vectors of a list, and queries, that meet in one task.
PART = 2048


class Index(NamedTuple):
    centres: np.ndarray
    subspaces: list[np.ndarray]  # the components of each
    books: list[np.ndarray]
    reach: float  # the greatest distance of a link

    def distances(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from residual queries to coded residuals, from one table per query and subspace."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for m, (at, book) in enumerate(zip(self.subspaces, self.books, strict=True)):
            table = ((queries[:, None, at] - book) ** 2).sum(axis=2).astype(np.float32)
            total += table[:, codes[:, m]]
        return np.sqrt(total)


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1), 0)


def cluster(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means from random rows; an empty cluster keeps its centre."""
    centres = x[np.random.default_rng(7).permutation(len(x))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(x, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in x.T], axis=1)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def unit(vectors: pa.Array) -> np.ndarray:
    x = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit(sample: np.ndarray, vectors: int, threshold: float) -> Index:
    """An index for this number of vectors, from a sample of them."""
    lists = int(np.clip(vectors // LIST_LENGTH, 1, max(1, len(sample) // 8)))
    centres = cluster(sample, lists)
    residual = sample - centres[squared_distances(sample, centres).argmin(axis=1)]
    subspaces = [at for at in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(at)]
    return Index(centres, subspaces, [cluster(residual[:, at], CODES) for at in subspaces], float(np.sqrt(2 - 2 * threshold)))


#: `own` is the vector's own list; `probed` has one bit for each list, set where the vector's queries go.
ENTRIES = "list int, is_entry boolean, id long, copies long, vector array<float>, own int, code binary, probed binary, error double"


def index_entries(distinct: DataFrame, index: Index) -> DataFrame:
    """For each of `distinct(id, copies, vector)` its entry in its own list, and a query for each list that it probes."""
    names = [column.split()[0] for column in ENTRIES.split(", ")]
    between = np.sqrt(squared_distances(index.centres, index.centres))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            x = unit(batch.column("vector"))
            far = squared_distances(x, index.centres)
            own = far.argmin(axis=1)
            residual = x - index.centres[own]
            code = np.stack([squared_distances(residual[:, at], b).argmin(axis=1) for at, b in zip(index.subspaces, index.books, strict=True)], 1)
            coded = np.hstack([b[code[:, m]] for m, b in enumerate(index.books)])
            error = np.linalg.norm(residual - coded, axis=1)
            probes = far - far[np.arange(len(x)), own][:, None] <= index.reach * between[own] + 1e-9  # twice the distance to the border, times `between`
            row, probed = np.nonzero(probes)
            for lists, rows, is_entry in ((own, np.arange(len(x)), True), (probed, row, False)):
                packed = (code.astype(np.uint8), np.packbits(probes, axis=1))
                codes, bits = ([v.tobytes() for v in p] if is_entry else [None] * len(rows) for p in packed)
                kept = [batch.column(c).take(pa.array(rows)) for c in ("id", "copies", "vector")]
                own_lists = pa.array(own[rows], pa.int32())
                yield pa.record_batch(
                    [pa.array(lists, pa.int32()), pa.array([is_entry] * len(rows)), *kept, own_lists, pa.array(codes, pa.binary()), pa.array(bits, pa.binary()), pa.array(error[rows])],
                    names,
                )

    return distinct.select("id", "copies", "vector").mapInArrow(entries, ENTRIES)


def _meet(index: Index, threshold: float):
    """Compare the queries and the entries of one part of a list."""

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        entries, queries = rows.filter(rows["is_entry"]), rows.filter(pa.compute.invert(rows["is_entry"]))
        ids, links = queries["id"].to_numpy(), Links()
        entry_ids, counts, entry_counts = entries["id"].to_numpy(), np.zeros(len(ids)), np.zeros(len(entries))
        if len(entries) and len(ids):
            centre = index.centres[rows["list"][0].as_py()]
            x, q = (unit(t["vector"].combine_chunks()) for t in (entries, queries))
            codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8).reshape(len(entries), -1)
            probed = np.frombuffer(b"".join(entries["probed"].to_pylist()), np.uint8).reshape(len(entries), -1)
            within, own = index.reach + entries["error"].to_numpy() + 1e-4, queries["own"].to_numpy()
            copies, query_copies = entries["copies"].to_numpy(), queries["copies"].to_numpy()
            for start in range(0, len(q), 128):
                i, j = np.nonzero(index.distances(q[start : start + 128] - centre, codes) <= within)
                i += start
                near = (np.concatenate([np.einsum("ij,ij->i", q[i[s : s + 65536]], x[j[s : s + 65536]]) for s in range(0, len(i), 65536)] or [np.empty(0)]) >= threshold) & (ids[i] != entry_ids[j])
                i, j = i[near], j[near]
                counts += np.bincount(i, copies[j], len(ids))
                unseen = (probed[j, own[i] // 8] >> (7 - own[i] % 8) & 1) == 0  # the entry's own queries don't reach this one
                entry_counts += np.bincount(j[unseen], query_copies[i[unseen]], len(entries))
                links.add(ids[i], entry_ids[j])
        a, b = links.reduced()
        ids, counts = np.concatenate([ids, entry_ids]), np.concatenate([counts, entry_counts])
        some = counts > 0
        return pa.table({
            "id": pa.array(np.concatenate([ids[some], a]), pa.int64()),
            "links": pa.array([*counts[some].astype(int).tolist(), *[None] * len(a)], pa.int64()),
            "other": pa.array([*[None] * int(some.sum()), *b.tolist()], pa.int64()),
        })

    return meet


def _linked(members: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links, component_id) of `members(id, vector)`, whose vectors have the same number of components."""
    distinct = members.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    index = fit(unit(sample), distinct.count(), threshold)
    entries = index_entries(distinct, index).checkpoint()
    sizes = entries.groupBy("list").agg(
        F.ceil(F.count_if("is_entry") / PART).alias("parts"), F.ceil(F.count_if(~F.col("is_entry")) / PART).alias("query_parts")
    )
    sized = entries.join(F.broadcast(sizes), "list")  # one row per list, of which the sample bounds the number
    own, every = "array(pmod(xxhash64(id), {0}))", "sequence(0, {0} - 1)"
    dealt = sized.withColumn("part", F.explode(F.expr(f"if(is_entry, {own}, {every})".format("parts")))).withColumn(
        "query_part", F.explode(F.expr(f"if(is_entry, {every}, {own})".format("query_parts")))
    )
    met = dealt.groupBy("list", "part", "query_part").applyInArrow(_meet(index, threshold), "id long, links long, other long").checkpoint()
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    linked = components(met, "id", "other")
    named = distinct.join(counts, "id", "left").join(linked, "id", "left").select(
        "vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return join_groups(members, named.checkpoint(), "vector", "copies").select("id", "n_links", "component_id")


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per vector: id, n_links to other vectors, component_id (the least id reachable) and kept."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable, size = F.col("id").isNotNull() & finite, F.size("vector")
    sizes = [row["size"] for row in rows.where(usable).groupBy(size.alias("size")).count().where("count > 1").orderBy("size").collect()]
    alone = rows.where(~F.coalesce(usable & size.isin(sizes), F.lit(False)))
    found = alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for n in sizes:
        found = found.unionByName(_linked(rows.where(usable & (size == n)), threshold))
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id)
