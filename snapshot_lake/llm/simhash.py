"""SimHash near-duplicates through an inverted index of byte positions.

A fingerprint has 64 bits, the majority of its shingles' hashes bit by bit.
Two fingerprints that differ in at most d bits share at least 8 - d of their 8
bytes in place, so at least w of the first 8 - (8 - d) + w positions.  The
index therefore lists every distinct fingerprint under its bytes at each w of
those positions.  Within a list, tasks tally the positional bytes that each
pair shares, keep the pairs with the guaranteed number and verify them by
their differing bits.  The number w grows with the corpus and keeps lists short.

Long lists are cut into parts that meet pair by pair in tasks of their own, and
a task returns at most one link per fingerprint and list, never all pairs.
Equal fingerprints are one entry of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.llm.links import Links
from snapshot_lake.operators.graph import components
from snapshot_lake.operators.skew import join_groups

LOWERED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Fingerprints of one list that a task compares at once are at most twice as many.
PART = 1024


def shingle_hashes(text: str, shingle: int, seed: int) -> np.ndarray:
    """XXH64 of every run of `shingle` words, A-Z in lower case and joined by one space.

    A text with fewer words has one hash, of all of them; one without words has none.
    """
    found = text.encode().translate(LOWERED).split()
    joined, n = b" ".join(found), max(len(found) - shingle + 1, min(1, len(found)))
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:n].tolist(), ends[len(found) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[i:j], seed) for i, j in zip(starts, ends, strict=True)), np.uint64, n)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes, as a signed integer; none give zero."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 4, seed: int = 42) -> Column:
    """The SimHash of a text column as long; null counts as empty, and texts without words give 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([majority(shingle_hashes(t.as_py() or "", shingle, seed)) for t in texts], pa.int64())

    return simhash(text)


def _near_in_lists(lists: np.ndarray, prints: np.ndarray, distance: int, links: Links) -> None:
    """Compare every pair of fingerprints within each run of equal `lists`."""
    at, step = np.arange(len(lists)), 0
    while True:
        step += 1
        at = at[: np.searchsorted(at, len(lists) - step)]
        at = at[lists[at] == lists[at + step]]
        if not len(at):
            return
        differing = prints[at] ^ prints[at + step]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        likely = shared >= 8 - distance
        near = at[likely][np.bitwise_count(differing[likely].view(np.uint64)) <= distance]
        links.add(prints[near], prints[near + step])


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b): links that connect all distinct values of `prints(fp)` which differ in at most `distance` bits."""
    if not 0 <= distance < 7:
        raise ValueError("the byte index needs a distance from 0 to 6 bits")
    total, shared = prints.count(), 8 - distance
    width = next((w for w in range(1, shared) if total >> (8 * w) < 64), shared)
    places = list(combinations(range(distance + width), width))

    def entry(number: int, positions: tuple[int, ...]) -> Column:
        mask = sum(0xFF << (8 * p) for p in positions)
        return F.xxhash64(F.lit(number), F.col("fp").bitwiseAND(mask - (1 << 64) if mask >> 63 else mask))

    entries = prints.select("fp", F.explode(F.array(*(entry(i, p) for i, p in enumerate(places)))).alias("list"))
    long_lists = entries.groupBy("list").count().where(F.col("count") > PART)
    parts = long_lists.select("list", F.ceil(F.col("count") / PART).cast("int").alias("parts")).checkpoint()
    cut = entries.join(parts, "list", "left").withColumn("part", F.expr("pmod(xxhash64(fp), parts)"))
    others = F.expr("filter(sequence(0, parts - 1), other -> other <> part)")
    met = cut.withColumn("other", F.explode(F.when(F.col("parts") > 1, others).otherwise(F.array(F.lit(0)))))
    unit = F.when(F.col("parts") > 1, F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other"))).otherwise(F.col("list"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, lists, held = Links(), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            lists = np.concatenate([lists, batch.column("unit").to_numpy()])
            held = np.concatenate([held, batch.column("fp").to_numpy()])
            whole = np.searchsorted(lists, lists[-1]) if len(lists) else 0  # the last list may go on
            _near_in_lists(lists[:whole], held[:whole], distance, links)
            lists, held = lists[whole:], held[whole:]
        _near_in_lists(lists, held, distance, links)
        a, b = links.reduced()
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    units = met.select(unit.alias("unit"), "fp").repartition("unit").sortWithinPartitions("unit")
    return units.mapInArrow(compare, "a long, b long")


def _in_components(docs: DataFrame, id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """(id, digest, fp, keeper) of each document: keeper is the row of its component that stays.

    That is the row with the least id, rows without an id last, and of rows with
    one id the one with the least digest of its text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("digest"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest"))
    groups = rows.groupBy("fp").agg(first.alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    linked = components(near_links(groups.select("fp"), distance)).withColumnRenamed("id", "fp")
    grouped = groups.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = grouped.groupBy("component").agg(F.min("first").alias("keeper"))
    named = grouped.join(least, "component").select("fp", "copies", "keeper").checkpoint()
    return join_groups(rows, named, "fp", "copies").select("id", "digest", "fp", "keeper")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: id, fingerprint (hex) and component_id, the least id reachable through near fingerprints.

    Texts without words have the fingerprint zero and link like any other.
    Rows without an id belong to a component but never name it.
    """
    found = _in_components(docs, id, text, shingle, distance)
    return found.select(F.col("id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("keeper.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of `docs` for each component, with all its columns: the one with the least id.

    Rows are known by id and text together, so other texts of a dropped row's
    id stay.  Rows that are equal in both stay or go together.
    """
    found = _in_components(docs, id, text, shingle, distance)
    stays = F.col("id").eqNullSafe(F.col("keeper.id")) & (F.col("digest") == F.col("keeper.digest"))
    dropped = found.where(~stays).select(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
    return docs.join(dropped, docs[id].eqNullSafe(dropped["_id"]) & (F.xxhash64(docs[text]) == dropped["_digest"]), "left_anti")
