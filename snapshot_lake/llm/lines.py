"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are alike when the sets of their runs of `SHINGLE` characters have a
Jaccard similarity of at least 0.8.  MinHash signatures of those runs, cut into
bands, bring alike lines together with a chance of over 0.99; lines that share
a band are compared by their exact sets, once where several bands hold the same
lines, and links join into components.  The first line of a component stays:
the one with the least document id, then the least line number.

White space around a line does not count, and blank lines are left alone.  A
shorter line than `SHINGLE` is one run.  Equal lines count as one until the
end, and lists of lines that share a band are compared part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.llm.links import Links
from snapshot_lake.operators import bloom
from snapshot_lake.operators.graph import components
from snapshot_lake.operators.skew import join_groups

SHINGLE = 8
#: A pair at similarity 0.8 shares none of 12 bands of 5 hashes with a chance of 0.009.
BANDS, ROWS = 12, 5
SIMILARITY = 0.8
PART = 64
CHUNK_CHARS = 100_000  # whose hashes fit a core's cache
FEW = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of characters of all lines, and where each line's runs start."""
    padded = [line.ljust(SHINGLE, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    factor, width = int(MIX), 1
    while width < SHINGLE:  # runs of 2, 4 and 8 characters
        codes = codes[:-width] * np.uint64(factor) + codes[width:]
        factor, width = factor * factor % 2**64, 2 * width
    codes ^= codes >> np.uint64(32)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    ends = np.cumsum(lengths)
    whole = np.ones(len(codes) + SHINGLE - 1, bool)
    for back in range(1, SHINGLE):
        whole[ends - back] = False  # runs that would reach into the next line
    starts = np.concatenate([[0], np.cumsum(lengths - SHINGLE + 1)])
    return codes[whole[: len(codes)]] * MIX, starts


def signatures(lines: list[str]) -> np.ndarray:
    """One hash per band for each line, of the least value of each of the band's hash functions."""
    if not lines:
        return np.empty((0, BANDS), np.int64)
    runs, starts = shingles(lines)
    runs, random = (runs >> np.uint64(32)).astype(np.uint32), np.random.default_rng(7)
    bands = np.zeros((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        for _ in range(ROWS):
            flip, factor = random.integers(1 << 32, size=2, dtype=np.uint32)
            least = np.minimum.reduceat((runs ^ flip) * (factor | np.uint32(1)), starts[:-1])
            bands[:, band] = (bands[:, band] ^ least) * MIX
            bands[:, band] ^= bands[:, band] >> np.uint64(31)
        bands[:, band] += np.uint64(band)
    return bands.view(np.int64)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, h) of every band of each distinct line of a batch, from its hash and text."""
    for batch in batches:
        lines = dict(zip(*(c.to_pylist() for c in batch.columns), strict=True))
        hashes, texts = list(lines), list(lines.values())
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        cuts = np.unique([*np.searchsorted(ends, np.arange(0, int(ends[-1]) if len(ends) else 0, CHUNK_CHARS)), len(texts)])
        for start, end in zip([0, *cuts], cuts, strict=False):
            bands = signatures(texts[start:end])
            yield pa.record_batch({"band": pa.array(bands.ravel()), "h": pa.array(np.repeat(np.array(hashes[start:end], np.int64), BANDS))})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct entries whose band holds another line too, from entries in order; one entry is held back at a time."""
    band, h, joined = np.empty(0, np.int64), np.empty(0, np.int64), False
    for batch in batches:
        band, h = np.concatenate([band, batch.column("band").to_numpy()]), np.concatenate([h, batch.column("h").to_numpy()])
        new = np.append(True, (band[1:] != band[:-1]) | (h[1:] != h[:-1]))[: len(band)]
        band, h = band[new], h[new]
        if len(band):
            same = band[1:] == band[:-1]
            shared = np.append(joined, same) | np.append(same, False)
            yield pa.record_batch({"band": pa.array(band[:-1][shared[:-1]]), "h": pa.array(h[:-1][shared[:-1]])})
            band, h, joined = band[-1:], h[-1:], bool(shared[-1])
    if joined:
        yield pa.record_batch({"band": pa.array(band), "h": pa.array(h)})


def _compare(hashes: list[int], lines: list[str], links: Links) -> None:
    """Link all pairs of lines whose sets of runs are alike: a few by their sets, more by a product of their incidence matrix."""
    if len(lines) <= FEW:
        sets = [{line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))} for line in lines]
        for (a, x), (b, y) in combinations(zip(hashes, sets, strict=True), 2):
            shared = len(x & y)
            if shared >= SIMILARITY * (len(x) + len(y) - shared):
                links.add(np.array([a]), np.array([b]))
        return
    runs, starts = shingles(lines)
    owner = np.repeat(np.arange(len(lines)), np.diff(starts))
    _, column = np.unique(runs, return_inverse=True)
    cells = np.unique(owner * (column.max() + 1) + column)
    owner, column = np.divmod(cells, column.max() + 1)
    sizes = np.bincount(owner, minlength=len(lines))
    shared_by = np.bincount(column)
    column, owner = column[shared_by[column] > 1], owner[shared_by[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    held = np.zeros((len(lines), len(lines)))
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= start) & (column < start + 4096)
        matrix = np.zeros((len(lines), 4096), np.float32)
        matrix[owner[here], column[here] - start] = 1
        held += matrix @ matrix.T
    alike = np.triu(held >= SIMILARITY * (sizes[:, None] + sizes - held), 1)
    a, b = np.nonzero(alike)
    keys = np.array(hashes, np.int64)
    links.add(keys[a], keys[b])


def _lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(id, line_no, line, h) of every line that is not blank."""
    split = docs.select(F.col(id).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
    trimmed = split.withColumn("line", F.btrim("line", F.lit(" \t\r\f\v"))).where("line <> ''")
    return trimmed.withColumn("h", F.xxhash64("line"))


def _alike(lines: DataFrame) -> DataFrame:
    """(a, b): links between the hashes of alike lines."""
    entries = lines.select("h", "line").mapInArrow(_entries, "band long, h long")
    shared = entries.repartition("band").sortWithinPartitions("band", "h").mapInArrow(_shared, "band long, h long").checkpoint()
    members = [F.count(F.lit(1)).alias("size"), F.bit_xor("h").alias("of_h"), F.bit_xor(F.xxhash64("h")).alias("of_hash")]
    groups = shared.groupBy("band").agg(*members).groupBy("size", "of_h", "of_hash").agg(F.min("band").alias("band"))
    met = shared.join(groups.select("band", F.ceil(F.col("size") / PART).cast("int").alias("parts")), "band")
    wanted = shared.select("h").distinct().checkpoint()
    blocks = bloom.blocks_for(wanted.count())
    block, bits = bloom.places(F.col("h"), blocks)
    filter = bloom.bitmaps(wanted.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit")))
    likely = bloom.with_test(lines.select("h", "line"), F.col("h"), filter, blocks, "wanted").where("wanted")
    texts = likely.dropDuplicates(["h"])
    cut = met.join(texts, "h").withColumn("part", F.expr("pmod(xxhash64(h), parts)"))
    others = F.expr("filter(sequence(0, parts - 1), other -> other <> part)")
    dealt = cut.withColumn("other", F.explode(F.when(F.col("parts") > 1, others).otherwise(F.array(F.lit(0)))))
    unit = F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, last, hashes, texts = Links(), None, [], []
        for batch in batches:
            for unit, h, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if unit != last:
                    if len(hashes) > 1:
                        _compare(hashes, texts, links)
                    last, hashes, texts = unit, [], []
                hashes.append(h)
                texts.append(line)
        if len(hashes) > 1:
            _compare(hashes, texts, links)
        a, b = links.reduced()
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    units = dealt.select(unit.alias("unit"), "h", "line").repartition("unit").sortWithinPartitions("unit")
    return units.mapInArrow(compare, "a long, b long")


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line that is not blank: id, line_no (from 0), kept, and the id and number of the line that stays."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, id, text)
    places = lines.select("id", "line_no", "h").checkpoint()
    distinct = places.groupBy("h").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    linked = components(_alike(lines)).withColumnRenamed("id", "h")
    grouped = distinct.join(linked, "h", "left").withColumn("component", F.coalesce("component", "h"))
    stays = grouped.groupBy("component").agg(F.min("first").alias("stays"))
    named = grouped.join(stays, "component").select("h", "copies", "stays").checkpoint()
    found = join_groups(places, named, "h", "copies")
    kept = F.struct("id", "line_no").eqNullSafe(F.col("stays"))
    return found.select(
        F.col("id").alias(id), "line_no", kept.alias("kept"), F.col("stays.id").alias("first_id"), F.col("stays.line_no").alias("first_line_no")
    )


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with all columns, its texts without the lines that do not stay; ids must be unique."""
    found = repeated_lines(docs, id, text).where("NOT kept").groupBy(F.col(id).alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    rest = "array_join(filter(split(`{0}`, '\n'), (line, at) -> NOT array_contains(_gone, at)), '\n')".format(text)
    joined = docs.join(found, docs[id] == found["_id"], "left")
    return joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.expr(rest))).select(*docs.columns)
