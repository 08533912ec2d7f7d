"""Exact de-duplication of texts with two passes over a blocked Bloom filter.

Pass one turns every text into two bits of a Bloom filter and keeps the bits
that were hit at least twice.  Pass two tests every text against those bits:
a text with a bit that nobody else hit has no copy and passes straight
through, and only the others, possibly repeated, shuffle by their digest.
The filter has 16 bits a row up to 256 MB; on more rows than that fills, more of
them take the shuffle and the result is the same.

Texts are equal when they are identical after lower-casing A-Z; null counts as
empty.  The row with the largest id stays.  Rows that share id and text stay
or go together, and rows without an id stay only where no copy has one.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.operators import bloom
from snapshot_lake.operators.skew import join_groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are; null gives ''."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def _filter_hash(text: Column) -> Column:
    """What texts meet by in the filter; full lower-casing can only make more of them meet, and is cheap."""
    return F.xxhash64(F.lower(F.coalesce(text, F.lit(""))))


def with_suspicion(docs: DataFrame, text: str) -> DataFrame:
    """(doc, suspect): each row as a struct, and whether another row may hold the same text."""
    blocks = bloom.blocks_for(docs.count())
    block, bits = bloom.places(_filter_hash(F.col(text)), blocks)
    hits = docs.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit")).groupBy("block", "bit").count()
    rows = docs.select(F.struct("*").alias("doc"))
    return bloom.with_test(rows, _filter_hash(F.col(f"doc.`{text}`")), bloom.bitmaps(hits.where("count > 1")), blocks, "suspect")


def _verdicts(marked: DataFrame, id: str, text: str) -> DataFrame:
    """One row per document with its digest; suspects are settled by their digest."""
    rows = marked.select(
        F.col(f"doc.`{id}`").alias("id"), _digest(F.col(f"doc.`{text}`")).alias("text_sha256"), "suspect"
    ).checkpoint()
    suspects = rows.where("suspect").drop("suspect")
    groups = suspects.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    settled = join_groups(suspects, groups.checkpoint(), "text_sha256", "group_size")
    single = rows.where("NOT suspect").select("id", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return single.unionByName(settled).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256 of the normalised text."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(id, text)
    found = _verdicts(with_suspicion(docs, text), id, text)
    return found.select(F.col("id").alias(id), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns; only suspects shuffle."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_suspicion(docs, text)
    copies = _verdicts(marked.where("suspect"), id, text).where("NOT kept").select(F.col("id").alias("copy_id"), "text_sha256")
    same = F.col(f"doc.`{id}`").eqNullSafe(F.col("copy_id")) & (_digest(F.col(f"doc.`{text}`")) == F.col("text_sha256"))
    suspects = marked.where("suspect").join(copies, same, "left_anti")
    return marked.where("NOT suspect").unionByName(suspects).select("doc.*")
