"""Ranked lexical search of stated queries over all documents, by sorted reads alone.

One pass counts the words of the queries in every document.  Then each task
lists its own documents under every query word by falling gain and reads these
lists from the top.  What it has read gives each document a lower bound of its
score, and the gains that come next give an upper one.  Reading goes on until the
best documents are certain and their scores exact, ties included.  A task takes
its documents in blocks of bounded size and returns the best of each, so neither
a frequent word nor a long text meets in one place.

Queries are read in blocks as well, and each block costs one pass over the texts.

Scores are whole numbers: a word gives its rarity times a share that grows with
its count and falls with the length of the text (see `Corpus`).  A null text has
no words; a query without words, or whose words no document holds, has no
results.  Equal scores are ordered by ascending id, rows without an id last.
Each row of the queries is a query of its own, also where ids or texts repeat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
WORDS = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
#: Bytes of text that are cut into words at once.
PIECE = 1 << 20
#: Bytes of query texts that one pass over the documents answers at least, as far as there are so many.
QUERY_BYTES = 1 << 22
#: Entries of all lists that a task holds at once, and those that it reads from each list at first.
ENTRIES, FIRST_READ = 4_000_000, 2048


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, some at a time."""
    at = 0
    text = text.translate(WORDS)
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class Query(NamedTuple):
    terms: np.ndarray  # numbers of its different words
    times: np.ndarray  # how often it has each


class Corpus(NamedTuple):
    """What the score of a document needs to know of all others."""

    documents: int  # with at least one word
    words: int
    weight: np.ndarray  # of each query word, by the number of documents that hold it

    def share(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How much of a word's weight a document gets that has it so many times among so many words."""
        norm = 100 - 75 + 75 * length * self.documents // self.words
        return 1_000_000_000 * times // (1000 * times + 8 * norm)


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The `top` documents with the greatest sums over `lists`, best first, and the sums.

    A list has document numbers and what each gains there, greatest first.
    Documents below `least` don't count, and equal sums keep the smaller numbers.
    """
    lower, seen = np.zeros(documents, np.int64), np.zeros((len(lists), documents), bool)
    read, wanted, step = [0] * len(lists), [True] * len(lists), FIRST_READ
    likely = np.arange(documents)
    while True:
        for i, (docs, gains) in enumerate(lists):
            if wanted[i]:
                part = slice(read[i], read[i] + step)
                lower[docs[part]] += gains[part]
                seen[i, docs[part]] = True
                read[i] += step
        coming = np.array([gains[at] if at < len(gains) else 0 for at, (_, gains) in zip(read, lists, strict=True)], np.int64)
        certain = np.partition(lower, -top)[-top] if documents >= top else 0
        unseen = ~seen[:, likely]
        upper = lower[likely] + sum((c * row for c, row in zip(coming, unseen, strict=True) if c), np.zeros(len(likely), np.int64))
        keep = upper >= max(certain, least, 1)
        likely, unseen, open_ = likely[keep], unseen[:, keep], (upper > lower[likely])[keep]
        if not open_.any():
            order = np.lexsort((likely, -lower[likely]))[:top]
            return likely[order], lower[likely[order]]
        wanted = (unseen[:, open_].any(axis=1) & (coming > 0)).tolist()
        step *= 2


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, length, terms, times): the words of the vocabulary in every document that has words at all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, ends, terms, times = [], [], [0], [], []
            for row, text in enumerate(batch.column("text")):
                found, length = Counter(), 0
                for some in words(text.as_py() or b""):
                    found.update(some)
                    length += len(some)
                if length:
                    known = [(vocabulary[w], n) for w, n in found.items() if w in vocabulary]
                    terms += [t for t, _ in known]
                    times += [n for _, n in known]
                    kept.append(row)
                    lengths.append(length)
                    ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, t)) for v, t in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.record_batch([batch.column("id").take(pa.array(kept, pa.int32())), pa.array(lengths, pa.int64()), *lists], ["id", "length", "terms", "times"])

    return docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, length long, terms array<int>, times array<long>")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of the batches in blocks of at most `ENTRIES` entries, or of one row."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(int(np.searchsorted(ends, before + ENTRIES - size, "right")), at if held else at + 1)
            if to > at:
                held.append(batch.slice(at, to - at))
                size += ends[to - 1] - before
            if to < len(ends):
                yield pa.Table.from_batches(held)
                held, size = [], 0
            at = to
    if held:
        yield pa.Table.from_batches(held)


def _ranked(counted: DataFrame, queries: list[Query], corpus: Corpus, top: int) -> DataFrame:
    """(query, id, score): the best documents of each block of rows for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [np.zeros(top, np.int64) for _ in queries]  # the best so far in this task
        for block in _gathered(batches):
            block = block.take(pc.sort_indices(block, [("id", "ascending")], null_placement="at_end")).combine_chunks()
            terms, times = (block[c].combine_chunks() for c in ("terms", "times"))
            sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
            docs, length = np.repeat(np.arange(len(block)), sizes), np.repeat(block["length"].to_numpy(), sizes)
            share = corpus.share(times.flatten().to_numpy(), length)
            terms = terms.flatten().to_numpy()
            order = np.lexsort((-share, terms))
            docs, share, starts = docs[order], share[order], np.searchsorted(terms[order], np.arange(len(corpus.weight) + 1))
            for number, query in enumerate(queries):
                lists = []
                for t, n in zip(query.terms, query.times, strict=True):
                    if corpus.weight[t] and starts[t] < starts[t + 1]:
                        part = slice(starts[t], starts[t + 1])
                        lists.append((docs[part], share[part] * (corpus.weight[t] * n)))
                if lists:
                    found, score = best_of(lists, len(block), top, scores[number][0])
                    scores[number] = np.sort(np.concatenate([scores[number], score]))[-top:]
                    yield pa.record_batch([pa.array(np.full(len(found), number), pa.int32()), block["id"].take(pa.array(found)).combine_chunks(), pa.array(score)], ["query", "id", "score"])

    return counted.mapInArrow(search, f"query int, id {counted.schema['id'].dataType.simpleString()}, score long")


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The rows (id, text) in blocks of at least `QUERY_BYTES` bytes, but for the last."""
    rows, size = [], 0
    for row in queries.toLocalIterator():
        rows.append((row[0], bytes(row[1] or b"")))
        size += len(rows[-1][1])
        if size >= QUERY_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _answer(docs: DataFrame, rows: list[tuple], query_type: str, top: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    queries = []
    for _, text in rows:
        found = Counter(w for some in words(text) for w in some)
        queries.append(Query(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found], np.int64), np.array(list(found.values()), np.int64)))
    counted = _counted(docs, vocabulary).checkpoint()
    documents, length = counted.agg(F.count("length"), F.sum("length")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row for each query word
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in holding:
        weights[term] = weight(documents, n)
    found = _ranked(counted, queries, Corpus(documents, length or 1, weights), top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(n, name) for n, (name, _) in enumerate(rows)], f"query int, query_id {query_type}")
    return found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")


def search(
    docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", top: int = 10
) -> DataFrame:
    """The `top` best documents of each query with a score above 0: query_id, rank (from 1), id and score."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    queries = queries.select(F.col(query_id).alias("id"), F.col(query_text).cast("binary").alias("text"))
    kind = queries.schema["id"].dataType.simpleString()
    answers = [_answer(docs, rows, kind, top) for rows in _blocks(queries)]
    none = docs.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long")
    found = reduce(DataFrame.unionByName, answers) if answers else none
    return found.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id), "score")
