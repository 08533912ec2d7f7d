"""Byte-level BPE encoding and decoding of text columns.

A text is split by the vocabulary's pattern, and each distinct piece of a task
is encoded once.  Pieces of like length form one padded matrix of token ids,
one column a piece; in every round each piece merges its leftmost pair of
least rank, found through a hash table of all mergeable pairs, and the rest of
the piece moves up.  Pieces without a mergeable pair leave the matrix.  The
rare piece of more than `LONG_PIECE` bytes, whose rounds would cost the square
of its length, merges the same pairs in the same order from a heap.

Decoding is a gather of the tokens' bytes.  Null texts encode as empty, and a
null list of ids decodes to null.  Ids outside the vocabulary raise an error.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
#: Distinct words a task remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 100_000
#: Bytes of text that are split and encoded at once.
CHUNK_BYTES = 2_000_000
#: Token ids that are decoded at once.
CHUNK_IDS = 500_000
MATRIX_CELLS = 500_000
LONG_PIECE = 256


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (`base64 rank` lines) in the order of their ids, which must have no gaps."""
    with open(path, "rb") as f:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in f if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge.

    A token's id is also its rank, so the least merged id is the pair of least rank.
    """

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = [
            (ids[token[:cut]], ids[token[cut:]], i)
            for i, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(4 * len(pairs) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.reach = 0  # the longest way of a key from its own slot
        keys = left << 32 | right
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = self.keys[slots[todo]] < 0
            _, first = np.unique(slots[todo], return_index=True)
            put = todo[first[free[first]]]
            self.keys[slots[put]], self.merged[slots[put]] = keys[put], merged[put]
            todo = np.setdiff1d(todo, put)
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
            self.reach += bool(len(todo))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, `NO_PAIR` where there is none or an end is negative."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        stored = self.keys[slots]
        found = np.where(stored == keys, self.merged[slots], NO_PAIR)
        todo = np.flatnonzero((stored != keys) & (stored >= 0))
        for _ in range(self.reach):
            if not len(todo):
                break
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
            stored = self.keys[slots[todo]]
            hit = stored == keys[todo]
            found[todo[hit]] = self.merged[slots[todo[hit]]]
            todo = todo[~hit & (stored >= 0)]
        found[(left < 0) | (right < 0)] = NO_PAIR
        return found

    @cached_property
    def by_pair(self) -> dict[int, int]:
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.merged[used].tolist(), strict=True))


def merge_matrix(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge every column of `ids` (token ids padded with -1 at the end) as far as the pairs go."""
    done = np.full_like(ids, -1)
    columns = np.arange(ids.shape[1])
    ranks = np.stack([pairs.merge(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]) if len(ids) > 1 else ids[:0]
    while len(columns):
        least = ranks.min(axis=0, initial=NO_PAIR)
        open_ = least < NO_PAIR
        if not open_.all():
            done[: len(ids), columns[~open_]] = ids[:, ~open_]
            ids, ranks, columns, least = ids[:, open_], ranks[:, open_], columns[open_], least[open_]
            if not len(columns):
                break
        at = (ranks == least).argmax(axis=0)
        every = np.arange(len(columns))
        for i in range(1, len(ids)):  # what follows the merged pair moves up by one
            np.copyto(ids[i], ids[i + 1] if i + 1 < len(ids) else -1, where=i > at)
            if i < len(ranks):
                np.copyto(ranks[i], ranks[i + 1] if i + 1 < len(ranks) else NO_PAIR, where=i > at)
        ids[at, every] = least
        after = np.minimum(at + 1, len(ids) - 1)
        ranks[np.minimum(at, len(ranks) - 1), every] = pairs.merge(ids[at, every], np.where(after > at, ids[after, every], -1))
        inner = np.flatnonzero(at > 0)
        ranks[at[inner] - 1, inner] = pairs.merge(ids[at[inner] - 1, inner], ids[at[inner], inner])
        if (ids[-1] < 0).all():
            ids, ranks = ids[:-1], ranks[:-1]
    return done


def merge_long(ids: list[int], pairs: PairTable) -> list[int]:
    """What `merge_matrix` makes of one piece, in time that grows as n log n."""
    merged, end = pairs.by_pair, len(ids)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < end:
            key = ids[at] << 32 | ids[after[at]]
            if key in merged:
                heapq.heappush(heap, (merged[key], at, key))

    for i in range(end):
        offer(i)
    while heap:
        token, at, key = heapq.heappop(heap)
        gone = after[at]
        if ids[at] < 0 or gone >= end or ids[at] << 32 | ids[gone] != key:
            continue
        ids[at], ids[gone], after[at] = token, -1, after[gone]
        if after[at] < end:
            before[after[at]] = at
        offer(before[at])
        offer(at)
    return [i for i in ids if i >= 0]


def regroup(table: pa.ListArray, codes: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Lists that each join the entries of `table` which `codes` names between two `ends`."""
    found = table.take(pa.array(codes))
    starts = np.asarray(found.offsets)[ends]
    return pa.ListArray.from_arrays(pa.array(starts - starts[0], pa.int32()), found.flatten())


class Known:
    """Distinct strings with their token ids, which `learn` finds for new ones."""

    def __init__(self, learn: Callable[[pa.Array], pa.ListArray]):
        self.learn, self.names, self.ids = learn, pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def find(self, names: pa.Array) -> np.ndarray:
        """The row of `ids` for each of the names."""
        found = names.dictionary_encode()
        at = pc.index_in(found.dictionary, value_set=self.names)
        rows = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        new = rows < 0
        if new.any():
            fresh = found.dictionary.filter(pa.array(new))
            rows[new] = len(self.names) + np.arange(len(fresh))
            self.ids = pa.concat_arrays([self.ids, self.learn(fresh)])
            self.names = pa.concat_arrays([self.names, fresh])
        return rows[found.indices.to_numpy()]


class Encoder:
    """Encodes batches of text; remembers the words it has seen.

    A word reaches from one space to the next.  Patterns for these vocabularies
    join a space to a character before it only inside of white space, so each
    distinct word is split by the pattern once.  Only texts with a space between
    other white space, where pieces can span words, are split as a whole.
    """

    def __init__(self, tokens: list[bytes], pattern: str):
        self.pairs = PairTable(tokens)
        self.split = regex.compile(pattern).findall
        self.single = np.full(256, -1, np.int32)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.single[token[0]] = i
        if (self.single < 0).any():
            raise ValueError("the vocabulary lacks a token for a single byte")
        self.forget()

    def forget(self) -> None:
        #: Words, without the space before them, and pieces as they are.
        self.words, self.pieces = Known(self._encode_words), Known(self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        raw = pa.concat_arrays([pieces, pieces[:0]]).cast(pa.binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset :][: len(raw) + 1].astype(np.int64)
        data, lengths = np.frombuffer(raw.buffers()[2], np.uint8), np.diff(offsets)
        long = np.flatnonzero(lengths > LONG_PIECE)
        merged = [merge_long(self.single[data[offsets[i] : offsets[i + 1]]].tolist(), self.pairs) for i in long]
        order, counts = [long], [np.array([len(m) for m in merged], np.int64)]
        values = [np.array(m, np.int32) for m in merged]
        bucket = np.ceil(np.log2(lengths) * 4).astype(np.int64)  # widths differ by a fifth at most
        bucket[long] = -1
        for b in np.unique(bucket[bucket >= 0]):
            rows = np.flatnonzero(bucket == b)
            width = int(lengths[rows].max())
            step = max(1, MATRIX_CELLS // width)
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                at = np.arange(width)[:, None]
                ids = self.single[data[np.minimum(offsets[part] + at, len(data) - 1)]]
                ids = merge_matrix(np.where(at < lengths[part], ids, np.int32(-1)), self.pairs).T
                order.append(part)
                counts.append((ids >= 0).sum(axis=1))
                values.append(ids[ids >= 0])
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(values), pa.int32()))
        back = np.empty(len(pieces), np.int64)
        back[np.concatenate(order)] = np.arange(len(pieces))
        return found.take(pa.array(back))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The token ids of words that a space precedes.

        Words without white space at their ends are split together, as one
        text; each begins with the piece that begins with a space.
        """
        opens, closes = white_ends(words)
        apart = opens | closes
        joined = "".join(" " + word for word in words.filter(pa.array(~apart)).to_pylist())
        pieces = pa.array(self.split(joined), pa.string())
        starts = np.flatnonzero(pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False))
        others = [self.split(" " + word) for word in words.filter(pa.array(apart)).to_pylist()]
        ends = np.concatenate([starts, len(pieces) + np.cumsum([0, *map(len, others)])])
        codes = self.pieces.find(pa.concat_arrays([pieces, pa.array(chain.from_iterable(others), pa.string())]))
        back = np.empty(len(words), np.int64)
        back[np.argsort(apart, kind="stable")] = np.arange(len(words))
        return regroup(self.pieces.ids, codes, ends).take(pa.array(back))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        if len(self.words.names) > REMEMBERED:
            self.forget()
        texts = texts.fill_null("")
        lists = pc.split_pattern(texts, " ")
        words, counts = lists.flatten().dictionary_encode(), lists.value_lengths().to_numpy()
        code, owner, ends = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), counts), np.cumsum(counts)
        opens, closes = white_ends(words.dictionary)
        inside = closes[code[:-1]] & opens[code[1:]] & (owner[:-1] == owner[1:])
        whole = np.zeros(len(texts), bool)
        whole[owner[:-1][inside]] = True

        # What no space precedes: a text's first word, or all of it.
        firsts = words.dictionary.take(pa.array(code[ends - counts]))
        heads = [self.split(head) for head in pc.if_else(pa.array(whole), texts, firsts).to_pylist()]
        head = self.pieces.find(pa.array(chain.from_iterable(heads), pa.string()))
        after = ~whole[owner]
        after[ends - counts] = False
        used = np.zeros(len(words.dictionary), bool)
        used[code[after]] = True
        rows = np.zeros(len(used), np.int64)
        rows[used] = self.words.find(words.dictionary.filter(pa.array(used)))

        table = pa.concat_arrays([self.pieces.ids, self.words.ids])
        of_text = np.concatenate([np.repeat(np.arange(len(texts)), [*map(len, heads)]), owner[after]])
        codes = np.concatenate([head, len(self.pieces.ids) + rows[code[after]]])[np.argsort(of_text, kind="stable")]
        return regroup(table, codes, np.cumsum([0, *np.bincount(of_text, minlength=len(texts))]))


def white_ends(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word begins, and whether it ends, with white space; an empty one, which lies between spaces, does both."""
    empty = pc.equal(words, "")
    trimmed = pc.utf8_ltrim_whitespace(words), pc.utf8_rtrim_whitespace(words)
    opens, closes = (pc.or_(empty, pc.not_equal(words, t)).to_numpy(zero_copy_only=False) for t in trimmed)
    return opens, closes


def _slices(batches: Iterator[pa.Array], most: int) -> Iterator[pa.Array]:
    """The rows of texts or lists in slices of about `most` bytes or entries, so that a task's memory doesn't grow with its batches."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        ends = np.cumsum(length(batch).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [*np.flatnonzero(np.diff(ends // most)) + 1, len(batch)]
        for start, end in pairwise([0, *cuts]):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def encoded_slices(encoder: Encoder, batches: Iterator[pa.Array]) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """The texts of all batches, a slice at a time, with their token ids."""
    for texts in _slices(batches, CHUNK_BYTES):
        yield texts, encoder.encode(texts) if len(texts) else pa.array([], pa.list_(pa.int32()))


def _decoded(vocabulary: pa.Array, batch: pa.ListArray) -> pa.Array:
    """The bytes of each list of ids: one gather, whose bytes lie in order already, cut between the lists."""
    starts = np.concatenate([[0], np.cumsum(np.asarray(batch.value_lengths().fill_null(0)))])
    found = vocabulary.take(batch.flatten())
    ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset :][starts] if len(found) else np.zeros(len(starts), np.int64)
    data = found.buffers()[2] or pa.py_buffer(b"")
    joined = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends.tobytes()), data])
    return pc.if_else(batch.is_valid(), joined, None)


def encode(text: Column | str, tokens: list[bytes], pattern: str = PATTERN) -> Column:
    """The token ids of a text column as array<int>, without special tokens."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, ids in encoded_slices(Encoder(tokens, pattern), batches):
            yield ids

    return encoded(text)


def decode(ids: Column | str, tokens: list[bytes]) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(tokens, pa.large_binary())
        for ids in _slices(batches, CHUNK_IDS):
            yield _decoded(vocabulary, ids).cast(pa.binary())

    return decoded(ids)


def encode_and_check(text: Column | str, tokens: list[bytes], pattern: str = PATTERN) -> Column:
    """A struct with a text's `ids` and whether they decode to exactly that text (`intact`), in one pass."""

    @F.arrow_udf("struct<ids array<int>, intact boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(tokens, pa.large_binary())
        for texts, ids in encoded_slices(Encoder(tokens, pattern), batches):
            intact = pc.equal(_decoded(vocabulary, ids), texts.fill_null("").cast(pa.binary()).cast(pa.large_binary()))
            yield pa.StructArray.from_arrays([ids, intact], ["ids", "intact"])

    return checked(text)
