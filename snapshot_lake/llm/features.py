"""Counts of hashed character trigrams and words, computed for many texts at once.

Texts are read as the bytes of an Arrow array, so nothing here loops over
characters or words.  Null texts count as empty.  A long text is counted in
pieces, so memory follows the size of a block, not that of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES, BLOCK_ROWS = 1_000_000, 256
SPACE = ord(" ")
BYTES = np.arange(256, dtype=np.uint8)
IS_UPPER = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
IS_LETTER = IS_UPPER | (BYTES >= ord("a")) & (BYTES <= ord("z")) | (BYTES >= 128)
IS_DIGIT = (BYTES >= ord("0")) & (BYTES <= ord("9"))
IS_BLANK = np.isin(BYTES, list(b" \t\n\v\f\r"))
LOWERED = np.where(IS_UPPER, BYTES + 32, BYTES).astype(np.uint8)
LETTERS = np.where(IS_LETTER, LOWERED, SPACE).astype(np.uint8)


class Block(NamedTuple):
    """Whole consecutive texts: their number, their bytes and the text that each byte belongs to."""

    texts: int
    data: np.ndarray
    owner: np.ndarray

    def padded(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes replaced through `table`, with a space around every text, and where each byte went."""
        place = np.arange(len(self.data)) + self.owner + 1
        out = np.full(len(self.data) + self.texts + 1, SPACE, np.uint8)
        out[place] = table[self.data]
        return out, place

    def share(self, table: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are marked in `table`."""
        return np.bincount(self.owner, table[self.data], self.texts)


def text_blocks(texts: pa.Array) -> Iterator[Block]:
    """Blocks of about `BLOCK_BYTES`; a longer text forms a block of its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        full = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        end = min(max(start + 1, full), start + BLOCK_ROWS, len(texts))
        held = data[offsets[start] : offsets[end]]
        yield one_text(held) if end == start + 1 else Block(end - start, held, np.repeat(np.arange(end - start), np.diff(offsets[start : end + 1])))
        start = end


def one_text(data: np.ndarray) -> Block:
    return Block(1, data, np.broadcast_to(np.int64(0), len(data)))


def pieces(block: Block) -> Iterator[Block]:
    """The block itself, or a long text in pieces of up to `BLOCK_BYTES` whose counts add up.

    Pieces end after white space, so they hold whole words; only a word longer than a piece counts as several.
    """
    if block.texts > 1 or len(block.data) <= BLOCK_BYTES:
        yield block
        return
    start = 0
    while start < len(block.data):
        piece = block.data[start : start + BLOCK_BYTES]
        if start + len(piece) < len(block.data):
            blanks = np.flatnonzero(IS_BLANK[piece])
            piece = piece[: blanks[-1] + 1] if len(blanks) else piece
        yield one_text(piece)
        start += len(piece)


def trigram_counts(block: Block, bits: int) -> np.ndarray:
    """For each text, its lower-case letter trigrams counted in 2^bits hashed slots.

    Every letter is the middle of one trigram; all that is not a letter counts as a space.
    """
    return sum(_trigram_counts(piece, bits) for piece in pieces(block))


def _trigram_counts(block: Block, bits: int) -> np.ndarray:
    a, place = block.padded(LETTERS)
    place, owner = place[a[place] != SPACE], block.owner[a[place] != SPACE]
    code = (a[place - 1].astype(np.uint32) << 16) | (a[place].astype(np.uint32) << 8) | a[place + 1]
    slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    return np.bincount((owner << bits) | slot, minlength=block.texts << bits).reshape(block.texts, -1)


class Words(NamedTuple):
    """Every word of a block: the text it belongs to, a 64-bit hash and its length in bytes."""

    owner: np.ndarray
    hashed: np.ndarray
    length: np.ndarray


def words(block: Block) -> Words:
    """Words between white space, in lower case, hashed as polynomials modulo 2^64.

    A running sum of all terms gives every word's terms as one difference,
    which the inverse power of its first place makes independent of the place.
    """
    a, place = block.padded(LOWERED)
    inside = ~IS_BLANK[a]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    base = 0x9E3779B97F4A7C15
    powers = np.full(len(a), base, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((a + np.uint64(1)) * powers)])
    undo = np.full(len(a), pow(base, -1, 2**64), np.uint64)
    undo[0] = 1
    hashed = (sums[ends] - sums[starts]) * np.cumprod(undo)[starts]
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    owner = np.empty(len(a), np.int64)
    owner[place] = block.owner
    return Words(owner[starts], hashed, ends - starts)


#: What `structure` measures, in this order.
STRUCTURE = [
    "log of length", "upper case", "digits", "other signs", "white space", "line ends",
    "words' mean length", "distinct words", "commonest word", "words ending in a sign",
]


class Sparse(NamedTuple):
    """Feature values of a block's texts, ordered by text; each text has at least one."""

    owner: np.ndarray
    feature: np.ndarray
    value: np.ndarray


class Tally(NamedTuple):
    """What the features of a block's texts are made of."""

    keys: np.ndarray  # a text and one of its hashed words, ordered
    counts: np.ndarray
    sums: np.ndarray  # text by measure: bytes, upper case, digits, signs, white space, line ends, words, their bytes, words ending in a sign


def _tally(block: Block, bits: int) -> Tally:
    found = words(block)
    slot = (found.hashed >> np.uint64(64 - bits)).astype(np.int64)
    keys, counts = np.unique((found.owner << bits) | slot, return_counts=True)
    sign = ~IS_LETTER & ~IS_DIGIT & ~IS_BLANK
    last = np.append(block.owner[1:] != block.owner[:-1], True) if len(block.data) else np.zeros(0, bool)
    ends_word = np.append(IS_BLANK[block.data[1:]], True)[: len(block.data)] | last
    bytes_of = [block.share(table) for table in (np.ones(256), IS_UPPER, IS_DIGIT, sign, IS_BLANK, BYTES == ord("\n"))]
    words_of = [np.bincount(found.owner, weights, block.texts) for weights in (None, found.length)]
    signed = np.bincount(block.owner, sign[block.data] & ends_word, block.texts)
    return Tally(keys, counts, np.stack([*bytes_of, *words_of, signed], axis=1))


def _whole_tally(block: Block, bits: int) -> Tally:
    """The tally of a block, added up over the pieces of a long text."""
    parts = pieces(block)
    first = _tally(next(parts), bits)
    if block.texts > 1 or len(block.data) <= BLOCK_BYTES:
        return first
    held, sums = np.zeros(1 << bits, np.int64), first.sums
    held[first.keys] = first.counts
    for part in parts:
        keys, counts, more = _tally(part, bits)
        held[keys] += counts
        sums = sums + more
    keys = np.flatnonzero(held)
    return Tally(keys, held[keys], sums)


def text_features(block: Block, bits: int) -> tuple[Sparse, np.ndarray]:
    """Distinct hashed words and structure statistics of each text, and each text's number of words.

    Words take the features below 2^bits with the value 1 / sqrt(distinct
    words); the statistics follow, each about between 0 and 1.
    """
    keys, counts, sums = _whole_tally(block, bits)
    owner, feature = keys >> bits, keys & ((1 << bits) - 1)
    distinct = np.bincount(owner, minlength=block.texts)
    commonest = np.zeros(block.texts)
    np.maximum.at(commonest, owner, counts)
    size, n = np.maximum(sums[:, 0], 1), np.maximum(sums[:, 6], 1)
    stats = np.stack([
        np.log(size) / 12, *(sums[:, 1:6] / size[:, None]).T, sums[:, 7] / n / 16, distinct / n, commonest / n, sums[:, 8] / n,
    ], axis=1)
    rows = np.concatenate([owner, np.repeat(np.arange(block.texts), len(STRUCTURE))])
    order = np.argsort(rows, kind="stable")
    features = np.concatenate([feature, np.tile((1 << bits) + np.arange(len(STRUCTURE)), block.texts)])
    values = np.concatenate([1 / np.sqrt(distinct[owner]), stats.ravel()])
    return Sparse(rows[order], features[order], values[order].astype(np.float32)), sums[:, 6].astype(np.int64)
