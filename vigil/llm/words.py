"""Words of many texts at once, as numpy arrays over one Arrow buffer.

Splitting and hashing go over all bytes of a block of texts together, which costs
a few nanoseconds a byte where a Python loop over words costs hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space between words: space and the control characters 9 to 13.
BLANKS = b" \t\n\x0b\x0c\r"

# Bytes of text that are worked on together; a longer text is worked on alone.
_BLOCK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1B54A32D192ED03


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit ``values`` over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of a phrase and a further word from the hashes of both."""
    return mixed(first * np.uint64(_STEP) + second)


class Words(NamedTuple):
    """Words of a block of texts, in order.  ``row`` is the text that a word is in;
    words have the same ``piece`` if neither a text nor a break ends between them;
    ``text`` has the bytes that ``start`` and ``end`` point into."""

    row: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


class WordSplitter:
    """Splits texts at ``blanks`` and ``breaks`` (ASCII characters), after putting
    A-Z into lower case and a space in place of every blank."""

    def __init__(self, blanks: bytes = BLANKS, breaks: bytes = b""):
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.lower[list(blanks)] = 32
        self.is_word = np.ones(256, bool)
        self.is_word[list(blanks + breaks)] = False
        self.is_break = np.zeros(256, bool)
        self.is_break[list(breaks)] = True
        self.values = np.where(self.is_word, mixed(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
        self.powers = self.inverse = np.ones(1, np.uint64)

    def split(self, texts: pa.Array) -> Words:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(ends[0]), int(ends[-1])
        text = self.lower[np.frombuffer(data or b"", np.uint8)[first:last]]
        edges = ends - first
        inside = self.is_word[text]
        cut = np.zeros(len(text) + 1, bool)
        cut[edges] = True
        before, after = cut[:-1].copy(), cut[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        start, end = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
        row = np.searchsorted(edges, start, "right") - 1
        piece = row + np.searchsorted(np.flatnonzero(self.is_break[text]), start)
        return Words(row, piece, start, end, self._hashes(text, start, end), text)

    def _hashes(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A polynomial over the bytes of each word, the same wherever it stands."""
        out = np.empty(len(start), np.uint64)
        at = 0
        while at < len(start):
            low = start[at]
            after = max(at + 1, int(np.searchsorted(start, low + _BLOCK_BYTES)))
            high = end[after - 1]
            powers, inverse = self.powers_up_to(high - low)
            terms = self.values[text[low:high]] * powers[:high - low]
            places = start[at:after] - low
            out[at:after] = np.add.reduceat(terms, places) * inverse[places]
            at = after
        return mixed(out)

    def powers_up_to(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """At least ``length`` powers of the polynomials' base, and their inverses."""
        if len(self.powers) < length:
            size = 1 << int(length - 1).bit_length()
            self.powers, self.inverse = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.powers, self.inverse


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with a few MB of text in ``column`` each."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        after = max(at + 1, int(np.searchsorted(sizes, done + _BLOCK_BYTES, "right")))
        yield batch.slice(at, after - at)
        at = after
