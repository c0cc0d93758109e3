"""Word and shingle tables of many texts at once, as NumPy arrays.

A batch of texts is one byte buffer.  Separators are found by a byte table,
so every step works on whole arrays and no Python loop runs over words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UPPER = range(0x41, 0x5B)
_BLANKS = (0x20, *range(0x09, 0x0E))
#: Texts are worked on in slices of about this many bytes (a longer text is a slice of its own).
SLICE_BYTES = 4_000_000
#: Words longer than this many bytes are hashed one by one.
_LONG_WORD = 128


def byte_table(separators) -> bytes:
    """Translation table: separators become a blank, A-Z lower case, the rest stays."""
    table = bytearray(range(256))
    for b in _UPPER:
        table[b] = b + 32
    for b in separators:
        table[b] = 0x20
    return bytes(table)


#: Words end at ASCII white space only.
BLANK_SEPARATED = byte_table(_BLANKS)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class WordTable:
    """Words of a slice of texts: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as one buffer, and where each begins (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return b"", np.zeros(len(texts) + 1, np.int64)
    return texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes(), offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
    piece = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def word_table(texts: pa.Array, table: bytes) -> WordTable:
    """Hash every word of every text."""
    raw, offsets = utf8_buffer(texts)
    if not raw:
        return WordTable(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    raw = raw.translate(table)
    inside = np.frombuffer(raw, np.uint8) != 0x20
    begins = np.empty(len(inside) + 1, bool)  # a text begins here, so no word runs across
    begins[:] = False
    begins[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | begins[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return WordTable(_hash_spans(raw, start, end), np.searchsorted(start, offsets))


def _hash_spans(raw: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    padded = raw + bytes(8)
    eight = np.ndarray((len(raw) + 1,), "<u8", padded, 0, (1,))  # the eight bytes from each position on
    length = end - start
    h = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    todo = np.flatnonzero(length <= _LONG_WORD)
    at = 0
    while len(todo):
        left = length[todo] - at
        part = eight[start[todo] + at]
        short = np.clip(8 - left, 0, 8).astype(np.uint64) * np.uint64(8)
        part = np.where(left < 8, (part << short) >> short, part)
        h[todo] = mix((h[todo] ^ part) * np.uint64(0xD6E8FEB86659FD93))
        at += 8
        todo = todo[left > 8]
    for i in np.flatnonzero(length > _LONG_WORD):
        h[i] = int.from_bytes(hashlib.blake2b(raw[start[i]:end[i]], digest_size=8).digest(), "little")
    return h


def shingles(words: WordTable, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words, per text, in hash order.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.  Returns ``(hashes, first)`` laid out as in
    :class:`WordTable`.
    """
    counts, n = words.counts, len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    windows = np.where(counts > size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(windows)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], windows)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    h = np.zeros(len(start), np.uint64)
    for k in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + padded[start + k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        h[first[i]] = _fold(words.hashes[words.first[i]:words.first[i + 1]])
    h = mix(h)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    new[first[:-1][windows > 0]] = True
    return h[new], np.concatenate([[0], np.cumsum(new)])[first]


def _fold(hashes: np.ndarray) -> np.uint64:
    """One value for a whole short sequence, told apart from longer ones by its length."""
    h = np.array([len(hashes)], np.uint64)
    for x in hashes:
        h = h * np.uint64(0x9E3779B97F4A7C15) + x
    return h[0]
