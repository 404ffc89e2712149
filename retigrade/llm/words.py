"""Word splitting and hashing over whole Arrow batches, shared by the text operators.

A batch's texts lie back to back in one byte buffer, so words of all its rows are
found and hashed together with NumPy instead of row by row. Separators and case
folding are ASCII, so working on UTF-8 bytes gives the same words as working on
characters. Equal words always have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes outside words: space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII byte but digits and letters: words keep letters of all languages.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Bytes hashed at a time, which bounds the power tables; a longer single word extends them.
_CHUNK = 1 << 20
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, _CHUNK)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for spans in ascending order of start and end."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + _CHUNK, "right")))
        size = int(ends[j - 1]) - base
        up, down = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


@dataclass
class Words:
    """Words of a batch: byte spans in ``data``, the row each belongs to, and their hashes."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.counts)

    @property
    def first(self) -> np.ndarray:
        """Index of each row's first word, and the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each row; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data, offsets - (offsets[0] if len(offsets) else 0)


def find_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, never crossing a row's end."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """All words of a batch of texts; A-Z is folded to a-z if ``lower``."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    starts, ends = find_spans(~separators[data], offsets)
    row = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(row, minlength=len(texts)).astype(np.int64)
    return Words(data, offsets, starts, ends, row, counts, hash_spans(data, starts, ends))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and the index of each run's first word."""
    size = len(words.hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words.hashes[i : i + size]
    at = np.flatnonzero(words.row[:size] == words.row[n - 1 :])
    return mix(total[at]), at


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each row as (row, hash), sorted; a shorter text is one shingle."""
    hashes, at = ngrams(words, n)
    row = words.row[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        first = words.first[short]
        for i in range(n - 1):
            more = words.counts[short] > i
            whole[more] = whole[more] * np.uint64(_BASE) + words.hashes[first[more] + i]
        hashes = np.concatenate([hashes, mix(whole + words.counts[short].astype(np.uint64))])
        row = np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        part = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def as_signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as a signed integer, the only kind Spark stores."""
    return hashes.view(np.int64)
