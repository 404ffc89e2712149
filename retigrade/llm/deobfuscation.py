"""Restore words that were disguised with look-alike symbols, added separators, spacing or repeated letters.

A disguised word is a noisy signal of the intended one. Every written character may stand for
itself, for letters it resembles, or for nothing; each reading has a cost. The Viterbi algorithm
finds the cheapest path through these readings under a letter trigram model of the corpus.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retigrade.llm.batches import gather
from retigrade.llm.words import _LOWER, PUNCTUATION, WHITE_SPACE, find_spans, text_bytes

# Letters that digits and symbols are used for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}

# Symbols of the letter model: a to z, any other letter, and the edge of a word.
OTHER, EDGE, SYMBOLS = 26, 27, 28

# Costs in natural log: reading a look-alike, skipping a separator (or one that opens a word, which is rarer), skipping a letter repeated three times or more, or just twice
# (as many words spell it), keeping a non-letter.
SWAP, SKIP, OPENING, REPEAT, DOUBLE, KEEP = 1.0, 0.5, 6.0, 1.0, 3.0, 9.0

# Single letters in a row that are read as one spaced-out word.
SPACED = 3

_SYMBOL = np.full(256, EDGE, np.int64)
_SYMBOL[0x61:0x7B] = np.arange(26)
_SYMBOL[0x80:] = OTHER
_LETTER = _SYMBOL != EDGE
# Look-alikes that are symbols: at a word's edge they may be one of its letters.
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LOOKALIKES if not c.isdigit() and c != "("]] = True


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """Letter trigrams of all ``docs``, as ``SYMBOLS`` ** 3 counts."""

    def run(batches):
        total = np.zeros(SYMBOLS**3, np.int64)
        for (texts,) in batches:
            s = np.concatenate([[EDGE, EDGE], _SYMBOL[_LOWER[text_bytes(texts)[0]]], [EDGE]])
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["trigram", "n"])

    sums = gather(docs, "text", run, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3, np.int64)
    counts[sums["trigram"]] = sums["n"]
    return counts


class Restorer:
    """Decodes disguised words; made from the trigram counts and shipped to the tasks."""

    def __init__(self, trigrams: np.ndarray):
        counts = trigrams.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        pairs = counts.sum(axis=0) + 0.5
        lower = pairs / pairs.sum(axis=1, keepdims=True)
        smooth = counts + 5 * lower
        self.cost = (-np.log(smooth / smooth.sum(axis=2, keepdims=True))).tolist()
        self._decode = None

    def __getstate__(self):
        return {"cost": self.cost, "_decode": None}

    def decode(self, written: str) -> str:
        """The likeliest intended form of a lower-cased word."""
        if self._decode is None:
            self._decode = lru_cache(maxsize=50_000)(self._viterbi)
        return self._decode(written)

    def _viterbi(self, written: str) -> str:
        # By the last two symbols: the cost so far and the path back through the letters.
        paths = {(EDGE, EDGE): (0.0, None)}
        before = ""
        for at, c in enumerate(written):
            readings: list[tuple[str, float]] = []
            if "a" <= c <= "z" or c >= "\x80":
                readings.append((c, 0.0))
                if c == before:
                    longer = written[at + 1 : at + 2] == c or written[max(at - 2, 0) : at] == c + c
                    readings.append(("", REPEAT if longer else DOUBLE))
            else:
                readings.extend((letter, SWAP) for letter in LOOKALIKES.get(c, ""))
                readings.append(("", KEEP if c.isdigit() else SKIP if at else OPENING))
            following: dict = {}
            for (a, b), (total, path) in paths.items():
                for letter, extra in readings:
                    if letter:
                        s = ord(letter) - 97 if letter <= "z" else OTHER
                        state, cost, way = (b, s), total + extra + self.cost[a][b][s], (path, letter)
                    else:
                        state, cost, way = (a, b), total + extra, path
                    if state not in following or cost < following[state][0]:
                        following[state] = (cost, way)
            paths, before = following, c
        _, path = min((total + self.cost[a][b][EDGE], i, path) for i, ((a, b), (total, path)) in enumerate(paths.items()))[1:]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lower-cased (A-Z) texts with every disguised word replaced by its restored form."""
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        places = disguised(data, offsets)
        if not places:
            return _strings(data, offsets)
        raw, pieces, grown, at = data.tobytes(), [], np.zeros(len(offsets), np.int64), 0
        for row, start, end, left, right in places:
            word = "".join(raw[start:end].decode(errors="replace").split())
            restored = self.decode(word)
            if left < start or right > end:
                # Symbols at the edges belong to the word only if they are read as letters.
                whole = self.decode(raw[left:right].decode(errors="replace"))
                if whole != restored:
                    restored, start, end = whole, left, right
            restored = restored.encode()
            pieces += [raw[at:start], restored]
            grown[row + 1] += len(restored) - (end - start)
            at = end
        pieces.append(raw[at:])
        return _strings(np.frombuffer(b"".join(pieces), np.uint8), offsets + np.cumsum(grown))


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Row, start and end of each word to decode, and its start and end with the look-alike symbols next to it.

    These are words with letters mixed with other characters or next to a look-alike symbol, with two equal letters in a
    row, or of single letters spaced out. Other symbols around a word are left out.
    """
    starts, ends = find_spans(~WHITE_SPACE[data], offsets)
    core = np.flatnonzero(~PUNCTUATION[data])
    if not len(core):
        return []
    first, last = np.searchsorted(core, starts), np.searchsorted(core, ends) - 1
    full = first <= last
    starts, a, b = starts[full], core[first[full]], core[last[full]] + 1
    ends = ends[full]
    left = np.where((a > starts) & _SIGN[data[a - 1]], a - 1, a)
    right = np.where((b < ends) & _SIGN[data[np.minimum(b, len(data) - 1)]], b + 1, b)
    row = np.searchsorted(offsets, a, "right") - 1

    letter = _LETTER[data]
    total = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    letters = total(letter)
    n_letters = letters[b] - letters[a]
    double = np.zeros(len(data), bool)
    double[1:] = letter[1:] & (data[1:] == data[:-1]) & (data[1:] < 0x80)
    doubles = total(double)
    mixed = (n_letters > 0) & ((n_letters < right - left) | (doubles[b] > doubles[np.minimum(a + 1, b)]))

    single = (b - a == 1) & (data[a] < 0x80)
    run_starts, run_ends = find_spans(single, np.searchsorted(row, np.arange(len(offsets))))
    long = run_ends - run_starts >= SPACED
    inside = np.zeros(len(a) + 1, np.int64)
    inside[run_starts[long]] += 1
    inside[run_ends[long]] -= 1
    alone = mixed & (np.cumsum(inside[:-1]) == 0)
    places = list(zip(*(v[alone].tolist() for v in (row, a, b, left, right))))
    places += [(int(row[i]), *[int(a[i]), int(b[j - 1])] * 2) for i, j in zip(run_starts[long], run_ends[long]) if letters[b[j - 1]] > letters[a[i]]]
    return sorted(places)
