"""Find passages of benchmark items in documents with a prefix-filtered join.

A passage is a window of consecutive item words. Its shingles (pairs of neighbouring words) are
ordered by how rare they are in the documents. A document that holds the whole window holds all of
its shingles, so it is enough to join on the window's one rarest shingle. Where that occurs
in a document, the window's place is known; windows that would cross the text's ends are dropped
and the rest are compared word by word.

The benchmark is the query set: it is cut into blocks of bounded size, and every document is held
against one block after the other. Documents are never shuffled, so passages that
many documents share cost no more than others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from retigrade.llm.batches import annotate, gather, pick
from retigrade.llm.words import PUNCTUATION, Words, as_signed, mix, ngrams, split_words

WINDOW = 10

# Windows per block; an index entry takes about 100 bytes, so a block stays near 50 MB.
BLOCK = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the shingles: all pairs of words, then all single words (for one-word items)."""
    pairs, at = ngrams(words, 2)
    return np.concatenate([pairs, mix(~words.hashes)]), np.concatenate([at, np.arange(len(words.hashes))])


def _window_hash(hashes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    total = np.zeros(len(start), np.uint64)
    for i in range(int(length.max(initial=0))):
        more = length > i
        total[more] = total[more] * _STEP + hashes[start[more] + i]
    return mix(total + length.astype(np.uint64))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of each item: ``item_id``, ``window`` (hash), ``length`` and ``tokens`` in order."""

    def run(batches):
        for texts, ids in batches:
            words = split_words(texts, PUNCTUATION)
            length = np.minimum(words.counts, window)
            per_row = np.where(length > 0, words.counts - length + 1, 0)
            row = np.repeat(np.arange(words.n_rows), per_row)
            start = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + words.first[row]
            tokens, at = _tokens(words)
            n_pairs = len(tokens) - len(words.hashes)
            pair_at = np.full(len(words.hashes) + 1, -1)
            pair_at[at[:n_pairs]] = np.arange(n_pairs)
            signed = as_signed(tokens)
            lists = [signed[pair_at[s : s + n - 1]] if n > 1 else signed[n_pairs + s : n_pairs + s + 1] for s, n in zip(start.tolist(), length[row].tolist())]
            yield pa.record_batch(
                [ids.take(pa.array(row)), pa.array(as_signed(_window_hash(words.hashes, start, length[row]))), pa.array(length[row]), pa.array(lists, pa.list_(pa.int64()))],
                names=["item_id", "window", "length", "tokens"],
            )

    named = items.select("text", F.col("item_id").cast("string").alias("item_id"))
    found = gather(named, "text", run, "item_id string, window long, length long, tokens array<long>", ["item_id"])
    return found.dropDuplicates(["item_id", "window"])


def count_tokens(docs: DataFrame, tokens: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``tokens`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches):
        wanted = shared.value
        total = np.zeros(len(wanted), np.int64)
        for (texts,) in batches:
            found, _ = _tokens(split_words(texts, PUNCTUATION))
            where = _lookup(wanted, found)
            total += np.bincount(where[where >= 0], minlength=len(wanted))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["token", "n"])

    sums = gather(docs, "text", run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(tokens), np.int64)
    counts[sums["token"]] = sums["n"]
    return counts


def _lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index in the sorted ``table`` of each value, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


@dataclass
class WindowIndex:
    """Windows of one block, listed by their rarest shingle, and the items that hold each window."""

    keys: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    window: np.ndarray
    item_first: np.ndarray
    items: np.ndarray

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and window number of every occurrence in a batch."""
        tokens, at = _tokens(words)
        key = _lookup(self.keys, tokens)
        at, key = at[key >= 0], key[key >= 0]
        n = self.first[key + 1] - self.first[key]
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - self.first[key], n)
        start, length = np.repeat(at, n) - self.offset[entry], self.length[entry]
        row = np.repeat(words.row[at], n)
        fits = (start >= words.first[row]) & (start + length <= words.first[row + 1])
        start, length, entry = start[fits], length[fits], entry[fits]
        same = _window_hash(words.hashes, start, length) == self.window[entry]
        return start[same], length[same], entry[same]


def build_index(windows: list, tokens: np.ndarray, counts: np.ndarray) -> WindowIndex:
    """Index of ``windows`` (rows of window, length, tokens, items) by their rarest token."""
    entries = []
    for row in windows:
        own = np.array(row["tokens"], np.int64).view(np.uint64)
        rarity = counts[np.searchsorted(tokens, own)]
        offset = int(np.lexsort((own, rarity))[0])
        entries.append((int(own[offset]), offset, row["length"], row["window"], row["items"]))
    entries.sort(key=lambda e: e[:3])
    keys, first = np.unique(np.array([e[0] for e in entries], np.uint64), return_index=True)
    items = [e[4] for e in entries]
    return WindowIndex(
        keys, np.append(first, len(entries)), np.array([e[1] for e in entries], np.int64), np.array([e[2] for e in entries], np.int64),
        np.array([e[3] for e in entries], np.int64).view(np.uint64),
        np.cumsum([0, *map(len, items)]), np.array([i for x in items for i in x], object),
    )


def _blocks(items: DataFrame, window: int, block: int):
    """The benchmark's distinct windows, at most ``block`` at a time."""
    grouped = item_windows(items, window).groupBy("window").agg(F.first("length").alias("length"), F.first("tokens").alias("tokens"), F.collect_set("item_id").alias("items"))
    part: list = []
    for row in grouped.toLocalIterator():
        part.append(row)
        if len(part) == block:
            yield part
            part = []
    if part:
        yield part


RESULT = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())), StructField("hit_words", BinaryType())])


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = BLOCK, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark windows), ``items`` (their ids,
    sorted) and ``hit_words`` (a bit for each word of the text; empty without hits).

    A null or empty text has no words; an item without words matches nothing, one without id only marks words. An item shorter
    than ``window`` is one window. Columns with the names of the results are replaced.
    """
    kept = [c for c in (keep or docs.columns) if c not in RESULT.names]
    found = docs.select(*dict.fromkeys([*kept, "text"]), F.lit(None).cast("binary").alias("hit_words"), F.lit(None).cast("array<string>").alias("items"))
    blocks = _blocks(items, window, block)
    part = next(blocks, None)
    while True:
        following = next(blocks, None) if part else None
        index = _index(docs, part) if part else None
        found = annotate(found, "text", lambda *columns, index=index: _mark(index, *columns), RESULT, [*kept, "text"] if following else kept, ["hit_words", "items"])
        if not following:
            return found
        part = following


def _index(docs: DataFrame, part: list):
    tokens = np.unique(np.concatenate([np.array(r["tokens"], np.int64) for r in part]).view(np.uint64))
    return docs.sparkSession.sparkContext.broadcast(build_index(part, tokens, count_tokens(docs, tokens)))


def _mark(index, texts: pa.Array, earlier_bits: pa.Array, earlier_items: pa.Array) -> list:
    """Add the hits of one block of windows to those of earlier blocks."""
    words = split_words(texts, PUNCTUATION)
    first, hit, items = words.first, np.zeros(len(words.row) + 1, np.int64), {}
    for row, bits in enumerate(earlier_bits.to_pylist()):
        if bits:
            marked = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))) + first[row]
            hit[marked] += 1
            hit[marked + 1] -= 1
            items[row] = set(earlier_items[row].as_py())
    if index is not None:
        start, length, entry = index.value.search(words)
        np.add.at(hit, start, 1)
        np.subtract.at(hit, start + length, 1)
        for row, e in np.unique(np.stack([words.row[start], entry], axis=1), axis=0).tolist():
            items.setdefault(row, set()).update(index.value.items[index.value.item_first[e] : index.value.item_first[e + 1]])
    marks = np.cumsum(hit[:-1]) > 0
    n_hit = np.bincount(words.row[marks], minlength=words.n_rows)
    bits = [np.packbits(marks[a:b]).tobytes() if n else b"" for a, b, n in zip(first[:-1], first[1:], n_hit)]
    return [words.counts, n_hit, [sorted(items.get(row, ())) for row in range(words.n_rows)], bits]


def drop_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    for part in _blocks(items, window, block):
        index = _index(docs, part)

        def clean(texts, index=index):
            words = split_words(texts, PUNCTUATION)
            return np.bincount(words.row[index.value.search(words)[0]], minlength=words.n_rows) == 0

        docs = pick(docs, "text", clean)
    return docs
