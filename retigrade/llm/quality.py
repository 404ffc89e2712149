"""Quality rules and an importance score that keep text resembling a trusted corpus.

The rules count plain faults (too few words, repeated passages). The score compares two multinomials
over hashed one- and two-word sequences: one of the trusted documents, one of the whole
corpus. A text's log-likelihood ratio between them, per sequence, is near zero or above for ordinary
text and clearly below zero for text made of sequences that trusted documents do not use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from retigrade.llm.batches import annotate, gather, pick
from retigrade.llm.words import Words, hash_spans, find_spans, mix, ngrams, split_words

# Buckets that word sequences are hashed to, and the trusted documents learned from at most.
BUCKETS = 1 << 14
MAX_TRUSTED = 100_000

# A text stays if its ratio per sequence (natural log) is at least this.
THRESHOLD = -0.1

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true bytes in each row."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _distinct(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each (row, hash)."""
    return mix(hashes + mix(row.astype(np.uint64)))


def repeated_lines(words: Words) -> np.ndarray:
    """Per row: lines with a word that equal an earlier line."""
    starts, ends = find_spans(words.data != 0x0A, words.offsets)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    row = np.searchsorted(words.offsets, starts, "right") - 1
    first = np.unique(_distinct(row, hash_spans(words.data, starts, ends)), return_index=True)[1]
    return np.bincount(row, minlength=words.n_rows) - np.bincount(row[first], minlength=words.n_rows)


def repeated_words(words: Words, window: int = 8) -> np.ndarray:
    """Per row: words inside a run of ``window`` words that occurs twice or more in the text."""
    hashes, at = ngrams(words, window)
    if not len(at):
        return np.zeros(words.n_rows, np.int64)
    _, which, n = np.unique(_distinct(words.row[at], hashes), return_inverse=True, return_counts=True)
    twice = at[n[which] > 1]
    edge = np.bincount(twice, minlength=len(words.row) + 1) - np.bincount(twice + window, minlength=len(words.row) + 1)
    return np.bincount(words.row[np.cumsum(edge)[:-1] > 0], minlength=words.n_rows)


def measure(words: Words) -> dict[str, np.ndarray]:
    """The counts named in ``MEASURES`` for each row."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    points = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((words.data & 0xC0) != 0x80)
    return {
        "n_words": words.counts,
        "word_chars": _per_row(points, words.offsets),
        "n_symbols": _per_row(_SYMBOLS[words.data], words.offsets),
        "n_dup_lines": repeated_lines(words),
        "n_repeat_words": repeated_words(words),
    }


def fails_rules(found: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 20 words, or over 30% of them in repeated passages."""
    return (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and pair of words."""
    pairs, at = ngrams(words, 2)
    mask = np.uint64(BUCKETS // 2 - 1)
    bucket = np.concatenate([words.hashes & mask, (pairs & mask) + np.uint64(BUCKETS // 2)]).astype(np.int64)
    return np.concatenate([words.row, words.row[at]]), bucket


@dataclass
class TargetRatio:
    """Log ratio of trusted to corpus probability for each bucket."""

    ratio: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        """Mean ratio over each row's sequences; 0 without words."""
        row, bucket = _features(words)
        total = np.bincount(row, self.ratio[bucket], minlength=words.n_rows)
        return total / np.maximum(np.bincount(row, minlength=words.n_rows), 1)


def fit_target_ratio(docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED) -> TargetRatio:
    """Count both multinomials over all ``docs``; trusted documents have ``labels.quality`` 1.

    At most ``max_trusted`` trusted ids, lowest hash first, are broadcast to mark their documents. Without
    any, every ratio is 0 and only the rules decide.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    trusted = trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("_trusted", F.lit(1))
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for text, mark in batches:
            words = split_words(text)
            row, bucket = _features(words)
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            own = mark.fill_null(0).to_numpy()[row] > 0
            total[1] += np.bincount(bucket[own], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], names=["bucket", "corpus", "trusted"])

    counts = gather(marked, "text", count, "bucket long, corpus long, trusted long", ["_trusted"])
    sums = counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas()
    both = np.zeros((2, BUCKETS))
    both[0, sums["bucket"]], both[1, sums["bucket"]] = sums["corpus"], sums["trusted"]
    if not both[1].sum():
        return TargetRatio(np.zeros(BUCKETS))
    # Each bucket of the trusted counts starts with one count spread as in the corpus.
    prior = (both[0] + 0.5) / (both[0] + 0.5).sum()
    trusted_share = (both[1] + BUCKETS * prior) / (both[1].sum() + BUCKETS)
    return TargetRatio(np.log(trusted_share / prior))


RESULT = StructType(
    [StructField(n, LongType()) for n in MEASURES]
    + [StructField("base_failed", BooleanType()), StructField("ratio", DoubleType()), StructField("kept", BooleanType())]
)


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed``, the score ``ratio`` and the verdict ``kept``.

    Null and empty texts have no words, so they fail the rules. Equal texts get equal verdicts.
    Columns with the names of the results are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_target_ratio(docs, labels))

    def run(texts):
        words, exact = split_words(texts), split_words(texts, lower=False)
        found = measure(exact)
        failed, ratio = fails_rules(found), model.value.score(words)
        return [*(found[n] for n in MEASURES), failed, ratio, ~failed & (ratio >= threshold)]

    return annotate(docs, "text", run, RESULT, keep)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass the rules and the score, with their columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(fit_target_ratio(docs, labels))

    def wanted(texts):
        return ~fails_rules(measure(split_words(texts, lower=False))) & (model.value.score(split_words(texts)) >= threshold)

    return pick(docs, "text", wanted)
