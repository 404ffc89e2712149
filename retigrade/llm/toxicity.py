"""Toxicity of texts: disguised words are restored, then word forms and stems are weighed.

A logistic model weighs whole words and word beginnings that occur more or less often in texts
labelled toxic. It learns from a bounded sample of labelled documents; letter statistics for
restoring words cover the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from retigrade.llm.batches import annotate, gather
from retigrade.llm.deobfuscation import Restorer, count_trigrams
from retigrade.llm.words import PUNCTUATION, Words, as_signed, hash_spans, split_words

# Labelled documents learned from at most, lowest hash of the id first.
MAX_LABELLED = 10_000

# Word beginnings, in bytes, that are features beside the whole word, and how many features are weighed.
STEMS = (4, 5, 6, 7, 8)
FEATURES = 1024

SCORE = StructType([StructField("toxicity", DoubleType())])


def _opening(words: Words, at: np.ndarray) -> np.ndarray:
    """A 16-bit hash of a word's first four bytes; a shorter word's take in what follows it."""
    end = max(len(words.data) - 1, 0)
    code = np.zeros(len(at), np.int64)
    for i in range(4):
        byte = np.where(words.starts[at] + i < words.ends[at], words.data[np.minimum(words.starts[at] + i, end)], 0)
        code = code * 257 + byte
    return code % 65_521


def features(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and opening of all features of the words at the ascending places ``at``."""
    found = []
    opening = _opening(words, at)
    for size in (*STEMS, None):
        own = np.ones(len(at), bool) if size is None else words.ends[at] - words.starts[at] > size
        starts, ends = words.starts[at[own]], words.ends[at[own]]
        hashes = words.hashes[at[own]] if size is None else hash_spans(words.data, starts, starts + size) + np.uint64(size)
        found.append((words.row[at[own]], hashes, opening[own]))
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class ToxicityModel:
    """Weights of the sorted ``hashes``, whose words begin with one of the ``openings``."""

    restorer: Restorer
    hashes: np.ndarray
    openings: np.ndarray
    weights: np.ndarray
    bias: float

    def active(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, feature) pairs of a batch."""
        words = split_words(self.restorer.restore(texts), PUNCTUATION)
        at = np.flatnonzero(self.openings[_opening(words, np.arange(len(words.hashes)))])
        row, hashes, _ = features(words, at)
        where = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[where] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        pairs = np.unique(row[known] * FEATURES + where[known])
        return pairs // FEATURES, pairs % FEATURES

    def score(self, texts: pa.Array) -> np.ndarray:
        row, feature = self.active(texts)
        return 1 / (1 + np.exp(-np.clip(np.bincount(row, self.weights[feature], len(texts)) + self.bias, -30, 30)))


def select_features(sample: DataFrame, restorer: Restorer, n: int = FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and openings of the ``n`` features most tied to the label in the ``sample``."""
    shared = sample.sparkSession.sparkContext.broadcast(restorer)

    def run(batches):
        for texts, toxic in batches:
            words = split_words(shared.value.restore(texts), PUNCTUATION)
            row, hashes, opening = features(words, np.arange(len(words.hashes)))
            order = np.lexsort((row, hashes))
            row, hashes, opening = row[order], hashes[order], opening[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
            row, hashes, opening = row[new], hashes[new], opening[new]
            keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            marked = np.bincount(which, toxic.to_numpy()[row], len(keys)).astype(np.int64)
            yield pa.record_batch([pa.array(as_signed(keys)), pa.array(opening[first]), pa.array(np.bincount(which, minlength=len(keys))), pa.array(marked)], names=["feature", "opening", "n", "toxic"])

    counts = gather(sample, "text", run, "feature long, opening long, n long, toxic long", ["toxic"])
    counts = counts.groupBy("feature").agg(F.min("opening").alias("opening"), F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    surprise = F.abs(F.col("toxic") - share * F.col("n")) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    top = counts.where("n > 1").orderBy(surprise.desc(), "feature").limit(n).toPandas()
    hashes = top["feature"].to_numpy(np.int64).view(np.uint64)
    openings = np.zeros(65_521, bool)
    openings[top["opening"].to_numpy(np.int64)] = True
    return np.sort(hashes), openings


def fit_logistic(row: np.ndarray, feature: np.ndarray, label: np.ndarray, penalty: float = 0.3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on present features, by accelerated steps scaled by curvature bounds."""
    rows, weights = len(label), np.zeros(FEATURES + 1)
    if not rows:
        return weights[:FEATURES], 0.0
    per_row = np.bincount(row, minlength=rows) + 1
    bound = 0.25 * np.append(np.bincount(feature, per_row[row], FEATURES), per_row.sum()) + penalty
    ahead, pace = weights.copy(), 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, ahead[feature], rows) + ahead[-1], -30, 30)))
        slope = np.append(np.bincount(feature, (p - label)[row], FEATURES) + penalty * ahead[:-1], (p - label).sum())
        moved, faster = ahead - slope / bound, (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0 or 1) covers, at most ``max_labelled``.

    Labels without an id or value are ignored; of several labels of a document the highest counts. Without
    labels every score is 0.5.
    """
    restorer = Restorer(count_trigrams(docs))
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    hashes, openings = select_features(sample, restorer)
    model = ToxicityModel(restorer, hashes, openings, np.zeros(FEATURES), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for texts, toxic in batches:
            row, feature = shared.value.active(texts)
            edges = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch([toxic, pa.ListArray.from_arrays(pa.array(edges), pa.array(feature))], names=["toxic", "features"])

    learned = gather(sample, "text", run, "toxic long, features array<long>", ["toxic"]).orderBy("toxic", "features").collect()
    row = np.repeat(np.arange(len(learned)), [len(r["features"]) for r in learned]).astype(np.int64)
    feature = np.array([f for r in learned for f in r["features"]], np.int64)
    model.weights, model.bias = fit_logistic(row, feature, np.array([r["toxic"] for r in learned], float))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, the model's probability of a toxic label; texts without words get its base rate."""
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    return annotate(docs, "text", lambda texts: [model.value.score(texts)], SCORE, keep)
