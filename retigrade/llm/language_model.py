"""Log-probabilities of texts under a log-bilinear neural model trained on the corpus.

The model predicts a word's class from the two words before it: the score of a class is the inner
product of its vector with the sum of the context's vectors, plus a bias. The most frequent words are
classes of their own; other words share a class by their first letters and are told apart inside
it by smoothed counts over the whole corpus. It is trained with noise-contrastive
estimation, so training needs no normalisation; scoring normalises with batched matrix products over all
contexts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from retigrade.llm.batches import annotate, gather, most_frequent
from retigrade.llm.words import Words, as_signed, hash_spans, split_words
from retigrade.session import ensure_checkpoint_dir

# Frequent words with a class of their own (the end of a text is class 0), and classes by first letters.
FREQUENT = 256
INITIALS = 256
CLASSES = FREQUENT + INITIALS

# Words whose counts every task holds; the counts of rarer words are joined.
HEAD = 1 << 17

WIDTH = 16
NOISE = 32
BATCH = 4096

# Tokens whose equal contexts are trained on together.
TOGETHER = 2_000_000
SMOOTH = 0.1

_END = np.uint64(0)


# Slots of the table that finds head words; where two share a slot, the rarer one is joined instead.
_SLOT_BITS = 20


def _initials(words: Words, at: np.ndarray) -> np.ndarray:
    """Class of the first letters (two bytes) of the words at the ascending places ``at``."""
    starts = words.starts[at]
    return (hash_spans(words.data, starts, np.minimum(starts + 2, words.ends[at])) % np.uint64(INITIALS)).astype(np.int64)


def _slot(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash; the end of a text is 0), its ``initials`` class and ``n`` occurrences, over all ``docs``."""

    def merged(parts):
        keys = np.concatenate([p[0] for p in parts])
        first, which = np.unique(keys, return_index=True, return_inverse=True)[1:]
        n = np.bincount(which, np.concatenate([p[2] for p in parts])).astype(np.int64)
        return keys[first], np.concatenate([p[1] for p in parts])[first], n

    def rows(found):
        return pa.record_batch([pa.array(as_signed(found[0])), pa.array(found[1]), pa.array(found[2])], names=["word", "initials", "n"])

    def run(batches):
        parts, size, ends = [], 0, 0
        for (texts,) in batches:
            words = split_words(texts)
            ends += words.n_rows
            keys, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            order = np.argsort(first)
            parts.append((keys[order], _initials(words, first[order]), n[order]))
            size += len(keys)
            if size > 2_000_000:
                parts = [merged(parts)]
                size = len(parts[0][0])
                if size > 1_000_000:
                    yield rows(parts.pop())
                    size = 0
        if ends:
            parts.append((np.array([_END]), np.array([0]), np.array([ends])))
            yield rows(merged(parts))

    partial = gather(docs, "text", run, "word long, initials long, n long")
    return partial.groupBy("word").agg(F.min("initials").alias("initials"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Head words, their counts and classes by slot, and the totals of each class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_counts: np.ndarray
    class_sizes: np.ndarray

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, hash, slot (-1: not in the head) and class of every token, ends included."""
        slot = _slot(words.hashes)
        slot[self.words[slot] != words.hashes] = -1
        classes = np.where(slot >= 0, self.classes[slot], -1)
        rest = np.flatnonzero(classes < 0)
        classes[rest] = _initials(words, rest) + FREQUENT
        ends = words.first[1:]
        row = np.insert(words.row, ends, np.arange(words.n_rows))
        return row, np.insert(words.hashes, ends, _END), np.insert(slot, ends, _slot(_END)), np.insert(classes, ends, 0)


def collect_vocabulary(counts: DataFrame, head: int = HEAD) -> Vocabulary:
    """The most frequent words, ``head`` at most, and totals of all classes over all words."""
    top = most_frequent(counts.where("word <> 0"), head).orderBy(F.col("n").desc(), "word").toPandas()
    ends = counts.where("word = 0").select("n").first()
    sums = counts.where("word <> 0").groupBy("initials").agg(F.sum("n").alias("n"), F.count("*").alias("size")).toPandas()
    class_counts, class_sizes = np.zeros(CLASSES), np.zeros(CLASSES)
    class_counts[FREQUENT + sums["initials"]], class_sizes[FREQUENT + sums["initials"]] = sums["n"], sums["size"]
    own = top.head(FREQUENT - 1)
    np.subtract.at(class_counts, FREQUENT + own["initials"].to_numpy(np.int64), own["n"].to_numpy(np.int64))
    np.subtract.at(class_sizes, FREQUENT + own["initials"].to_numpy(np.int64), 1)
    class_counts[0], class_sizes[0] = ends["n"] if ends else 0, 1 if ends else 0
    class_counts[1 : len(own) + 1], class_sizes[1 : len(own) + 1] = own["n"], 1
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    # From rare to frequent, so that the most frequent word of a slot stays; the end of a text has its own.
    order = np.arange(len(words))[::-1]
    order = order[_slot(words[order]) != _slot(_END)]
    slots = _slot(words[order])
    table, counts, classes = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS), np.full(1 << _SLOT_BITS, -1)
    table[slots], counts[slots], classes[slots] = words[order], top["n"].to_numpy()[order], np.where(order < len(own), order + 1, -1)
    counts[_slot(_END)], classes[_slot(_END)] = class_counts[0], 0
    return Vocabulary(table, counts, classes, class_counts, class_sizes)


@dataclass
class LogBilinear:
    """Vectors of the context's last and next-to-last class, of the predicted class, and its bias."""

    last: np.ndarray
    before: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, class_counts: np.ndarray) -> LogBilinear:
        random = np.random.default_rng(1)
        vectors = [random.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(3)]
        return cls(*vectors, np.log((class_counts + 0.5) / (class_counts + 0.5).sum()).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.last, self.before, self.out, self.bias]

    def normalisers(self) -> np.ndarray:
        """Log of the summed exponentials of all classes' scores, for each context (before, last)."""
        sums = []
        for before in self.before:
            scores = (self.last + before) @ self.out.T + self.bias
            top = scores.max(axis=1)
            sums.append(top + np.log(np.exp(scores - top[:, None]).sum(axis=1)))
        return np.stack(sums)

    def log_probability(self, last: np.ndarray, before: np.ndarray, target: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target class after its context."""
        score = np.einsum("ij,ij->i", self.last[last] + self.before[before], self.out[target]) + self.bias[target]
        return score - normalisers[before, last]


def _contexts(row: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes one and two tokens back; before a text's start stands the end of a text (class 0)."""
    back = []
    for step in (1, 2):
        c = np.zeros_like(classes)
        c[step:] = np.where(row[step:] == row[:-step], classes[:-step], 0)
        back.append(c)
    return back[0], back[1]


class NoiseContrastiveTrainer:
    """Adagrad steps that tell each seen class from classes drawn by their frequency."""

    def __init__(self, model: LogBilinear, class_counts: np.ndarray, rate: float = 0.15):
        self.model, self.rate = LogBilinear(*[p.copy() for p in model.parts()]), rate
        self.squares = [np.full(p.shape, 1e-4, np.float32) for p in model.parts()]
        share = (class_counts + 0.5) / (class_counts + 0.5).sum()
        self.chance, self.log_noise = share.cumsum(), np.log(NOISE * share).astype(np.float32)
        self.random = np.random.default_rng(7)

    def learn_all(self, codes: list[np.ndarray]) -> None:
        """One pass over coded (before, last, target) classes, equal ones together, in random order."""
        if codes:
            seen, n = np.unique(np.concatenate(codes), return_counts=True)
            mixed = self.random.permutation(len(seen))
            for i in range(0, len(seen), BATCH):
                own = seen[mixed[i : i + BATCH]]
                self.learn(own // CLASSES % CLASSES, own // CLASSES**2, own % CLASSES, n[mixed[i : i + BATCH]])

    def learn(self, last: np.ndarray, before: np.ndarray, target: np.ndarray, weight: np.ndarray) -> None:
        m = self.model
        noise = np.minimum(np.searchsorted(self.chance, self.random.random(NOISE)), CLASSES - 1)
        context = m.last[last] + m.before[before]
        seen = np.einsum("ij,ij->i", context, m.out[target]) + m.bias[target] - self.log_noise[target]
        drawn = context @ m.out[noise].T + m.bias[noise] - self.log_noise[noise]
        weight = (weight / weight.sum()).astype(np.float32)
        up = weight / (1 + np.exp(np.clip(seen, -30, 30)))
        down = -weight[:, None] / (1 + np.exp(-np.clip(drawn, -30, 30)))
        toward = up[:, None] * m.out[target] + down @ m.out[noise]
        slopes = [_sum_rows(last, toward), _sum_rows(before, toward), _sum_rows(target, up[:, None] * context), np.bincount(target, up, CLASSES)]
        np.add.at(slopes[2], noise, down.T @ context)
        np.add.at(slopes[3], noise, down.sum(axis=0))
        for part, square, slope in zip(m.parts(), self.squares, slopes):
            square += slope * slope
            part += self.rate * slope / np.sqrt(square)


def _sum_rows(at: np.ndarray, values: np.ndarray) -> np.ndarray:
    flat = (at[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(flat, values.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)


def train(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """One pass over all ``docs``: every task trains on its own texts, and the models are averaged by tokens."""
    first = LogBilinear.start(vocabulary.class_counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, first))

    def run(batches):
        words_of, model = shared.value
        trainer, tokens, waiting = NoiseContrastiveTrainer(model, words_of.class_counts), 0, []
        for (texts,) in batches:
            row, _, _, classes = words_of.tokens(split_words(texts))
            last, before = _contexts(row, classes)
            waiting.append((before * CLASSES + last) * CLASSES + classes)
            tokens += len(row)
            if sum(map(len, waiting)) > TOGETHER:
                trainer.learn_all(waiting)
                waiting = []
        if tokens:
            trainer.learn_all(waiting)
            values = np.concatenate([p.ravel() for p in trainer.model.parts()]).astype(np.float64)
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values * tokens), pa.array(np.full(len(values), tokens))], names=["at", "total", "tokens"])

    sums = gather(docs, "text", run, "at long, total double, tokens long").groupBy("at").agg((F.sum("total") / F.sum("tokens")).alias("value")).toPandas()
    if sums.empty:
        return first
    values = np.empty(len(sums), np.float32)
    values[sums["at"]] = sums["value"]
    cuts = np.cumsum([p.size for p in first.parts()])[:-1]
    return LogBilinear(*[v.reshape(p.shape) for v, p in zip(np.split(values, cuts), first.parts())])


PARTS = StructType(
    [StructField(n, LongType()) for n in ("n_tokens", "n_head")]
    + [StructField(n, DoubleType()) for n in ("base_head", "score_head")]
    + [StructField("tail", ArrayType(LongType()))]
)


def score_texts(docs: DataFrame, training: DataFrame, keep: list[str], head: int = HEAD) -> DataFrame:
    """``keep`` with each text's ``score``: its log10 probability under a model trained on ``training``.

    Also ``n_tokens`` (words and the end), ``n_known`` (seen in training), ``train_tokens``, and
    ``base_score`` under smoothed word counts alone. Null and empty texts are one end token. With
    an empty training table all words are unseen and classes are equally likely.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_words(training).checkpoint()
    vocabulary = collect_vocabulary(counts, head)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("size")).first()
    base_log = float(np.log10(total["n"] + SMOOTH * (total["size"] + 1)))
    model = train(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, model.normalisers()))

    def run(texts):
        words_of, model, normalisers = shared.value
        words = split_words(texts)
        row, hashes, at, classes = words_of.tokens(words)
        last, before = _contexts(row, classes)
        per_row = lambda values: np.bincount(row, values, minlength=words.n_rows)
        known = at >= 0
        count = np.where(known, np.log10(words_of.counts[at] + SMOOTH), 0.0)
        inside = np.log10(words_of.class_counts + SMOOTH * (words_of.class_sizes + 1))
        shared_class = classes >= FREQUENT
        class_part = model.log_probability(last, before, classes, normalisers) / np.log(10)
        score = class_part + np.where(shared_class, count - inside[classes], 0.0)
        edges = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=words.n_rows))]).astype(np.int32)
        tail = pa.ListArray.from_arrays(pa.array(edges), pa.array(as_signed(hashes[~known])))
        return [words.counts + 1, per_row(known).astype(np.int64), per_row(count), per_row(score), tail]

    # Written once, so that the row numbers stay the same for both uses.
    scored = annotate(docs.select(*keep, "text"), "text", run, PARTS, keep).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("_row", F.explode("tail").alias("word")).join(counts.select("word", "n"), "word", "left")
    count = F.coalesce("n", F.lit(0))
    rest = rare.groupBy("_row").agg(F.sum(F.log10(count + SMOOTH)).alias("rest"), F.count("n").alias("n_rare"))
    rest_log = F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "_row", "left").select(
        *keep, "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total["n"]).cast("bigint").alias("train_tokens"),
        (F.col("base_head") + rest_log - F.col("n_tokens") * base_log).alias("base_score"), (F.col("score_head") + rest_log).alias("score"),
    )
