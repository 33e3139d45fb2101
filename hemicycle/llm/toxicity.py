"""Toxicity scores from subword vectors.

A word is the bag of its character n-grams, a short window of text is the
average of its words, and a linear softmax over two classes reads the window.
N-gram vectors and softmax are trained together, so a misspelling that was never
seen shares most of its vectors with the word it imitates.  A text is as toxic as
its most toxic window: an insult counts the same in a short and in a long text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.tokens import REMEMBERED
from hemicycle.sources.landing import read_table

WORDS = re.compile(r"\w+")
BUCKETS = 1 << 17
SIZES = (3, 4, 5, 6)   # bytes per n-gram, word ends included
WINDOW = 2             # words
FIRST_ROUNDS = 10      # training rounds on whole texts before their most toxic windows are picked
DECAY = 1e-5           # pull of n-gram vectors towards zero
THRESHOLD = 0.7


def text_words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, one after another, and where each word begins."""
    raw = [b"<" + w.encode("utf-8", "replace") + b">" for w in words]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    word = np.repeat(np.arange(len(raw)), sizes)
    left = np.cumsum(sizes)[word] - np.arange(len(data))   # bytes to the word's end
    ids, owner = [], []
    value = np.zeros(len(data), np.uint32)
    for n in range(1, min(max(SIZES), len(data)) + 1):
        value[:len(data) - n + 1] = value[:len(data) - n + 1] * np.uint32(0x01000193) ^ data[n - 1:]
        if n in SIZES:
            at = np.flatnonzero(left >= n)
            mixed = value[at] * np.uint32(0x9E3779B1) + np.uint32(n)
            ids.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))
            owner.append(word[at])
    ids, owner = np.concatenate(ids), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return ids[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


@dataclass
class SubwordModel:
    """Trained model, folded into one number per n-gram bucket (its share of the toxic log-odds)."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def __reduce__(self):
        return SubwordModel, (self.weights, self.bias)

    def score(self, text: str | None) -> float:
        """Probability of the most toxic window; an empty text has only the bias."""
        words = text_words(text or "")
        if not words:
            return float(1 / (1 + np.exp(-self.bias)))
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(words))
            ids, starts = ngram_buckets(new)
            means = np.add.reduceat(self.weights[ids], starts) / np.diff(np.append(starts, len(ids)))
            known.update(zip(new, means.tolist()))
        sums = np.cumsum([0.0, *map(known.__getitem__, words)])
        n = min(WINDOW, len(words))
        return float(1 / (1 + np.exp(-(np.max(sums[n:] - sums[:-n]) / n + self.bias))))


def train(texts: list[str], labels: list[int], *, dimensions: int = 4, rounds: int = 40, rate: float = 0.05,
          seed: int = 7) -> SubwordModel:
    """Fit n-gram vectors and softmax together on whole labelled texts.

    Every round moves vectors and softmax by one Adam step on the cross-entropy
    of all texts.  After ``FIRST_ROUNDS`` a text stands for its most toxic window
    under the current model.
    """
    split = [text_words(t or "") for t in texts]
    keep = [i for i, w in enumerate(split) if w]
    if len({labels[i] for i in keep}) < 2:
        share = (sum(labels) + 0.5) / (len(labels) + 1)
        return SubwordModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    truth = np.array([labels[i] for i in keep], float)
    index: dict[str, int] = {}
    flat = np.array([index.setdefault(w, len(index)) for i in keep for w in split[i]])
    sizes = np.array([len(split[i]) for i in keep])
    begin = np.cumsum(sizes) - sizes
    ids, starts = ngram_buckets(list(index))
    grams = np.diff(np.append(starts, len(ids)))
    # Window i covers the words from i on, at most WINDOW and within its text.
    span = np.minimum(WINDOW, sizes)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions))
    softmax = random.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    weight = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    valid = np.arange(len(flat)) <= np.repeat(begin + sizes - span, sizes)
    for turn in range(1, rounds + 1):
        means = np.add.reduceat(vectors[ids], starts) / grams[:, None]
        odds = (means @ (softmax[:, 1] - softmax[:, 0]))[flat]
        sums = np.concatenate([[0.0], np.cumsum(odds)])
        ends = np.minimum(np.arange(len(flat)) + np.repeat(span, sizes), len(flat))
        window = np.where(valid, sums[ends] - sums[:-1], -np.inf)
        top = np.maximum.reduceat(window, begin)
        first = np.flatnonzero(window == np.repeat(top, sizes))
        chosen = first[np.searchsorted(first, begin)]
        # Each text's bag: all of its words at first, later those of its most toxic window.
        share = np.repeat(1 / sizes, sizes)
        if turn > FIRST_ROUNDS:
            share = np.zeros(len(flat))
            for k in range(WINDOW):
                share[(chosen + k)[k < span]] = 1 / span[k < span]
        at = np.flatnonzero(share)
        text = np.searchsorted(begin, at, "right") - 1
        bag = np.stack([np.bincount(text, share[at] * means[flat[at], d], len(begin)) for d in range(dimensions)], axis=1)
        logits = bag @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(truth)), truth.astype(int)] -= 1
        error *= weight[:, None] / len(truth)
        to_bag = error @ softmax.T
        to_word = np.stack([np.bincount(flat[at], share[at] * to_bag[text, d], len(grams)) for d in range(dimensions)], axis=1)
        to_word /= grams[:, None]
        owner = np.repeat(np.arange(len(grams)), grams)
        to_vectors = np.stack([np.bincount(ids, to_word[owner, d], BUCKETS) for d in range(dimensions)], axis=1)
        steps = (to_vectors + DECAY * vectors, bag.T @ error + 1e-4 * softmax, error.sum(0))
        for parameter, gradient, (mean, square) in zip((vectors, softmax, bias), steps, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            parameter -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return SubwordModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int) -> pd.DataFrame:
    """At most ``per_class`` labelled texts of each class, picked by a hash of their id."""
    rows = labels.filter(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    picked = [rows.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))
    return documents.join(chosen, "doc_id").select("text", "toxic").toPandas()


def score_texts(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id``, toxicity ``score`` (0 to 1) and ``predicted`` label of every row's whole text.

    A null text counts as empty.  Repeated rows stay repeated, other columns
    are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return documents.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str, per_class: int = 1500) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out from training.
    The model is fitted on at most ``per_class`` texts of either class.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    sample = labelled_sample(documents, read_table(spark, folder, "labels"), ~held_out, per_class)
    scored = score_texts(documents, train(sample["text"].tolist(), sample["toxic"].tolist()))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
