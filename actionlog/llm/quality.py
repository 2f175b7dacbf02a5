"""Text quality learned from trusted good texts and unlabelled ones.

Good texts are positives; the rest of the collection is a mixture of good and
bad. With the share of good texts among all (the class prior), the risk of a
classifier on bad texts is its risk on all texts less that on the good ones. It
can't be below zero, and keeping it there stops the classifier from learning the
positives by heart (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlog.llm.batches import annotate
from actionlog.llm.words import split_words

_KINDS = 44


def _kinds() -> np.ndarray:
    """A kind for each byte: each ASCII punctuation mark, upper, lower, digit, space, line feed, control, non-ASCII."""
    kind = np.full(256, 43)
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    kind[marks] = np.arange(len(marks))
    for i, chars in enumerate((range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1), [0x20], [0x0A], range(0x0A), range(0x0B, 0x20))):
        kind[list(chars)] = len(marks) + i
    return kind


_KIND = _kinds()


def text_features(texts: pa.Array) -> np.ndarray:
    """A row for each text: shares of kinds of characters, and how words are built and repeated."""
    words = split_words(texts)
    n = len(texts)
    count = np.diff(words.first)
    of_word = words.text_of_word()
    edge = np.append(words.start[np.minimum(words.first[:-1], max(len(words.start) - 1, 0))], len(words.data)) if len(words.start) else np.zeros(n + 1, int)
    edge = np.maximum.accumulate(edge)
    of_byte = np.repeat(np.arange(n), np.diff(edge))
    body = words.data[edge[0] :]
    kinds = np.bincount(of_byte * _KINDS + _KIND[body], minlength=n * _KINDS).reshape(n, _KINDS)
    kinds = kinds / np.maximum(kinds.sum(1, keepdims=True), 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(of_word, values, n) / np.maximum(count, 1)

    again = np.zeros(len(of_word))
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
    order = np.lexsort((words.hashes, of_word))
    new = np.ones(len(of_word))
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (of_word[1:] != of_word[:-1])
    length = words.end - words.start
    first, last = (words.data[x] for x in (words.start, words.end - 1)) if len(of_word) else (np.zeros(0, np.uint8),) * 2
    marked = (last < 0x80) & (_KIND[last] < 32)
    upper = (first >= ord("A")) & (first <= ord("Z"))
    shape = [mean(again), mean(new), mean(length) / 10, mean(np.minimum(length, 40) ** 2) / 200, mean(marked), mean(upper), mean(length == 1), np.log1p(count) / 5, count == 0]
    return np.column_stack([np.sqrt(kinds), *shape]).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def margin(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        w, b, v, c = self.weights
        return np.tanh(x @ w + b) @ v + c[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features).astype(np.float64), -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 1500, batch: int = 512, rate: float = 1e-2, decay: float = 1e-4, seed: int = 3) -> QualityModel:
    """Minimises the non-negative risk, with the sigmoid loss, by Adam over random batches of both sets."""
    random = np.random.default_rng(seed)
    every = np.concatenate([positive, unlabelled])
    model = QualityModel(every.mean(0), every.std(0) + 1e-3, [])
    sides = [np.clip((x - model.mean) / model.scale, -8, 8).astype(np.float64) for x in (positive, unlabelled)]
    weights = [random.normal(size=(every.shape[1], hidden)) / np.sqrt(every.shape[1]), np.zeros(hidden), random.normal(size=hidden) / np.sqrt(hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = (x[random.integers(len(x), size=batch)] for x in sides)
        x = np.concatenate([p, u])
        inner = np.tanh(x @ weights[0] + weights[1])
        z = inner @ weights[2] + weights[3][0]
        zp, zu = z[:batch], z[batch:]
        slope_p, slope_u = sigmoid(zp) * sigmoid(-zp), sigmoid(zu) * sigmoid(-zu)
        if sigmoid(zu).mean() >= prior * sigmoid(zp).mean():
            slope = np.concatenate([-2 * prior * slope_p, slope_u]) / batch
        else:  # the risk on bad texts fell below zero: step back on this part alone
            slope = np.concatenate([prior * slope_p, -slope_u]) / batch
        back = slope[:, None] * weights[2] * (1 - inner**2)
        slopes = [x.T @ back, back.sum(0), inner.T @ slope, np.array([slope.sum()])]
        for i, g in enumerate(slopes):
            g = g + decay * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            weights[i] = weights[i] - rate * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model.weights = weights
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Fits a model on bounded samples of (doc_id, text) and (doc_id, quality).

    Positives are at most most documents labelled 1, and the unlabelled texts
    about as many others again, chosen by a hash of doc_id. The class prior is
    estimated as the share of 1 among all labels given. Without any positive, or
    any text, the model gives every text the prior.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    prior = min(max(share if share is not None else 0.5, 0.01), 0.99)
    total = documents.count()
    order = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30))
    positives = known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id").distinct()
    texts = documents.select("doc_id", "text")

    def features(rows: DataFrame) -> np.ndarray:
        table = annotate(rows, "text", "features", "x array<float>", lambda texts: [pa.array(list(text_features(texts)), pa.list_(pa.float32()))]).select("features.x").toArrow()
        return np.array(table.column("x").to_pylist() or np.zeros((0, 1)), np.float32)

    positive = features(texts.join(F.broadcast(positives), "doc_id", "left_semi"))
    unlabelled = features(texts.where(order < int(min(1, most / max(total, 1)) * (1 << 30))))
    if not len(positive) or not len(unlabelled):
        size = text_features(pa.array([""])).shape[1]
        return QualityModel(np.zeros(size), np.ones(size), [np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])])
    return fit(positive, unlabelled, prior)


def quality_scores(documents: DataFrame, model: QualityModel, name: str, text: str = "text") -> DataFrame:
    """Adds the struct column name with score: 0 to 1, higher for texts more like good ones; null texts count as empty."""
    return annotate(documents, text, name, "score double", lambda texts: [model.score(text_features(texts))])
