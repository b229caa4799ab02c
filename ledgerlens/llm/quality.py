"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word (and every run of punctuation) falls into one of BUCKETS by hash and
has a fixed sparse random index vector. A word's vector is the sum of the index
vectors of all words seen within two places of it anywhere in the corpus, itself
included, scaled to length 1. A document is the mean and spread of its words'
vectors. A network with one hidden layer learns the labels, and a temperature
fitted on labelled rows it did not learn from calibrates its probabilities.

The corpus is read twice, once to count contexts and once to pool; whatever is
collected to the driver has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sampling import hashed_sample
from ledgerlens.llm.word_hashes import word_blocks
from ledgerlens.session import materialize

BUCKETS, SIZE, NONZERO, REACH = 1 << 13, 32, 2, 2
SEED = 7
HIDDEN = 32
# About the most labelled rows that the network is fitted on; all are equally likely to be among them.
MAX_TEACHING_ROWS = 20_000
TEXTS_AT_ONCE = 64


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(SEED)
    return rng.integers(0, SIZE, (BUCKETS, NONZERO)), rng.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per bucket seen in this task: the sum of its neighbours' index vectors."""
    places, signs = _index_vectors()
    total = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for block in word_blocks(batch["text"]):
            word = _buckets(block.hashes)
            for step in range(REACH + 1):
                near = block.text[: len(word) - step] == block.text[step:]
                a, b = word[: len(word) - step][near], word[step:][near]
                for k in range(NONZERO):
                    total += np.bincount(a * SIZE + places[b, k], signs[b, k], BUCKETS * SIZE)
                    if step:
                        total += np.bincount(b * SIZE + places[a, k], signs[a, k], BUCKETS * SIZE)
    total = total.astype(np.int64).reshape(BUCKETS, SIZE)
    seen = np.flatnonzero(total.any(axis=1))
    yield pd.DataFrame(total[seen], columns=[f"v{i}" for i in range(SIZE)]).assign(bucket=seen)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """BUCKETS unit vectors from all rows of ``texts`` (text); words never seen have a zero vector."""
    columns = [f"v{i}" for i in range(SIZE)]
    sums = (texts.mapInPandas(_contexts, ", ".join(f"{c} bigint" for c in columns) + ", bucket bigint")
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    vectors = np.zeros((BUCKETS, SIZE))
    vectors[sums["bucket"]] = sums[columns]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and standard deviation of its words' vectors and the log of their number."""
    both = np.hstack([vectors, vectors * vectors]).astype(np.float32)
    sums = np.zeros((len(texts), 2 * SIZE + 1))
    for block in word_blocks(texts):
        if not len(block.text):
            continue
        word = _buckets(block.hashes)
        for first in range(block.text[0], block.text[-1] + 1, TEXTS_AT_ONCE):
            here = slice(*np.searchsorted(block.text, [first, first + TEXTS_AT_ONCE]))
            n = min(TEXTS_AT_ONCE, block.text[-1] + 1 - first)
            counts = np.bincount((block.text[here] - first) * BUCKETS + word[here], minlength=n * BUCKETS)
            counts = counts.reshape(n, BUCKETS).astype(np.float32)
            sums[first:first + n] += np.hstack([counts @ both, counts.sum(axis=1, keepdims=True)])
    words = sums[:, -1:]
    mean, square = sums[:, :SIZE] / np.maximum(words, 1), sums[:, SIZE:-1] / np.maximum(words, 1)
    return np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.log1p(words)]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Standardised inputs, one hidden layer, one calibrated probability."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 128):
        rng = np.random.default_rng(SEED)
        self.bias, self.temperature = 0.0, 1.0
        self.mean, self.scale = np.zeros(1), np.ones(1)
        self.weights = None
        share = labels.mean() if len(labels) else 0.5
        if share in (0, 1) or not len(labels):  # nothing to tell apart: every text gets the one label's share
            self.bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
            return
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        x, y = self._standard(inputs), labels.astype(np.float64)
        order = rng.permutation(len(x))
        held, taught = order[: len(x) // 5], order[len(x) // 5:]
        w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN),
             np.array(0.0)]
        first, second = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
        for step in range(epochs * (len(taught) // batch + 1)):
            rows = taught[rng.integers(0, len(taught), batch)]
            hidden = np.maximum(x[rows] @ w[0] + w[1], 0)
            error = (_sigmoid(hidden @ w[2] + w[3]) - y[rows]) / batch
            back = np.outer(error, w[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * w[0], back.sum(axis=0), hidden.T @ error, error.sum()]
            for p, m, v, g in zip(range(4), first, second, slopes):
                first[p], second[p] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                rate = 0.003 * np.sqrt(1 - 0.999 ** (step + 1)) / (1 - 0.9 ** (step + 1))
                w[p] = w[p] - rate * first[p] / (np.sqrt(second[p]) + 1e-8)
        self.weights = w
        if len(held):
            margin = self._margin(x[held])
            losses = {t: np.mean(np.logaddexp(0, margin / t) - y[held] * margin / t) for t in np.geomspace(0.25, 8, 61)}
            self.temperature = min(losses, key=losses.get)

    def _standard(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.mean) / self.scale, -8, 8)

    def _margin(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.weights[0] + self.weights[1], 0) @ self.weights[2] + self.weights[3]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(inputs), _sigmoid(np.array(self.bias)))
        return _sigmoid(self._margin(self._standard(inputs)) / self.temperature)


def score_quality(documents: DataFrame, teaching: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(id, score) per document: the probability of label 1, from the text alone.

    ``teaching`` has the ids and labels that may be learned from; about MAX_TEACHING_ROWS of them at most,
    chosen by hash, are used. Null and empty texts have no words and are scored as such. Repeated rows
    are scored each. Without labels of both kinds every document gets the same score.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vectors = context.broadcast(word_vectors(texts.select("text")))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "features": list(pooled(batch["text"], vectors.value))})

    id_type = documents.schema[id_col].dataType.simpleString()
    features = materialize(texts.mapInPandas(pool, f"id {id_type}, features array<float>"))
    labels = teaching.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("label IN (0, 1)")
    rows = features.join(hashed_sample(labels, "id", MAX_TEACHING_ROWS), "id").toPandas().sort_values(["id", "label"])
    inputs = np.stack(rows["features"]) if len(rows) else np.zeros((0, 2 * SIZE + 1))
    network = context.broadcast(Network(inputs, rows["label"].to_numpy(float)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inputs = np.stack(batch["features"]) if len(batch) else np.zeros((0, 2 * SIZE + 1))
            yield pd.DataFrame({"id": batch["id"], "score": network.value.probability(inputs)})

    return features.mapInPandas(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
