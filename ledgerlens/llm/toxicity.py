"""Toxicity classifier: a bidirectional gated recurrent network with attention pooling, in numpy.

A word enters the network as a learned vector of its own, or one that all rare words
share, beside the mean of learned vectors of its characters (bytes). Texts are read in overlapping windows of
64 words; two gated recurrent layers read each window from both ends, attention
weighs the positions, and one output gives the window's log-odds. A text is as toxic
as its most toxic window, so long texts are judged whole.

Training follows the same rule: every window of a clean text is clean, and of a
toxic text the window that looks most toxic so far is taken as toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sampling import hashed_sample
from ledgerlens.llm.word_hashes import Block, word_blocks

WINDOW, STRIDE = 64, 48
WORD_SIZE, CHAR_SIZE, UNITS = 8, 4, 8
# Words with a vector of their own: the most frequent ones among those in so many teaching texts.
VOCABULARY, LEAST_TEXTS = 4_096, 5
# Windows that go through the network together; their arrays fit the processor's cache.
WINDOWS_AT_ONCE = 1024
SEED = 11
# Bytes repeated where a text is cut into blocks, so that windows also span the cut.
OVERLAP = 1024
# About the most labelled texts of each kind that the network is fitted on, and their greatest length in bytes.
MAX_TEACHING_TEXTS, MAX_TEACHING_BYTES = 2_000, 4_096
# Where a label has fewer such texts than this, its shortest longer ones teach too, up to so many bytes in all.
FEWEST_TEACHING_TEXTS, MAX_LONG_BYTES = 100, 8_000_000
# Epochs without an improvement on the held-out fifth after which training ends.
PATIENCE, MAX_EPOCHS = 3, 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sum_by(ids: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(ids, column, n) for column in values.T], axis=1)


class Windows:
    """Windows of one block of texts: distinct words and, per window, their places in that list."""

    def __init__(self, block: Block):
        self.distinct, first, self.word = np.unique(block.hashes, return_index=True, return_inverse=True)
        length = (block.end - block.start)[first]
        owner = np.repeat(np.arange(len(first)), length)
        offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        letters = block.data[np.repeat(block.start[first], length) + offset] & 127
        self.letters = np.bincount(owner * 128 + letters, minlength=len(first) * 128).reshape(-1, 128)
        self.letters = (self.letters / np.maximum(length, 1)[:, None]).astype(np.float32)

        starts = np.flatnonzero(np.diff(block.text, prepend=-1))
        sizes = np.diff(np.append(starts, len(block.text)))
        count = np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1
        turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self.text = np.repeat(block.text[starts], count)
        places = (np.repeat(starts, count) + turn * STRIDE)[:, None] + np.arange(WINDOW)
        self.real = places < np.repeat(starts + sizes, count)[:, None]
        self.places = self.word[np.minimum(places, len(self.word) - 1)]


class RecurrentNetwork:
    """Parameters, the forward pass and its gradient.

    Arrays are laid out (reading direction, unit, window), so that each step works on long runs of memory.
    """

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = np.sort(vocabulary)  # hashes of the words with a vector of their own
        rng = np.random.default_rng(SEED)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {
            "words": draw(len(vocabulary) + 1, WORD_SIZE), "chars": draw(128, CHAR_SIZE),
            "input": draw(WORD_SIZE + CHAR_SIZE, 6 * UNITS), "input_bias": np.zeros(6 * UNITS, np.float32),
            "state": draw(2, 3 * UNITS, UNITS), "attention": draw(2 * UNITS),
            "output": draw(2 * UNITS), "output_bias": np.full(1, -2, np.float32),
        }

    def _rows(self, w: Windows) -> np.ndarray:
        """Each distinct word's row among the word vectors; the last one is for all other words."""
        rows = np.searchsorted(self.vocabulary, w.distinct)
        known = np.append(self.vocabulary, np.uint64(0))[rows] == w.distinct
        return np.where(known, rows, len(self.vocabulary))

    def _inputs(self, w: Windows) -> np.ndarray:
        return np.hstack([self.p["words"][self._rows(w)], w.letters @ self.p["chars"]])

    def all_log_odds(self, w: Windows) -> np.ndarray:
        inputs = self._inputs(w)
        return np.concatenate([self.log_odds(w, slice(i, i + WINDOWS_AT_ONCE), inputs=inputs)
                               for i in range(0, len(w.places), WINDOWS_AT_ONCE)])

    def log_odds(self, w: Windows, chosen: np.ndarray | slice = slice(None), tape: dict | None = None,
                 inputs: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of the chosen windows; ``tape`` receives what ``gradient`` needs."""
        p, n = self.p, UNITS
        inputs = self._inputs(w) if inputs is None else inputs
        gates = inputs @ p["input"] + p["input_bias"]
        places, real = np.ascontiguousarray(w.places[chosen].T), w.real[chosen].T.astype(inputs.dtype)
        h = np.zeros((2, n, places.shape[1]), inputs.dtype)
        seen = np.empty((WINDOW, 2, *h.shape[1:]), inputs.dtype)  # by place, not by turn
        forward, backward = (np.ascontiguousarray(g) for g in np.hsplit(gates, 2))
        turns = []
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            x = np.stack([forward[places[t]].T, backward[places[back]].T])
            from_state = p["state"] @ h
            zr = _sigmoid(x[:, : 2 * n] + from_state[:, : 2 * n])
            z, r = zr[:, :n], zr[:, n:]
            new = np.tanh(x[:, 2 * n:] + r * from_state[:, 2 * n:])
            move = (1 - z) * np.stack([real[t], real[back]])[:, None]
            if tape is not None:
                turns.append((h, z, r, new, from_state[:, 2 * n:], move))
            h = h + move * (new - h)
            seen[t, 0], seen[back, 1] = h[0], h[1]
        seen = seen.reshape(WINDOW, 2 * n, -1)
        weight = np.where(real > 0, p["attention"] @ seen, -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", weight, seen)
        if tape is not None:
            tape.update(inputs=inputs, places=places, turns=turns, seen=seen, weight=weight, pooled=pooled, windows=w)
        return p["output"] @ pooled + p["output_bias"]

    def gradient(self, tape: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of all parameters for the given slopes of the log-odds."""
        p, n, w, seen, weight = self.p, UNITS, tape["windows"], tape["seen"], tape["weight"]
        g = {"output": tape["pooled"] @ error, "output_bias": error.sum(keepdims=True)}
        d_pooled = np.outer(p["output"], error)
        d_weight = np.einsum("hb,thb->tb", d_pooled, seen)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attention"] = np.einsum("tb,thb->h", d_score, seen)
        d_seen = weight[:, None] * d_pooled + d_score[:, None] * p["attention"][:, None]
        g["state"] = np.zeros_like(p["state"])
        dh = np.zeros_like(tape["turns"][0][0])
        by_turn = []
        for t in range(WINDOW - 1, -1, -1):
            h, z, r, new, state_new, move = tape["turns"][t]
            dh = dh + np.stack([d_seen[t, :n], d_seen[WINDOW - 1 - t, n:]])
            d_new = dh * move * (1 - new * new)
            d_z = dh * move * z * (h - new)  # move holds the factor 1 - z
            d_r = d_new * state_new * r * (1 - r)
            d_state = np.concatenate([d_z, d_r, d_new * r], axis=1)
            by_turn.append(np.concatenate([d_z, d_r, d_new], axis=1))
            g["state"] += d_state @ h.transpose(0, 2, 1)
            dh = dh * (1 - move) + p["state"].transpose(0, 2, 1) @ d_state
        by_turn = np.stack(by_turn[::-1]).transpose(1, 0, 3, 2)  # direction, turn, window, gate
        d_gates = np.hstack([
            _sum_by(places.ravel(), slopes.reshape(-1, 3 * n), len(w.distinct))
            for places, slopes in zip((tape["places"], tape["places"][::-1]), by_turn)])
        g["input"], g["input_bias"] = tape["inputs"].T @ d_gates, d_gates.sum(axis=0)
        d_inputs = d_gates @ p["input"].T
        g["chars"] = w.letters.T @ d_inputs[:, WORD_SIZE:]
        g["words"] = _sum_by(self._rows(w), d_inputs[:, :WORD_SIZE], len(p["words"]))
        return g


def _text_scores(network: RecurrentNetwork, w: Windows, n: int) -> np.ndarray:
    best = np.full(n, -np.inf)
    np.maximum.at(best, w.text, network.all_log_odds(w))
    return best


def train(texts: Iterable[str | None], labels: np.ndarray) -> RecurrentNetwork:
    """Fit by Adam; the parameters with the least loss on a held-out fifth of the texts are kept."""
    rng = np.random.default_rng(SEED)
    held = rng.random(len(labels)) < 0.2
    blocks, pairs = [], []
    texts = list(texts)
    # Texts are mixed, so that every block, which is one step of training, holds both labels.
    order = rng.permutation(len(texts))
    for first in range(0, len(order), 96):
        own = order[first:first + 96]
        for b in word_blocks([texts[i] for i in own], True, False):
            if len(b.text):
                blocks.append((Windows(b), own))
                pairs.append((blocks[-1][0], b.text))
    words, texts_with = np.unique(np.concatenate([np.zeros(0, np.uint64)] + [
        np.unique(np.stack([w.distinct[w.word], owner.astype(np.uint64)]), axis=1)[0] for w, owner in pairs]),
        return_counts=True)
    frequent = np.argsort(-texts_with, kind="stable")[:VOCABULARY]
    network = RecurrentNetwork(words[frequent][texts_with[frequent] >= LEAST_TEXTS])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    best, kept, since, step = np.inf, network.p, 0, 0
    for epoch in range(MAX_EPOCHS):
        losses = []
        for k in rng.permutation(len(blocks)):
            w, own = blocks[k]
            odds, label = network.all_log_odds(w), labels[own[w.text]]
            top = np.full(len(own), -np.inf)
            np.maximum.at(top, w.text, odds)
            is_top = odds == top[w.text]
            out = held[own[w.text]]
            judged = top[w.text][is_top & out]
            losses.extend(np.logaddexp(0, judged) - label[is_top & out] * judged)
            chosen = np.flatnonzero(~out & np.where(label == 1, is_top | (epoch == 0), is_top | (rng.random(len(odds)) < 0.3)))
            if not len(chosen):
                continue
            tape: dict = {}
            error = (_sigmoid(network.log_odds(w, chosen, tape)) - label[chosen]) / len(chosen)
            step += 1
            for name, slope in network.gradient(tape, error.astype(np.float32)).items():
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                rate = 0.02 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                network.p[name] = (network.p[name] - rate * m / (np.sqrt(v) + 1e-7)).astype(np.float32)
        loss = float(np.mean(losses)) if losses else 0.0
        if loss < best - 1e-4:
            best, kept, since = loss, dict(network.p), 0
        elif (since := since + 1) >= PATIENCE:
            break
    network.p = kept
    return network


def _teaching_texts(texts: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """(id, text, label): a bounded sample of the texts with these labels, short ones first."""
    size = F.octet_length("text")
    short = texts.filter(size.between(1, MAX_TEACHING_BYTES))
    found = short.join(hashed_sample(labels, "id", MAX_TEACHING_TEXTS), "id").toPandas()
    if len(found) < FEWEST_TEACHING_TEXTS:
        longer = texts.filter(size > MAX_TEACHING_BYTES).join(labels, "id")
        sizes = longer.select(size.alias("size")).orderBy("size").limit(FEWEST_TEACHING_TEXTS - len(found)).toPandas()["size"]
        fitting = sizes[sizes.cumsum() <= MAX_LONG_BYTES]
        if len(fitting):
            added = longer.filter(size <= int(fitting.max())).orderBy(size, "id").limit(len(fitting)).toPandas()
            found = pd.concat([found, added])
    return found.sort_values(["id", "text"])


def score_toxicity(documents: DataFrame, teaching: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """(id, score) per document: the probability that the text is toxic, from the text alone.

    ``teaching`` has the ids and labels that may be learned from. The network is fitted on
    about MAX_TEACHING_TEXTS texts of each label at most, of up to MAX_TEACHING_BYTES, chosen by hash; where these are
    very few, on the shortest longer ones too. Every text is scored whole. A null or empty text, or one without words, scores 0. Repeated rows are scored each.
    Without labelled texts of both kinds, every document gets the share of toxic ones.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = teaching.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    samples = [_teaching_texts(texts, labels.filter(F.col("label") == k)) for k in (0, 1)]
    sizes = [len(s) for s in samples]
    network = None
    if all(sizes):
        rows = pd.concat(samples)
        network = train(rows["text"], rows["label"].to_numpy())
    share = sizes[1] / max(sum(sizes), 1)
    model = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if model.value is None:
                yield pd.DataFrame({"id": batch["id"], "score": share})
                continue
            odds = np.full(len(batch), -np.inf)
            for block in word_blocks(batch["text"], True, False, OVERLAP):
                if len(block.text):
                    odds = np.maximum(odds, _text_scores(model.value, Windows(block), len(batch)))
            yield pd.DataFrame({"id": batch["id"], "score": _sigmoid(np.clip(odds, -700, 700))})

    id_type = documents.schema[id_col].dataType.simpleString()
    return texts.mapInPandas(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
