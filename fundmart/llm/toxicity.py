"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, trained in numpy.

The network reads each word twice over: the word as a whole, and the runs of characters in it. Both enter as weights of
evidence: how much likelier the word or run is in a toxic text than in another, as learned from the labelled texts. Runs make
inflected, compounded and slightly altered insults count too. The network reads overlapping windows of a text in both directions, attention picks the
words that matter, and the most toxic window gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.llm.anchors import BASES, RollingHash, byte_hashes
from fundmart.llm.text import free_name, to_bytes
from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Words in a window, and words from one window's start to the next.
WINDOW, STEP = 128, 64
#: Lengths in bytes of the character runs; the space on each side of a word belongs to it.
RUNS = (4, 6, 8)
FEATURES = 1 + len(RUNS)
#: Size of the network's state in each direction.
UNITS = 8
#: Labelled texts that the network is trained on at most, chosen by hash, and characters that such a text has at most.
TRAINING_ROWS, TRAINING_CHARS = 4_000, 20_000
#: Training texts in which a word or run must occur, and the least evidence that is kept.
LEAST_TEXTS, LEAST_EVIDENCE = 2, 1.0
EPOCHS, BATCH, RATE = 8, 128, 0.03
#: Folds of the training texts; each is read with the evidence of the others.
FOLDS = 4
CHARS_AT_ONCE = 1_000_000
WINDOWS_AT_ONCE = 1_024
THRESHOLD = 0.7

_SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Words(NamedTuple):
    """Words of several texts: the hash of each, which of the different ones it is, the texts' ends, and the runs in different words."""

    hashes: np.ndarray
    which: np.ndarray
    ends: np.ndarray
    runs: list[tuple[np.ndarray, np.ndarray]]


def read_words(texts: list[str | None]) -> Words:
    """Words of letters, digits and characters beyond ASCII, without case."""
    parts = [b" " + to_bytes(text.lower() if isinstance(text, str) else None).translate(_SEPARATED) + b" " for text in texts]
    letters = np.frombuffer(b"".join(parts), dtype=np.uint8)
    inside = np.r_[False, letters != 32, False].astype(np.int8)
    start, end = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    rolling = RollingHash(byte_hashes(letters), BASES[0])
    hashes, first, which = np.unique(rolling.of(start, end), return_index=True, return_inverse=True)
    runs = []
    for n in RUNS:
        count = np.maximum(end[first] - start[first] + 3 - n, 0)
        word = np.repeat(np.arange(len(first)), count)
        at = start[first][word] - 1 + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        runs.append((word, rolling.of(at, at + n)))
    ends = np.searchsorted(start, np.cumsum([len(part) for part in parts]))
    return Words(hashes, which, ends, runs)


class Evidence:
    """Words and character runs that are likelier in toxic texts, each with the logarithm of how much."""

    def __init__(self, toxic: list[np.ndarray], other: list[np.ndarray]):
        self.tables = []
        for kind in range(FEATURES):
            keys, counts = np.unique(np.concatenate([text[kind] for text in toxic]), return_counts=True)
            keys, counts = keys[counts >= LEAST_TEXTS], counts[counts >= LEAST_TEXTS]
            others = np.concatenate([text[kind] for text in other])
            at = np.searchsorted(keys, others)
            at[at == len(keys)] = 0
            known = np.bincount(at[keys[at] == others], minlength=len(keys)) if len(keys) else counts
            # One text of each kind is added in proportion, so that rare words weigh little.
            share = len(toxic) / (len(toxic) + len(other))
            value = np.log((counts + share) / (known + 1 - share) * (1 - share) / share)
            keep = value >= LEAST_EVIDENCE
            self.tables.append((keys[keep], value[keep].astype(np.float32)))

    def of(self, kind: int, hashes: np.ndarray) -> np.ndarray:
        keys, values = self.tables[kind]
        if not len(keys):
            return np.zeros(len(hashes), dtype=np.float32)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, values[at], np.float32(0))

    def inputs(self, words: Words) -> np.ndarray:
        """What the network reads of each different word: its own evidence and the strongest of its runs of each length."""
        found = np.zeros((len(words.hashes), FEATURES), dtype=np.float32)
        found[:, 0] = self.of(0, words.hashes)
        for kind, (word, hashes) in enumerate(words.runs, 1):
            value = self.of(kind, hashes)
            hit = np.flatnonzero(value)
            np.maximum.at(found[:, kind], word[hit], value[hit])
        return found / 4


def text_hashes(text: str | None) -> list[np.ndarray]:
    """The different words and runs of one text."""
    words = read_words([text])
    return [words.hashes, *(np.unique(hashes) for _, hashes in words.runs)]


def windows(inputs: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts as (word, window, feature), how many words each has, and its text. A text without words has an empty one."""
    starts = np.r_[0, words.ends[:-1]]
    size = words.ends - starts
    count = 1 + np.maximum(0, -(-(size - WINDOW) // STEP))
    text = np.repeat(np.arange(len(size)), count)
    offset = STEP * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    length = np.minimum(size[text] - offset, WINDOW)
    padded = np.r_[inputs[words.which], np.zeros((WINDOW, FEATURES), dtype=np.float32)]
    place = np.arange(WINDOW)[:, None]
    return padded[starts[text] + offset + place] * (place < length)[:, :, None], length, text


class Network:
    """Two gated recurrent layers, one for each direction, attention over their states, and a logistic output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"into": (2, FEATURES, 3 * UNITS), "back": (2, UNITS, 3 * UNITS), "bias": (2, 1, 3 * UNITS), "heed": (2 * UNITS,), "out": (2 * UNITS,), "base": (1,)}
        self.weights = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        self.weights["base"][:] = -2
        self.steps = 0
        self.moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in self.weights.items()}

    def forward(self, inputs: np.ndarray, length: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """The logit of each window, and with ``keep`` all that the gradients need."""
        own = self.weights
        both = np.stack([inputs, inputs[::-1]])
        driven = np.matmul(both, own["into"][:, None]) + own["bias"][:, None]
        state = np.zeros((2, inputs.shape[1], UNITS), dtype=np.float32)
        states = np.empty((2, *inputs.shape[:2], UNITS), dtype=np.float32)
        trail = []
        for step in range(len(inputs)):
            now, fed = driven[:, step], np.matmul(state, own["back"])
            gates = 1 / (1 + np.exp(-(now[..., : 2 * UNITS] + fed[..., : 2 * UNITS])))
            hold, use = gates[..., :UNITS], gates[..., UNITS:]
            new = np.tanh(now[..., 2 * UNITS :] + use * fed[..., 2 * UNITS :])
            if keep:
                trail.append((state, hold, use, new, fed[..., 2 * UNITS :]))
            state = new + hold * (state - new)
            states[:, step] = state
        joined = np.concatenate([states[0], states[1, ::-1]], axis=2)
        heed = joined @ own["heed"]
        heed = np.where(np.arange(len(inputs))[:, None] < np.maximum(length, 1), heed, -np.inf)
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tb,tbu->bu", heed, joined)
        return pooled @ own["out"] + own["base"], (both, trail, joined, heed, pooled)

    def learn(self, inputs: np.ndarray, length: np.ndarray, label: np.ndarray) -> None:
        """One step of Adam on the logistic loss, with the gradients carried back through every word."""
        own = self.weights
        logit, (both, trail, joined, heed, pooled) = self.forward(inputs, length, keep=True)
        error = ((1 / (1 + np.exp(-logit)) - label) / len(label)).astype(np.float32)
        slope = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        to_pooled = error[:, None] * own["out"]
        to_heed = heed * (np.einsum("tbu,bu->tb", joined, to_pooled) - (pooled * to_pooled).sum(axis=1))
        slope["heed"] = np.einsum("tb,tbu->u", to_heed, joined)
        to_joined = heed[:, :, None] * to_pooled + to_heed[:, :, None] * own["heed"]
        to_states = np.stack([to_joined[..., :UNITS], to_joined[::-1, :, UNITS:]])
        slope |= {name: np.zeros_like(own[name]) for name in ("into", "back", "bias")}
        carried = np.zeros_like(to_states[:, 0])
        for step in reversed(range(len(inputs))):
            state, hold, use, new, fed = trail[step]
            carried = carried + to_states[:, step]
            to_new = carried * (1 - hold) * (1 - new * new)
            to_hold = carried * (state - new) * hold * (1 - hold)
            to_use = to_new * fed * use * (1 - use)
            to_driven = np.concatenate([to_hold, to_use, to_new], axis=2)
            to_fed = np.concatenate([to_hold, to_use, to_new * use], axis=2)
            slope["into"] += np.matmul(both[:, step].transpose(0, 2, 1), to_driven)
            slope["bias"] += to_driven.sum(axis=1, keepdims=True)
            slope["back"] += np.matmul(state.transpose(0, 2, 1), to_fed)
            carried = carried * hold + np.matmul(to_fed, own["back"].transpose(0, 2, 1))
        self.steps += 1
        for name, value in slope.items():
            value = np.clip(value, -1, 1)
            mean, square = self.moments[name]
            mean += 0.1 * (value - mean)
            square += 0.01 * (value * value - square)
            own[name] -= RATE * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-6)

    def most_toxic(self, inputs: np.ndarray, length: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text its window with the largest logit, and that logit."""
        # Windows without any evidence look alike to the network, so one of each length is enough.
        blank = ~inputs.any(axis=(0, 2))
        _, own, same = np.unique(np.where(blank, length, WINDOW + 1 + np.arange(len(text))), return_index=True, return_inverse=True)
        parts = np.array_split(own, 1 + len(own) // WINDOWS_AT_ONCE)
        logit = np.concatenate([self.forward(inputs[:, part], length[part])[0] for part in parts])[same]
        order = np.lexsort((-logit, text))
        first = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
        return first, logit[first]


class Model(NamedTuple):
    evidence: Evidence
    network: Network

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        words = read_words(texts)
        return 1 / (1 + np.exp(-self.network.most_toxic(*windows(self.evidence.inputs(words), words))[1].astype(float)))


def train(texts: list[str | None], toxic: np.ndarray) -> Model | None:
    """A model fitted to labelled texts, or none unless both labels occur."""
    if not 0 < toxic.sum() < len(toxic):
        return None
    hashes = [text_hashes(text) for text in texts]
    fold = np.arange(len(texts)) % FOLDS

    def evidence(rows: np.ndarray) -> Evidence:
        return Evidence(*([hashes[n] for n in np.flatnonzero(rows & (toxic == kind))] or [[np.zeros(0, np.uint64)] * FEATURES] for kind in (1, 0)))

    parts = []
    for n in range(FOLDS):
        own = np.flatnonzero(fold == n)
        if len(own):
            words = read_words([texts[i] for i in own])
            inputs, length, text = windows(evidence(fold != n).inputs(words), words)
            parts.append((inputs, length, own[text]))
    inputs, length = np.concatenate([part[0] for part in parts], axis=1), np.concatenate([part[1] for part in parts])
    text = np.concatenate([part[2] for part in parts])
    network, draw = Network(), np.random.default_rng(11)
    chosen = None
    for _ in range(EPOCHS):
        # A text is toxic if one of its windows is, so each text teaches through the window that looks most toxic so far.
        strength = inputs.sum(axis=(0, 2)) if chosen is None else network.most_toxic(inputs, length, np.arange(len(text)))[1]
        order = np.lexsort((-strength, text))
        chosen = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
        for batch in np.array_split(draw.permutation(chosen), -(-len(chosen) // BATCH)):
            network.learn(inputs[:, batch], length[batch], toxic[text[batch]].astype(np.float32))
    return Model(evidence(fold >= 0), network)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> Model | None:
    """A model trained on the labelled ``docs``: at most ``rows`` of them, chosen by hash, without those of over ``chars`` characters."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The sample has a fixed size, so texts needn't be shuffled to meet it.
    sample = docs.select("doc_id", "text").where(F.length("text") <= chars).join(F.broadcast(chosen), "doc_id").collect()
    sample.sort(key=lambda row: (row.doc_id, row.text))
    return train([row.text for row in sample], np.array([row.toxic for row in sample], dtype=np.int64))


def with_toxicity(docs: DataFrame, model: Model | None) -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned too: the probability that the whole text is toxic.

    Null and empty texts are read as one empty window. Each row is scored by its text alone, so repeated rows get equal
    scores. Without a model, since nothing could be learned, every score is 0.
    """
    name = free_name(docs, "toxicity")
    if model is None:
        return docs.withColumn(name, F.lit(0.0)), name
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            part = texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE
            yield pd.concat([pd.Series(shared.value.score(list(own))) for _, own in texts.groupby(part, sort=False)])

    return docs.withColumn(name, score("text")), name


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out from training (a third of all, by a checksum of the id), its score and the verdict."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out), labels)
    scored, name = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col(name).alias("score"), (F.col(name) >= THRESHOLD).cast("int").alias("predicted"))
