"""Score documents for toxicity with a bidirectional gated recurrent network.

A word enters the network as the sum of vectors for the word itself and for its character n-grams,
so unseen forms of a known root still count. Every window of 32 words, each overlapping the next by
eight, is read in both directions; attention pools the states into one logit, and the highest window
decides the document. The network is trained in numpy on a bounded sample of labelled documents and
then scores all texts in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepath.llm.adam import Adam, sigmoid

WINDOW, STRIDE = 32, 24
HIDDEN, VECTOR, BUCKETS = 8, 8, 1 << 15
GRAMS = (3, 5)
SAMPLE = {1: 1500, 0: 3000}  # labelled documents to learn from, by label
SAMPLE_CHARS = 50_000  # longest document to learn from
CHUNK = 2048  # windows scored at once
REMEMBERED = 1 << 18  # words whose inputs each Python worker keeps, about 100 MB
THRESHOLD = 0.3

_words = re.compile(r"\w+").findall


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and of its character n-grams (``^`` and ``$`` at its ends), and the owning words."""
    text = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "replace"), "<u4").astype("uint64")
    lengths = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(text)) - starts[owner]).astype("uint64")
    whole = np.add.reduceat((text + np.uint64(1)) * (place * place + place + np.uint64(41)) * np.uint64(0x9E3779B97F4A7C15), starts)
    hashes, owners = [whole * np.uint64(0xBF58476D1CE4E5B9)], [np.arange(len(words))]
    rolled = text
    for n in range(2, max(GRAMS) + 1):
        rolled = rolled[:-1] * np.uint64(1_000_003) + text[n - 1 :]
        if n in GRAMS:
            inside = owner[: len(rolled)] == owner[n - 1 :]
            hashes.append((rolled[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15))
            owners.append(owner[: len(rolled)][inside])
    return (np.concatenate(hashes) >> np.uint64(49)).astype("int64"), np.concatenate(owners)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows over concatenated documents of the given word counts: word positions, which of them are real, documents.

    The last window of a document may be short. A document without words has no window.
    """
    number = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(lengths)), number)
    first = (np.arange(len(doc)) - (np.cumsum(number) - number)[doc]) * STRIDE
    inside = first[:, None] + np.arange(WINDOW)
    real = inside < lengths[doc][:, None]
    return np.where(real, inside + (np.cumsum(lengths) - lengths)[doc][:, None], 0), real, doc


def _sums(rows: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups in order, and the sum of each one's rows."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    return groups[starts], np.add.reduceat(rows[order], starts, axis=0)


class Network:
    """The recurrent network; ``params`` is all it has learned."""

    def __init__(self, params: dict[str, np.ndarray] | None = None, seed: int = 7):
        draw = np.random.default_rng(seed)
        h = HIDDEN

        def normal(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype("float32")

        self.params = params or {
            "vectors": normal(BUCKETS, VECTOR, scale=0.1),
            "inputs": normal(VECTOR, 6 * h, scale=0.3), "bias": np.zeros(6 * h, "float32"),
            "ahead": normal(h, 3 * h, scale=0.3), "back": normal(h, 3 * h, scale=0.3),
            "attend": normal(2 * h, scale=0.3), "out": normal(2 * h, scale=0.3), "shift": np.zeros(1, "float32"),
            "scale": np.array([1, 0], "float32"),
        }

    def word_vectors(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, owners = word_features(words)
        return _sums(self.params["vectors"][features], owners)[1], features, owners

    def word_inputs(self, words: list[str]) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        return self.word_vectors(words)[0] @ self.params["inputs"] + self.params["bias"]

    def read(self, gates: np.ndarray, real: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states of one direction, with gates and states laid out by step first."""
        h, state, states = HIDDEN, np.zeros((gates.shape[1], HIDDEN), "float32"), np.empty((*gates.shape[:2], HIDDEN), "float32")
        for t in range(len(gates)):
            own = state @ weights
            update, reset = np.split(sigmoid(gates[t, :, : 2 * h] + own[:, : 2 * h]), 2, axis=1)
            new = np.tanh(gates[t, :, 2 * h :] + reset * own[:, 2 * h :])
            if keep is not None:
                keep.append((state, own, update, reset, new))
            state = np.where(real[t], new + update * (state - new), state)
            states[t] = state
        return states

    def logits(self, gates: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit a window from its words' inputs (windows, words, gates)."""
        p, h = self.params, HIDDEN
        gates, mask = gates.transpose(1, 0, 2), real.T[:, :, None]
        ahead, back = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self.read(gates[:, :, : 3 * h], mask, p["ahead"], ahead), self.read(gates[::-1, :, 3 * h :], mask[::-1], p["back"], back)[::-1]], axis=2)
        weight = np.exp(np.minimum(states @ p["attend"], 30)) * real.T
        weight /= weight.sum(0) + 1e-9
        pooled = (weight[:, :, None] * states).sum(0)
        if keep is not None:
            keep.update(states=states, weight=weight, pooled=pooled, ahead=ahead, back=back, mask=mask)
        return pooled @ p["out"] + p["shift"][0]

    def gradients(self, words: list[str], ids: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows, given as positions in a list of distinct words."""
        p, h, kept = self.params, HIDDEN, {}
        vectors, features, owners = self.word_vectors(words)
        inputs = vectors @ p["inputs"] + p["bias"]
        error = (sigmoid(self.logits(inputs[ids], real, kept)) - labels).astype("float32") / len(labels)
        states, weight, pooled, mask = kept["states"], kept["weight"], kept["pooled"], kept["mask"]
        grads = {"out": pooled.T @ error, "shift": np.array([error.sum()], "float32")}
        toward = error[:, None] * p["out"]
        pull = weight * ((states - pooled) * toward).sum(2)
        grads["attend"] = np.einsum("tb,tbh->h", pull, states)
        into = weight[:, :, None] * toward + pull[:, :, None] * p["attend"]
        ahead, grads["ahead"] = self._unread(kept["ahead"], into[:, :, :h], mask, p["ahead"])
        back, grads["back"] = self._unread(kept["back"], into[::-1, :, h:], mask[::-1], p["back"])
        gates = np.concatenate([ahead, back[::-1]], axis=2).transpose(1, 0, 2).reshape(-1, 6 * h)
        per_word = _sums(gates, ids.ravel())[1]
        grads["inputs"], grads["bias"] = vectors.T @ per_word, per_word.sum(0)
        grads["vectors"] = np.zeros_like(p["vectors"])
        used, sums = _sums((per_word @ p["inputs"].T)[owners], features)
        grads["vectors"][used] = sums
        return grads

    def _unread(self, kept: list, into: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Back through one direction: gradients of its gates' inputs and of its weights."""
        h, later, total = HIDDEN, 0, np.zeros_like(weights)
        gates = np.zeros((*into.shape[:2], 3 * h), "float32")
        for t in range(len(kept) - 1, -1, -1):
            state, own, update, reset, new = kept[t]
            here = into[t] + later
            change = here * mask[t]
            d_new = change * (1 - update) * (1 - new * new)
            d_update = change * (state - new) * update * (1 - update)
            d_reset = d_new * own[:, 2 * h :] * reset * (1 - reset)
            gates[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            total += state.T @ d_own
            later = here * (1 - mask[t]) + change * update + d_own @ weights.T
        return gates, total


def train(texts: list[str], labels: list[int], epochs: int = 8, batch: int = 256, seed: int = 7) -> dict[str, np.ndarray]:
    """Learn from whole labelled texts.

    At first every window counts as its document is labelled. Later only the window that looks
    most toxic does, together with a random one of each clean document, since the rest of a toxic
    document may be clean. Two last parameters turn the highest logit into a probability.
    """
    network, draw = Network(seed=seed), np.random.default_rng(seed)
    tokens = [_words((text or "").lower()) for text in texts]
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(w for words in tokens for w in words))}
    if not vocabulary or len(set(labels)) < 2:
        network.params["out"][:] = 0
        network.params["scale"][:] = 0, -20 if 1 not in labels else 20 if 0 not in labels else 0
        return network.params
    names, ids = list(vocabulary), np.array([vocabulary[w] for words in tokens for w in words])
    places, real, doc = windows(np.array([len(words) for words in tokens]))
    target = np.array(labels, "float32")[doc]
    adam = Adam({k: v for k, v in network.params.items() if k != "scale"})

    def scores() -> np.ndarray:
        inputs = np.concatenate([network.word_inputs(names[i : i + 50_000]) for i in range(0, len(names), 50_000)])
        return np.concatenate([network.logits(inputs[ids[places[i : i + CHUNK]]], real[i : i + CHUNK]) for i in range(0, len(doc), CHUNK)])

    for epoch in range(epochs):
        if epoch < 2:
            chosen = draw.permutation(len(doc))[:40_000]
        else:
            order = np.lexsort((-scores(), doc))
            top = order[np.r_[True, doc[order][1:] != doc[order][:-1]]]
            others = draw.permutation(np.flatnonzero(target == 0))[: len(top)]
            chosen = draw.permutation(np.concatenate([top, top[target[top] > 0], others]))
        for i in range(0, len(chosen), batch):
            part = chosen[i : i + batch]
            used, at = np.unique(ids[places[part]], return_inverse=True)
            adam.step(network.gradients([names[k] for k in used], at.reshape(len(part), WINDOW), real[part], target[part]))
    highest = np.full(len(texts), -np.inf)
    np.maximum.at(highest, doc, scores())
    network.params["scale"][:] = _calibrated(highest[np.isfinite(highest)], np.array(labels)[np.isfinite(highest)])
    return network.params


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make the logistic of the logits fit the labels, by Newton steps."""
    x, w = np.stack([logits, np.ones_like(logits)]), np.array([1.0, 0.0])
    for _ in range(20):
        p = sigmoid(w @ x)
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 0.1 * np.eye(2), x @ (p - labels) + 0.1 * (w - [1, 0]))
    return float(max(w[0], 1e-3)), float(w[1])


class Scorer:
    """Scores texts in batches and remembers the inputs of the words it has seen."""

    def __init__(self, params: dict[str, np.ndarray]):
        self.network = Network(params)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.inputs = np.zeros((1 << 12, 6 * HIDDEN), "float32")

    def ids(self, words: list[str]) -> np.ndarray:
        known = self.known
        new = [word for word in dict.fromkeys(words) if word not in known]
        if new:
            if len(known) + len(new) > REMEMBERED and known:
                self.forget()
                return self.ids(words)
            first = len(known)
            if first + len(new) > len(self.inputs):
                self.inputs = np.concatenate([self.inputs, np.zeros((max(len(self.inputs), len(new)), 6 * HIDDEN), "float32")])
            for i in range(0, len(new), 50_000):
                part = new[i : i + 50_000]
                self.inputs[first + i : first + i + len(part)] = self.network.word_inputs(part)
            known.update(zip(new, range(first, first + len(new)), strict=True))
        return np.fromiter(map(known.__getitem__, words), "int64", len(words))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """A probability for each text; a text without words scores as if its logit were very low."""
        highest = np.full(len(texts), -20.0)
        tokens = [_words((text or "").lower()) for text in texts]
        ids = self.ids([w for words in tokens for w in words])
        places, real, doc = windows(np.array([len(words) for words in tokens], "int64"))
        for i in range(0, len(doc), CHUNK):
            logits = self.network.logits(self.inputs[ids[places[i : i + CHUNK]]], real[i : i + CHUNK])
            np.maximum.at(highest, doc[i : i + CHUNK], logits)
        slope, shift = self.network.params["scale"]
        return sigmoid(slope * highest + shift)


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """Texts and toxicity labels of at most ``SAMPLE`` documents, the same ones on every run."""
    usable = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    chosen = None
    for label, most in SAMPLE.items():
        part = usable.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    # At most the sample's few thousand ids are broadcast.
    texts = docs.select("doc_id", "text").filter(F.length("text") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    return [row.text for row in rows], [row.toxic for row in rows]


def toxicity(text: Column, params: dict[str, np.ndarray]) -> Column:
    """The probability from 0 to 1 that a text is toxic, null and empty texts included."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(params)
        for texts in batches:
            parts = [scorer.score(texts.iloc[i : i + 500].tolist()) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return scored(text)


def score_toxicity(docs: DataFrame, params: dict[str, np.ndarray], threshold: float = THRESHOLD) -> DataFrame:
    """Per document its ``score`` and ``predicted`` 1 or 0."""
    scored = docs.select("doc_id", toxicity(F.col("text"), params).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
