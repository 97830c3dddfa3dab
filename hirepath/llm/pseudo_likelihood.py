"""Score documents by masked pseudo-likelihood under a small network trained on the whole corpus.

The tokens are words with their punctuation: the corpus' most frequent ones each by themselves, all others
in groups by hash. Very long words, as in texts without spaces, are cut into short pieces. A network predicts every token from the four before it and the four after it. The sum of
the log-probabilities says how usual a text is for the corpus; garbled text and words in the wrong order
stand out.

The probability of a token is that of its class times that of the token within its class. Both are sums
over few alternatives, so a document is scored exactly without looking at the whole vocabulary.

Training predicts every token of every document once. The documents are dealt over a few rounds. In each, every
partition trains its own copy of the network, and the copies are averaged by the number of tokens they have seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.llm.adam import Adam
from hirepath.llm.stored import stored

CLASSES = 64  # and as many tokens in each
FREQUENT = CLASSES * CLASSES * 7 // 8  # tokens with a number of their own; the others share the rest
SIDE = 4  # tokens read on either side
EDGE = CLASSES * CLASSES  # stands beyond either end of a text
VECTOR, HIDDEN = 12, 24
ROUNDS, BATCH = 3, 8192
CHUNK, SCORED = 1 << 16, 1 << 12  # tokens read and scored together
KNOWN = 1 << 18  # tokens whose numbers a task remembers

LONGEST, PIECE = 24, 3  # characters of a word, and of the pieces of longer ones


def tokens(text: str) -> list[str]:
    words = text.lower().split()
    if max(map(len, words), default=0) > LONGEST:
        words = [piece for word in words for piece in ([word] if len(word) <= LONGEST else map(word.__getitem__, (slice(i, i + PIECE) for i in range(0, len(word), PIECE))))]
    return words


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(token, n): how often each token occurs in all texts, whatever its case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(tokens(text))
            yield pd.DataFrame({"token": list(found), "n": list(found.values())}).astype({"token": "object", "n": "int64"})

    texts = docs.select(F.col(text_col).alias("text")).filter("text != ''")
    return texts.mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary(dict):
    """Numbers of tokens; those of one class are about equally frequent."""

    def __init__(self, frequent: list[str]):
        super().__init__(zip(frequent, range(len(frequent)), strict=True))
        self.size = len(frequent)

    def __missing__(self, token: str) -> int:
        number = FREQUENT + xxhash.xxh32_intdigest(token.encode("utf-8", "replace")) % (EDGE - FREQUENT)
        if len(self) < self.size + KNOWN:
            self[token] = number
        return number


class Network:
    """Log-probabilities of a token between its neighbours."""

    SHAPES = {
        "vectors": (EDGE + 1, VECTOR), "inputs": (2 * SIDE * VECTOR, HIDDEN), "shift": (HIDDEN,),
        "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,), "members": (CLASSES, HIDDEN, CLASSES), "member_bias": (CLASSES, CLASSES),
    }
    AROUND = np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])

    def __init__(self, flat: np.ndarray | None = None):
        sizes = [int(np.prod(shape)) for shape in self.SHAPES.values()]
        if flat is None:
            flat = np.random.default_rng(11).normal(0, 0.1, sum(sizes))
        parts = np.split(np.asarray(flat, "float32"), np.cumsum(sizes)[:-1])
        self.params = {name: part.reshape(shape).copy() for (name, shape), part in zip(self.SHAPES.items(), parts, strict=True)}

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.params.values()])

    def _forward(self, numbers: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """For places in the order of their tokens' classes: what is read there, and the odds of classes and members."""
        p = self.params
        read = p["vectors"].take(numbers[at[:, None] + self.AROUND], axis=0).reshape(len(at), -1)
        hidden = np.tanh(read @ p["inputs"] + p["shift"])
        own_class = numbers[at] // CLASSES
        members = p["member_bias"].take(own_class, axis=0)
        for c, rows in self._spans(own_class):
            members[rows] += hidden[rows] @ p["members"][c]
        return read, hidden, hidden @ p["classes"] + p["class_bias"], members

    @staticmethod
    def _spans(own_class: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The classes that occur and the rows of each, which stand together."""
        ends = np.cumsum(np.bincount(own_class, minlength=CLASSES)).tolist()
        return ((c, slice(start, end)) for c, (start, end) in enumerate(zip([0, *ends], ends, strict=False)) if end > start)

    @staticmethod
    def _by_class(numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.argsort((numbers[at] // CLASSES).astype("uint8"), kind="stable")

    def log_chances(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the tokens at some places, given those around them."""
        order = self._by_class(numbers, at)
        own, out = np.divmod(numbers[at[order]], CLASSES), 0
        for logits, chosen in zip(self._forward(numbers, at[order])[2:], own, strict=True):
            chance = logits[np.arange(len(logits)), chosen]
            out = out + chance - np.log(np.exp(logits, out=logits) @ np.ones(CLASSES, logits.dtype))
        found = np.empty_like(out)
        found[order] = out
        return found

    def gradients(self, numbers: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-probability of the tokens at some places near each other."""
        p, n, at = self.params, len(at), at[self._by_class(numbers, at)]
        read, hidden, *errors = self._forward(numbers, at)
        own = np.divmod(numbers[at], CLASSES)
        for error, chosen in zip(errors, own, strict=True):
            np.exp(error, out=error)
            error /= (error @ np.full(CLASSES, n, error.dtype))[:, None]
            error[np.arange(n), chosen] -= 1 / n
        of_class, of_member = errors
        grads = {"classes": hidden.T @ of_class, "class_bias": of_class.sum(0), "members": np.zeros_like(p["members"]), "member_bias": np.zeros_like(p["member_bias"])}
        back, ones = of_class @ p["classes"].T, np.ones(n, hidden.dtype)
        for c, rows in self._spans(own[0]):
            grads["members"][c], grads["member_bias"][c] = hidden[rows].T @ of_member[rows], ones[rows] @ of_member[rows]
            back[rows] += of_member[rows] @ p["members"][c].T
        back *= 1 - hidden * hidden
        grads["inputs"], grads["shift"] = read.T @ back, back.sum(0)
        # What one place pulls at its neighbours is summed by place first, then by token.
        first, last = at.min(), at.max() + 1
        placed = np.zeros((last - first, HIDDEN), back.dtype)
        placed[at - first] = back
        pull, pulled = placed @ p["inputs"].T, np.zeros((len(placed) + 2 * SIDE, VECTOR), back.dtype)
        for k, away in enumerate(self.AROUND + SIDE):
            pulled[away : away + len(placed)] += pull[:, k * VECTOR : (k + 1) * VECTOR]
        near = numbers[first - SIDE : last + SIDE]
        grads["vectors"] = np.stack([np.bincount(near, column, EDGE + 1) for column in pulled.T], axis=1).astype(back.dtype)
        return grads


def number_tokens(docs: DataFrame, frequent: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, numbers): the numbers of each text's tokens, two bytes each. Null and blank texts have none."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(frequent).__getitem__
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "numbers": [np.array([*map(known, tokens(text))], "int16").tobytes() for text in batch["text"]]})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInPandas(number, "doc_id long, numbers binary")


def _parts(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Texts of about ``most`` tokens together, or one longer text, with all their numbers between edges and where those stand."""
    edge = np.full(SIDE, EDGE, "int16").tobytes()
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch["numbers"].str.len().cumsum().to_numpy() // (2 * most))) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            part = batch.iloc[start:stop]
            numbers = np.frombuffer(edge + edge.join(part["numbers"]) + edge, "int16")
            yield part, numbers, np.flatnonzero(numbers != EDGE)


def frequent_tokens(docs: DataFrame, text_col: str = "text") -> list[str]:
    counts = token_counts(docs, text_col).orderBy(F.desc("n"), "token").limit(FREQUENT)
    return [row.token for row in counts.collect()]


def train_network(numbered: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """The network's parameters after it has predicted every token of ``number_tokens`` once."""
    flat = Network().flat()
    for turn in range(rounds):

        def improve(batches: Iterator[pd.DataFrame], flat: np.ndarray = flat, turn: int = turn) -> Iterator[pd.DataFrame]:
            network, seen = Network(flat), 0
            adam = Adam(network.params, 0.02 / (turn + 1))
            mixed = (batch.sample(frac=1, random_state=turn) for batch in batches)
            for _, numbers, at in _parts(mixed, CHUNK):
                for part in np.array_split(at, -(-len(at) // BATCH)) if len(at) else []:
                    adam.step(network.gradients(numbers, part))
                seen += len(at)
            if seen:
                yield pd.DataFrame({"place": np.arange(len(flat)), "value": network.flat().astype("float64") * seen, "seen": seen})

        own = numbered.filter(F.crc32("numbers") % rounds == turn).select("numbers")
        copies = own.mapInPandas(improve, "place int, value double, seen long")
        mean = copies.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()
        flat = flat.copy()
        flat[mean["place"].to_numpy()] = mean["value"].to_numpy()
    return flat


def train(docs: DataFrame, rounds: int = ROUNDS, text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """The most frequent tokens, and the network's parameters after ``rounds`` over the corpus."""
    frequent = frequent_tokens(docs, text_col)
    numbered = number_tokens(docs.withColumn("no_id", F.lit(None)), frequent, "no_id", text_col)
    return frequent, train_network(stored(numbered, "token-numbers"), rounds)


def score_tokens(numbered: DataFrame, flat: np.ndarray) -> DataFrame:
    """Per text of ``number_tokens`` what ``score_documents`` returns."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = Network(flat)
        for part, numbers, at in _parts(batches, CHUNK):
            sizes = part["numbers"].str.len().to_numpy() // 2
            logs = [network.log_chances(numbers, at[k : k + SCORED]) for k in range(0, len(at), SCORED)]
            sums = np.bincount(np.repeat(np.arange(len(part)), sizes), np.concatenate(logs), len(part)) if logs else np.zeros(len(part))
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": sizes, "log_likelihood": sums})

    scored = numbered.mapInPandas(score, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def score_documents(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its tokens, their summed log-probability and the mean of it (null without tokens).

    Null and blank texts have no tokens. Rows that share an id are scored each by itself.
    """
    frequent, flat = model
    return score_tokens(number_tokens(docs, frequent, id_col, text_col), flat)


def train_and_score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score_documents`` under a network trained on the same documents, whose tokens are numbered once."""
    numbered = stored(number_tokens(docs, frequent_tokens(docs, text_col), id_col, text_col), "token-numbers")
    return score_tokens(numbered, train_network(numbered))
