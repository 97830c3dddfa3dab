"""Find benchmark passages in documents, also where some of their words were replaced.

Spaced seeds are fixed masks over consecutive words that ignore some positions, so two passages
that differ only there still have equal hashes. Every position of the benchmark and of the documents is
hashed under every mask and the two are joined. Around each hit the texts are laid side by side and a
stretch is kept if it is long enough and enough of its words agree.

Nearly all hashes of documents occur in no benchmark. A bit map of fixed size, filled from the benchmark
in Spark, keeps most of them out of the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.llm.stored import stored

# Masks of eight words, 1: must agree. Any two replaced words in a run of 16 leave a seed intact.
MASKS = ("11101101", "11011011", "11111100", "10110111")
SPAN = 8
MIN_WORDS = 13
MIN_AGREEMENT = 0.8
MAP_BITS = 1 << 26
WORDS_AT_ONCE = 1 << 20
KNOWN_WORDS = 1 << 18  # words whose hashes a task remembers
OVERLAP = "item: long, start: int, words: int, agreement: double"

_words = re.compile(r"\w+").findall


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return found

    def of(self, text: str | None) -> np.ndarray:
        return np.array([self[word] for word in _words((text or "").lower())], "uint64")


def seeds(ids: np.ndarray, mask: str) -> np.ndarray:
    """The hash at every position of the words that a mask looks at."""
    n, out = max(0, len(ids) - len(mask) + 1), np.uint64(int(mask, 2))
    for offset in np.flatnonzero(np.array(list(mask)) == "1"):
        out = (out ^ ids[offset : offset + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out if n else ids[:0]


def item_seeds(ids: np.ndarray) -> list[np.ndarray]:
    """A benchmark item's hashes by mask. One shorter than the masks is hashed as a whole."""
    return [seeds(ids, mask) for mask in (MASKS if len(ids) >= SPAN else ("1" * len(ids),) * (len(ids) > 0))]


def _stretches(same: np.ndarray, min_agreement: float, whole: bool) -> Iterator[tuple[int, int]]:
    """Where two texts laid side by side may share a passage, the closest one first.

    At least one word agrees. Words outside the first and the last agreeing one count only if the
    ``whole`` item is there, as elsewhere they can't be told from the text around the passage.
    """
    # The stretch with most agreeing words, where a replaced word costs four agreeing ones.
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    end = int((sums - np.minimum.accumulate(sums)).argmax())
    yield int(sums[: end + 1].argmin()), end
    # The longest stretch between two agreeing words in which enough words agree.
    at = np.flatnonzero(same)
    over = np.arange(len(at)) - min_agreement * at
    most = np.maximum.accumulate((over + 1 - min_agreement)[::-1])
    last = len(at) - 1 - np.searchsorted(most, over - 1e-9)
    first = int((at[last] - at).argmax())
    yield int(at[first]), int(at[last[first]]) + 1
    if whole:
        yield 0, len(same)


def overlap(document: np.ndarray, item: np.ndarray, shift: int, min_words: int = MIN_WORDS, min_agreement: float = MIN_AGREEMENT) -> tuple[int, int, float] | None:
    """Start, words and agreement of the passage shared when the item begins at word ``shift`` of a document."""
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    same = item[low:high] == document[low + shift : max(high, low) + shift]
    least = min(min_words, len(item))
    if same.sum() < min_agreement * least:
        return None
    for start, end in _stretches(same, min_agreement, len(same) == len(item)):
        agreement = float(same[start:end].mean())
        if end - start >= least and agreement >= min_agreement:
            return low + shift + start, end - start, agreement
    return None


def _bit_map(hashes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``MAP_BITS`` places the seeds take, as words of 64 bits and the words' places."""
    place = hashes.select(F.pmod("seed", F.lit(MAP_BITS)).alias("place"))
    bits = place.groupBy(F.expr("place DIV 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits"))
    found = bits.toPandas()
    return found["word"].to_numpy("int64"), found["bits"].to_numpy("int64")


def _hits(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """(key, seed, at) of the documents' seeds that the benchmark probably has."""
    words, bits = _bit_map(hashes)
    short = [row.span for row in hashes.filter(F.col("span") < SPAN).select("span").distinct().collect()]
    masks = (*MASKS, *("1" * span for span in sorted(short)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken, known = np.zeros(MAP_BITS // 64, "int64"), WordHashes()
        taken[words] = bits

        def found(keys: list[int], texts: list[np.ndarray]) -> pd.DataFrame:
            # The texts are hashed in one piece; seeds that reach over an end are left out.
            ids, sizes = np.concatenate(texts), np.array([len(text) for text in texts])
            ends, out = np.repeat(np.cumsum(sizes), sizes), []
            for mask in masks:
                own = seeds(ids, mask).view("int64")
                place = own & (MAP_BITS - 1)
                at = np.flatnonzero(taken[place >> 6] >> (place & 63) & 1)
                at = at[at + len(mask) <= ends[at]]
                out.append(pd.DataFrame({"key": np.repeat(keys, sizes)[at], "seed": own[at], "at": (at - (ends - np.repeat(sizes, sizes))[at])}))
            return pd.concat(out)

        for batch in batches:
            keys, texts, size = [], [], 0
            for key, text in zip(batch["key"], batch["text"], strict=True):
                keys.append(key)
                texts.append(known.of(text))
                size += len(texts[-1])
                if size > WORDS_AT_ONCE:
                    yield found(keys, texts)
                    keys, texts, size = [], [], 0
            if texts:
                yield found(keys, texts)

    return docs.mapInPandas(search, "key long, seed long, at long")


def _laid_side_by_side(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """By text, the benchmark items that share a seed with it and where they would begin."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            parts = [pd.DataFrame({"seed": [], "item": [], "item_at": [], "span": []}, dtype="int64")]
            for item, text in zip(batch["item"], batch["text"], strict=True):
                ids = known.of(text)
                parts += [pd.DataFrame({"seed": own.view("int64"), "item": item, "item_at": np.arange(len(own)), "span": min(len(ids), SPAN)}) for own in item_seeds(ids)]
            yield pd.concat(parts)

    hashes = stored(benchmark.mapInPandas(hashed, "seed long, item long, item_at long, span long"), "benchmark-seeds")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    shared = _hits(docs, hashes).join(hashes, "seed").select("key", "item", shift).distinct()
    shifts = shared.groupBy("key", "item").agg(F.sort_array(F.collect_list("shift")).alias("shifts"))
    found = shifts.join(benchmark, "item").groupBy("key").agg(F.collect_list(F.struct("item", "text", "shifts")).alias("__items"))
    # Stored, so that the join with the documents reads two plain shuffles and can split a text with very many copies.
    return stored(found, "benchmark-hits")


def _verified(texts: pd.Series, items: pd.Series) -> pd.Series:
    known, names, out = WordHashes(), [part.split(":")[0] for part in OVERLAP.split(", ")], []
    for text, near in zip(texts, items, strict=True):
        found, ids = [], known.of(text) if near is not None else None
        for item in [] if near is None else near:
            own = known.of(item["text"])
            first = next(filter(None, (overlap(ids, own, int(shift)) for shift in item["shifts"])), None)
            if first:
                found.append(dict(zip(names, (item["item"], *first), strict=True)))
        out.append(found)
    return pd.Series(out, dtype=object)


def _items(benchmark: DataFrame, text_col: str) -> DataFrame:
    """The different texts of a benchmark, each under a number of its own."""
    return benchmark.select(F.xxhash64(text_col).alias("item"), F.col(text_col).alias("text")).filter("text IS NOT NULL").dropDuplicates(["item"])


def with_overlaps(docs: DataFrame, benchmark: DataFrame, result: str = "overlaps", text_col: str = "text", item_text_col: str = "text", how: str = "left") -> DataFrame:
    """Add an array with one overlap for each different benchmark text that a document contains.

    All columns and rows stay; with ``how="inner"`` only those of documents that may contain one. Null
    texts count as empty and contain nothing. Items of fewer than eight words are found only where all
    their words stand unchanged, as one word less could be any other phrase.
    """
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    found = _laid_side_by_side(docs.select(key.alias("key"), F.col(text_col).alias("text")), _items(benchmark, item_text_col))
    joined = docs.withColumn("__key", key).join(found.withColumnRenamed("key", "__key"), "__key", how)
    # Marked as not deterministic so that Spark runs the function once, however often its result is used.
    verified = F.pandas_udf(_verified, f"array<struct<{OVERLAP}>>").asNondeterministic()
    return joined.withColumn(result, verified(F.col(text_col), F.col("__items"))).drop("__key", "__items")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row (id, item_id, start, words, agreement) for each document and benchmark item it contains.

    Clean documents have none. Items that share a text are all listed, also those without an id.
    """
    found = with_overlaps(docs.select(id_col, text_col), benchmark, "__found", text_col, item_text_col, "inner").select(id_col, F.inline("__found"))
    ids = benchmark.select(F.xxhash64(item_text_col).alias("item"), F.col(item_id_col).alias("item_id"))
    return found.join(ids, "item").select(id_col, "item_id", "start", "words", "agreement")
