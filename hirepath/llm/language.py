"""Identify a text's language by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams (one to three letters, words padded with
spaces) by rank. A document's own most frequent n-grams are compared with each profile: the
out-of-place distance adds up how many ranks each n-gram is off, and the nearest profile wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNDETERMINED = "und"
CHUNK_CHARS = 1 << 19  # characters whose n-grams are counted at once


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as sorted codes of 21 bits a character, and their counts."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype("int64")
    letter = _letters()[chars]
    # Whatever is no letter ends a word; one space stands for each gap between words.
    kept = letter.copy()
    kept[0] = True
    kept[1:] |= letter[:-1]
    chars, letter = np.where(letter, chars, 32)[kept], letter[kept]
    pairs = chars[:-1] << 21 | chars[1:]
    triples = (pairs[:-1] << 21 | chars[2:])[letter[1:-1]]
    return np.unique(np.concatenate([chars[letter], pairs, triples]) if letter.any() else chars[:0], return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, at = np.unique(np.concatenate([codes for codes, _ in parts]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([n for _, n in parts])).astype("int64")


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams over all given documents, most frequent first.

    Rows without a language or text teach nothing. Equal counts are ordered by n-gram.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = defaultdict(list)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                chunk, chars = [], 0
                for text in [*texts, None]:
                    if chunk and (text is None or chars >= CHUNK_CHARS):
                        found[lang].append(gram_counts(" ".join(chunk)))
                        chunk, chars = [], 0
                    if text is not None:
                        chunk.append(text)
                        chars += len(text)
                found[lang] = [_merged(found[lang])]
        for lang, parts in found.items():
            codes, n = parts[0]
            yield pd.DataFrame({"lang": lang, "gram": codes, "n": n})

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles = defaultdict(list)
    for row in totals.withColumn("rank", rank).filter(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles[row.lang].append(row.gram)
    return dict(profiles)


class ProfileMatcher:
    """Out-of-place distances of a text to all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=1)
        self.codes = np.unique(np.array([code for codes in profiles.values() for code in codes], "int64"))
        self.ranks = np.full((len(self.codes) + 1, len(self.langs)), -1)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.codes, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def match(self, text: str | None) -> tuple[str | None, float]:
        codes, counts = gram_counts(text or "")
        if not len(codes) or not self.langs:
            return None if len(codes) else UNDETERMINED, 0.0
        top = codes[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.codes, top)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != top] = len(self.codes)
        ranks = self.ranks[at]
        places = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(places.argmin())
        return self.langs[best], 1 - float(places[best]) / (self.size * len(top))


def language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang_pred`` and ``score``: 1 less the distance as a share of the largest one.

    A text that is null or has no letter is ``und`` with score 0. Of equally near profiles the
    first by name is taken. Without any profile the language of other texts is null.
    """

    @F.pandas_udf("lang_pred string, score double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = ProfileMatcher(profiles)
        for texts in batches:
            yield pd.DataFrame([matcher.match(t) for t in texts], columns=["lang_pred", "score"])

    # Marked as not deterministic so that Spark runs the function once, however often its result is used.
    return match.asNondeterministic()(text)
