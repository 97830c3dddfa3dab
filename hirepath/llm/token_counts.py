"""Count the tokens a sentence-piece BPE model gives a text, without making the tokens.

The model merges the best-ranked adjacent pair again and again. Each merge joins two symbols, so
a text has as many tokens as it had symbols at first, less the merges. No piece of the model joins
a space to what stands before it, so every stretch of spaces with the word behind it is merged on
its own, and frequent stretches are remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the model writes a space
REMEMBERED = 1 << 19  # stretches kept in each Python worker, about 100 MB
LONGEST_REMEMBERED = 64  # characters


class PieceCounter:
    """Token counts by the ranks of a sentence-piece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError(f"{model_file}: a piece holds a space after other characters")
        # A line break that no piece contains ends a stretch as well, which makes more of them equal.
        alone = "" if any("\n" in piece for piece in self.ranks) else "\n"
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + ("|\n" if alone else "")).findall
        self.count_stretch = lru_cache(REMEMBERED)(self._merge)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        stretches = self.stretches(SPACE + text.replace(" ", SPACE))
        return sum([self.count_stretch(s) if len(s) <= LONGEST_REMEMBERED else self._merge(s) for s in stretches])

    def _merge(self, stretch: str) -> int:
        ranks, n = self.ranks, len(stretch)
        symbols = list(stretch)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := stretch[i : i + 2]) in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, joined = heapq.heappop(heap)
            right = after[left]
            # An entry is out of date once either of its symbols has been merged with another one.
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            merges += 1
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                if (pair := joined + symbols[following]) in ranks:
                    heapq.heappush(heap, (ranks[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + joined) in ranks:
                heapq.heappush(heap, (ranks[pair], previous, pair))
        # Characters without a piece become one token for each of their bytes.
        fallback = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in ranks)
        return n - merges + fallback


@lru_cache(2)
def piece_counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of ``text`` under the model at ``model_file``, a path that every worker can open."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its bytes, its tokens and whether it has more than ``limit`` tokens."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
