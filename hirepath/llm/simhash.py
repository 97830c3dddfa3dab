"""Group near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

A fingerprint's bit is 1 if more than half of the hashes of the text's word shingles have it set.
Two documents are linked if their fingerprints differ in at most three bits.

Candidates come from fuzzy keys. The binary Golay code has one codeword within distance 3 of every
23-bit word. A word's keys are all codewords within distance 4: one for words near a codeword, six
for the others. Any two words that differ in at most two bits then share a key. Each fingerprint is
cut into four blocks of 16 bits; a key joins one block, taken exactly, with a codeword of the 23 bits
after it. However three differing bits fall, some block has none and at most two stand in the 23 bits
behind it, so every link shares a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepath.llm.stored import stored

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
GENERATOR = 0b110001110101  # of the Golay code
GROUP = 4096  # fingerprints of one key compared in one task; larger groups are compared in parts


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(n)], "<u8")
    ones = np.unpackbits(hashes.view("u1").reshape(n, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], "uint64").view("int64"))

    return hashed(text)


@lru_cache(1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The syndrome of every 12-bit upper part; by syndrome six error patterns and their number."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    upper = np.array([remainder(i << 11) for i in range(1 << 12)])
    single = [remainder(1 << bit) for bit in range(23)]
    patterns, number = np.zeros((1 << 11, 6), "int64"), np.zeros(1 << 11, "int64")
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            patterns[syndrome, number[syndrome]] = sum(1 << bit for bit in bits)
            number[syndrome] += 1
    return upper, patterns, number


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, and for each key the position of its fingerprint."""
    upper, patterns, number = _golay()
    keys, owners = [], []
    for block in range(4):
        turn = np.uint64(16 * block)
        turned = fingerprints if block == 0 else fingerprints >> turn | fingerprints << (np.uint64(64) - turn)
        exact, word = (turned & np.uint64(0xFFFF)).astype("int64"), (turned >> np.uint64(16) & np.uint64(0x7FFFFF)).astype("int64")
        syndrome = upper[word >> 11] ^ (word & 0x7FF)
        several = np.arange(6) < number[syndrome][:, None]
        codeword = (word[:, None] ^ patterns[syndrome]) >> 11
        keys.append((block << 28 | exact[:, None] << 12 | codeword)[several])
        owners.append(np.nonzero(several)[0])
    return np.concatenate(keys), np.concatenate(owners)


def near_links(groups: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group connected by steps of ``max_bits`` or fewer.

    ``groups`` is sorted. Within a group each fingerprint is looked at once and leaves the group
    when it is reached, so there are fewer links than fingerprints, not one for every pair.
    """
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(groups)])
    first = starts[sizes == 2]
    near = first[np.bitwise_count(prints[first] ^ prints[first + 1]) <= max_bits]
    left.append(prints[near])
    right.append(prints[near + 1])
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        rest = prints[start : start + size]
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                here = reached.pop()
                near = np.bitwise_count(rest ^ here) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), here))
                    right.append(found)
                    reached.extend(found)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a > b) that connect all distinct fingerprints within ``max_bits`` (at most 3)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fp"].to_numpy()
            keys, owners = golay_keys(own.view("uint64"))
            yield pd.DataFrame({"key": keys, "fp": own[owners]})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"part": [], "fp": []}).astype("int64")
        for batch in batches:
            both = pd.concat([held, batch[["part", "fp"]]])
            last = both["part"].to_numpy() == both["part"].iloc[-1] if len(both) else []
            held = both[last]
            yield from linked(both[~np.asarray(last, bool)])
        yield from linked(held)

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        a, b = near_links(rows["part"].to_numpy(), rows["fp"].to_numpy().view("uint64"), max_bits)
        a, b = a.view("int64"), b.view("int64")
        yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    keys = prints.mapInPandas(keyed, "key long, fp long")
    shared = keys.groupBy("key").count().filter("count > 1")
    # A key with many fingerprints is cut into parts, and each pair of parts is compared by itself.
    parts = F.ceil(F.col("count") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    pairs = keys.join(shared, "key").select("key", "fp", own.alias("own"), other.alias("other"))
    part = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.select(part.alias("part"), "fp").repartition("part").sortWithinPartitions("part").mapInPandas(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it is connected with, as (node, root).

    ``links`` has long columns a > b. Two steps repeat until nothing changes: every node hands its
    smallest neighbour first to its larger and then to its smaller neighbours. Paths shorten by
    about half each time, and no node's neighbours are ever gathered in one place.
    """
    links = stored(links, "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before, now = None, state(links)
    while before != now:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        least = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        outward = both.join(least, "node").filter("near > node").select(F.col("near").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(inward.union(lowest.select("a", "low")).distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it reaches.

    Null and empty texts have fingerprint zero and are linked like any others. Rows that repeat an
    id keep their own fingerprints.
    """
    own = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    first = own.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(first.select("fp"), max_bits))
    rooted = first.join(roots, first.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fp", "component_id")
    return own.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
