"""Remove long passages that already occurred earlier in the corpus, exactly and byte by byte.

A byte goes if a string of 100 bytes covers it that also starts earlier: in a document with a smaller
id, or earlier in the same one. All comparisons are made on the input, not on what is left of it.

The corpus is cut by content, so that equal strings meet wherever they are. Of the hashes of all
24-byte runs in a 100-byte string the smallest is the string's anchor; equal strings have equal
anchors. Consecutive strings with one anchor make a segment. Segments whose anchor occurs once in the
corpus cannot repeat and go no further. The others are gathered by anchor in parts of bounded size,
and each part is searched with a run-length index: its Burrows-Wheeler transform is compressed to
runs, lengths of common prefixes are computed only at run ends, and the matching statistics of all
other positions follow from them in one stream over the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepath.llm.stored import stored

LENGTH = 100
RUN = 24  # bytes of an anchor
FREQUENT = 10_000  # anchors with more segments are gathered string by string instead
STRETCH = 1 << 26  # bytes of one text looked at together
REMEMBERED = 1 << 17  # segments a task keeps in mind to send copies of them only once
_ODD = np.uint64(0x9E3779B97F4A7C15)


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and number of starts of every segment of a text."""
    parts = [_segments(np.frombuffer(data[i : i + STRETCH + LENGTH - 1], "u1")) for i in range(0, max(1, len(data) - LENGTH + 1), STRETCH)]
    return tuple(np.concatenate([part[k] + (i * STRETCH if k == 1 else 0) for i, part in enumerate(parts)]) for k in range(3))


def _segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return np.array([], "int64"), np.array([], "int64"), np.array([], "int64")
    single = data.astype("uint64") + np.uint64(1)
    hashes, factor = {1: single}, int(_ODD)
    for step in (1, 2, 4, 8):
        hashes[2 * step] = hashes[step][:-step] * np.uint64(factor) + hashes[step][step:]
        factor = factor * factor % (1 << 64)
    hashes = hashes[16][:-8] * _ODD + hashes[8][16:]
    hashes = (hashes ^ hashes >> np.uint64(32)) * _ODD
    # Hash above position: the minimum is the smallest hash, the leftmost of equal ones.
    low = hashes & ~np.uint64(2 * STRETCH - 1) | np.arange(len(hashes), dtype="uint64")
    width, step = LENGTH - RUN + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[: step - width], low[width - step :])
    anchor = (low & np.uint64(2 * STRETCH - 1)).astype("int64")
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return hashes[anchor[starts]].view("int64"), starts, np.diff(np.r_[starts, len(anchor)])


class RunLengthIndex:
    """Which strings of ``LENGTH`` bytes in a text occur first where they stand."""

    LEVELS = (8, 16, 32, 64)

    def __init__(self, text: np.ndarray):
        self.text, n = text, len(text)
        word = np.concatenate([text, np.zeros(8, "u1")]).astype("uint64")
        for bits in (8, 16, 32):
            word = word[: -bits // 8] << np.uint64(bits) | word[bits // 8 :]
        rank, self.ranks, level = np.unique(word[:n], return_inverse=True)[1], {}, 8
        # Ranks by the first 8, 16, 32 ... bytes, until no two suffixes are equal.
        while level <= 2 * self.LEVELS[-1] or rank.max() < n - 1:
            self.ranks[level] = rank
            after = np.concatenate([rank[level:] + 1, np.zeros(min(level, n), "int64")])
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
            level *= 2
        self.order = np.argsort(rank)

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and b, exact below 128."""
        n, total, text = len(self.text), np.zeros(len(a), "int64"), np.append(self.text, 0)
        whole = self.ranks[2 * self.LEVELS[-1]]
        whole = whole[a] == whole[b]
        for level in reversed(self.LEVELS):
            x, y = a + total, b + total
            inside = (x < n) & (y < n)
            total += level * (inside & (self.ranks[level][np.minimum(x, n - 1)] == self.ranks[level][np.minimum(y, n - 1)]))
        going = np.ones(len(a), bool)
        for _ in range(7):
            x, y = a + total, b + total
            going &= (x < n) & (y < n) & (text[np.minimum(x, n)] == text[np.minimum(y, n)])
            total += going
        return np.where(whole, 2 * self.LEVELS[-1], total)

    def matches(self) -> np.ndarray:
        """In suffix order, how much each suffix shares with the one before it.

        If two neighbours follow the same byte, the suffixes one byte longer are neighbours too and
        share one byte more. So only the ends of runs of equal preceding bytes are compared.
        """
        order, n = self.order, len(self.text)
        place = np.empty(n, "int64")
        place[order] = np.arange(n)
        before = self.text[order - 1]
        ends = np.flatnonzero(np.r_[True, before[1:] != before[:-1]] | (order == 0) | np.r_[False, order[:-1] == 0])
        sampled = np.unique(np.append((order[ends] - 1)[order[ends] > 0], n - 1))
        at = place[sampled]
        shared = np.where(at > 0, self._common(order[at - 1], sampled), 0)
        following = np.searchsorted(sampled, np.arange(n))
        return (shared[following] + sampled[following] - np.arange(n))[order]

    def first(self) -> np.ndarray:
        """By position: whether no equal string of ``LENGTH`` bytes starts earlier in the text."""
        groups = np.flatnonzero(np.r_[True, self.matches()[1:] < LENGTH])
        first = np.zeros(len(self.text), bool)
        first[np.minimum.reduceat(self.order, groups)] = True
        return first


def first_starts(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of starts (doc_id, start, width) whose strings occur first there, for whole anchors.

    ``rows`` has anchor, content, doc_id and start of segments; of equal segments the first counts.
    """
    rows = rows.sort_values(["doc_id", "start"], kind="stable").drop_duplicates(["anchor", "content"])
    alone = ~rows["anchor"].duplicated(keep=False).to_numpy()
    width = rows["content"].str.len().to_numpy("int64") - LENGTH + 1
    found = [rows.loc[alone, ["doc_id", "start"]].assign(width=width[alone])]
    rows, width = rows[~alone], width[~alone]
    if len(rows):
        # A byte that UTF-8 never uses parts the segments; they stand in the order of the corpus.
        first = RunLengthIndex(np.frombuffer(b"\xff".join(rows["content"]), "u1")).first()
        begin = np.cumsum(np.r_[0, width[:-1] + LENGTH])
        inside = np.repeat(begin - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
        owner = np.repeat(np.arange(len(rows)), width)
        chosen = np.flatnonzero(first[inside])
        place, owner = inside[chosen], owner[chosen]
        if len(place):
            heads = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (np.diff(owner) != 0)])
            own = owner[heads]
            found.append(pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[own], "start": rows["start"].to_numpy()[own] + place[heads] - begin[own], "width": np.diff(np.r_[heads, len(place)])}))
    return pd.concat(found)


def _repeated_segments(texts: DataFrame) -> DataFrame:
    """By document, the segments whose anchor occurs more than once in the corpus.

    A segment is 128 times its start plus its width, negative if its anchor is frequent.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [segments(text) for text in batch["text"]]
            anchor, start, width = (np.concatenate([f[k] for f in found]) if found else np.array([], "int64") for k in range(3))
            yield pd.DataFrame({"anchor": anchor, "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]), "place": start * 128 + width})

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = np.unique(np.concatenate([segments(text)[0] for text in batch["text"]] or [np.array([], "int64")]), return_counts=True)
            yield pd.DataFrame({"anchor": found, "n": n})

    # Stored, so that the join below reads two plain shuffles and can split a frequent anchor.
    repeated = stored(texts.mapInPandas(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1"), "repeated-anchors")
    all_rows = texts.mapInPandas(rows, "anchor long, doc_id long, place long")
    kept = all_rows.join(repeated, "anchor").select("doc_id", F.when(F.col("n") > FREQUENT, -F.col("place")).otherwise(F.col("place")).alias("segment"))
    return kept.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list("segment").alias("__segments"))


def _first_occurrences(keyed: DataFrame, repeated: DataFrame, text_col: str) -> DataFrame:
    """By document, the starts within repeated segments at which a string occurs for the first time.

    All columns take part in the join although only two are read: the documents are then shuffled
    exactly as for the final join, and Spark reuses that shuffle.
    """

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = {}
        for batch in batches:
            rows = []

            def add(anchor: int, content: bytes, doc_id: int, start: int) -> None:
                if sent.get(content, (doc_id, start + 1)) > (doc_id, start):
                    sent[content] = doc_id, start
                    rows.append((anchor, content, doc_id, start))

            if len(sent) > REMEMBERED:
                sent.clear()
            for doc_id, text, found in zip(batch["__id"], batch[text_col], batch["__segments"], strict=True):
                text = (text or "").encode()
                anchors = dict(zip(*(part.tolist() for part in segments(text)[1::-1]), strict=True))
                for place in found.tolist():
                    start, width = divmod(abs(place), 128)
                    if place < 0:
                        for at in range(start, start + width):
                            string = text[at : at + LENGTH]
                            add(xxhash.xxh64_intdigest(string) - (1 << 63), string, doc_id, at)
                    else:
                        add(anchors[start], text[start : start + width + LENGTH - 1], doc_id, start)
            yield pd.DataFrame(rows, columns=["anchor", "content", "doc_id", "start"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch])
            last = batch["anchor"] == batch["anchor"].iloc[-1] if len(batch) else []
            held = batch[last]
            if len(held) < len(batch):
                yield first_starts(batch[~last])
        if held is not None and len(held):
            yield first_starts(held)

    gathered = keyed.join(repeated, "__id").mapInPandas(contents, "anchor long, content binary, doc_id long, start long")
    first = gathered.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(search, "doc_id long, start long, width long")
    return first.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list(F.col("start") * 128 + F.col("width")).alias("__firsts"))


def _ranges(places: np.ndarray, n: int) -> np.ndarray:
    """Whether each of n positions lies in one of the ranges."""
    edges = np.zeros(n + 1, "int64")
    start, width = np.divmod(places, 128)
    np.add.at(edges, np.minimum(start, n), 1)
    np.add.at(edges, np.minimum(start + width, n), -1)
    return np.cumsum(edges[:n]) > 0


def removed_spans(n_bytes: int, segment_places: np.ndarray, first_places: np.ndarray) -> np.ndarray:
    """Start and end of every maximal run of bytes to remove."""
    repeats = _ranges(segment_places, n_bytes) & ~_ranges(first_places, n_bytes)
    starts = np.flatnonzero(repeats)
    covered = np.zeros(n_bytes + 1, "int64")
    np.add.at(covered, starts, 1)
    np.add.at(covered, np.minimum(starts + LENGTH, n_bytes), -1)
    inside = np.r_[False, np.cumsum(covered[:n_bytes]) > 0, False]
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


KEPT = "kept binary, spans array<struct<start: long, end: long>>"


def _kept(texts: pd.Series, repeated: pd.Series, firsts: pd.Series) -> pd.DataFrame:
    out = []
    for text, places, first in zip(texts, repeated, firsts, strict=True):
        spans = []
        if places is not None:
            spans = removed_spans(len(text), np.abs(np.asarray(places, "int64")), np.asarray([] if first is None else first, "int64")).tolist()
        at = [0, *(x for span in spans for x in span), len(text)]
        out.append((b"".join(text[a:b] for a, b in zip(at[::2], at[1::2], strict=True)) if spans else text, [{"start": a, "end": b} for a, b in spans]))
    return pd.DataFrame(out, columns=["kept", "spans"])


def _numbered(docs: DataFrame, id_col: str) -> DataFrame:
    """Add ``__id``, a number of each row's own in the order of the ids: the id itself where ids are unique.

    Otherwise the rows are put in order and numbered; those without an id come last. Numbers are written
    with the rows to stay the same.
    """
    own = F.col(id_col).cast("long")
    if docs.groupBy(own.alias("id")).count().filter("count > 1 OR id IS NULL").isEmpty():
        return docs.withColumn("__id", own)
    # A random number lets rows of one id go to several tasks.
    order = [own.asc_nulls_last(), F.col("__random")]
    ordered = docs.withColumn("__random", F.rand(1)).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn("__id", F.monotonically_increasing_id()).drop("__random"), "numbered-rows")


def without_repeats(docs: DataFrame, result: str = "unrepeated", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a struct of the bytes that are ``kept`` and the ``spans`` (start, end) that were removed.

    All columns and rows stay. Texts under 100 bytes and null texts (which count as empty) lose
    nothing. Every row is a document of its own: rows that share an id stand in any order, rows without
    one after all others.
    """
    # Never null as Spark sees it: else it would filter the documents for one join only and shuffle them twice.
    keyed = _numbered(docs, id_col).withColumn("__id", F.coalesce("__id", F.lit(0)))
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    repeated = _repeated_segments(keyed.select(F.col("__id").alias("doc_id"), text.alias("text")))
    found = repeated.join(_first_occurrences(keyed, repeated, text_col), "__id", "left")
    marked = keyed.join(found, "__id", "left")
    # Marked as not deterministic so that Spark runs the function once, however often its result is used.
    return marked.withColumn(result, F.pandas_udf(_kept, KEPT).asNondeterministic()(text, "__segments", "__firsts")).drop("__id", "__segments", "__firsts")


def summary(kept: Column, spans: Column) -> list[Column]:
    """Sizes of a removal and a hash of what it left."""
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return [
        (F.octet_length(kept) + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    ]
