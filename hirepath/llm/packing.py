"""Pack tokenised documents into fixed-length training sequences.

Documents are cut every ``length`` tokens. The pieces are dealt at random into groups of bounded
size, and each group is packed by itself with first-fit decreasing: the longest piece first, each
into the first sequence with room for it. A tournament tree over the free room of the sequences
finds that one in logarithmic time.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
GROUP_PIECES = 16_384
# White space too long for the pattern above, which looks back over all of it.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(2)
def encoding(rank_file: str):
    """The byte-level BPE vocabulary of a rank file; its end-of-text string is one token."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(vocabulary, text: str) -> list[int]:
    """The ids of a text; its end-of-text strings are one token each."""
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text):
        # The last character of white space belongs to the word after it, if there is one.
        end = space.end() - (space.end() < len(text) and not text.startswith(END_OF_TEXT, space.end()))
        ids += vocabulary.encode(text[at : space.start()], allowed_special="all")
        ids += vocabulary._encode_single_piece(text[space.start() : end])
        at = end
    return ids + vocabulary.encode(text[at:], allowed_special="all")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each size; no size may exceed ``capacity``."""
    n = len(sizes)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i]: most free room in any bin below node i
    bins, offsets = np.zeros(n, "int64"), np.zeros(n, "int64")
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, rank_file: str, length: int, end_id: int, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens, closed by ``end_id`` and cut every ``length``, as one row a piece.

    A piece has its start in the document, its length, the CRC-32 of its ids (little-endian
    unsigned 32-bit) and the document's token count; with ``with_ids`` also the ids themselves.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = encoding(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*token_ids(vocabulary, text), end_id], "<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece.astype("int32")) if with_ids else row)
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in schema.split(", ")])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema)


def pack(pieces: DataFrame, length: int, n_groups: int) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` in it to every piece."""

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group["pack_group"].astype("int64") * (1 << 32) + bins, offset=offsets).drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_groups)))
    out = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("pack_group").applyInPandas(place, out)


def pack_documents(docs: DataFrame, rank_file: str, length: int = 2048, end_id: int = 1, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, one row a piece.

    An empty or null text is the single token ``end_id``. Rows that repeat an id are packed like
    any others. No documents give no rows.
    """
    n_groups = max(1, math.ceil(docs.count() / GROUP_PIECES))
    return pack(token_pieces(docs, rank_file, length, end_id, with_ids, id_col, text_col), length, n_groups)
