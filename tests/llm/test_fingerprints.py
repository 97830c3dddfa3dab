"""Winnowed fingerprints against a plain search for the minimum of every window."""

import random
import re

import xxhash

from hirepath.llm.fingerprints import GRAM_PIECES, WINDOW, winnow


def hashed(*values):
    """Spark's xxhash64 of strings or of numbers, each hashed with the hash before it as its seed."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else value.to_bytes(8, "little"), seed)
    return seed


def plain_fingerprint(text):
    """Kept hashes and positions, from all windows one by one."""
    pieces = [piece for word in re.findall(r"\S+", text) for piece in ([word] if len(word) <= 16 else word)]
    singles = [hashed(piece) for piece in pieces]
    grams = [hashed(hashed(*singles[i : i + 2]), hashed(*singles[i + 2 : i + 4])) % (1 << 31) for i in range(len(pieces) - GRAM_PIECES + 1)]
    kept = []
    for i in range(max(1, len(grams) - WINDOW + 1)):
        best = min((gram, -at) for at, gram in enumerate(grams[i : i + WINDOW], i))
        if best not in kept:
            kept.append(best)
    return [gram for gram, _ in kept], [-at for _, at in kept]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = winnow(docs, "text", positions="positions").orderBy("doc_id").collect()
    return [(r.hashes, r.positions) for r in rows]


def test_fingerprints_equal_a_plain_search(spark):
    draw = random.Random(6)
    words = ["a", "b", "été", "漢字", "x" * 16, "y" * 17, "longer" * 5]
    texts = [draw.choice([" ", "\n "]).join(draw.choices(words, k=draw.randrange(4, 60))) for _ in range(60)]
    assert found(spark, [*texts, "a " * 40]) == [plain_fingerprint(text) for text in [*texts, "a " * 40]]


def test_passages_without_spaces_are_found_at_any_offset(spark):
    draw = random.Random(7)

    def signs(n):
        return "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(n))

    passage = signs(GRAM_PIECES + WINDOW - 1)
    texts = [signs(20 + shift) + passage + signs(30) for shift in range(17)]
    hashes = [set(own) for own, _ in found(spark, texts)]
    assert all(hashes[0] & other for other in hashes) and not set(found(spark, [signs(80)])[0][0]) & hashes[0]
