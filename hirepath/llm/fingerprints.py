"""Document fingerprints by winnowing, in Spark SQL functions only.

A text is read in pieces: words of up to sixteen characters, and every single character of longer
ones, as text written without spaces has no other fixed borders. Runs of four pieces are hashed, rolling from one to the next, and of every eight consecutive hashes the smallest is kept, the
rightmost of equal ones. Two texts that share eleven pieces in a row therefore share a fingerprint,
and the kept positions tell where.

Rolling hashes and window minima are both built by doubling: a run of two from two single ones, a
run of four from two pairs. That keeps the work per piece small without any loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_PIECES = 4  # a power of two, like the window
WINDOW = 8
_PIECE = r"(?<!\S)\S{1,16}+(?!\S)|\S"
_LOW = (1 << 31) - 1


def _doubled(df: DataFrame, col: str, length: int, join) -> DataFrame:
    """Replace the array by one that joins every run of ``length`` elements; a shorter array becomes one run."""
    size = f"{col}_size"
    df = df.withColumn(size, F.size(col))
    step = 1
    while step < length:
        df = df.withColumn(col, F.zip_with(col, F.slice(col, F.lit(step + 1), F.greatest(F.col(size), F.lit(1))), join))
        step *= 2
    runs = F.greatest(F.col(size) - (length - 1), F.least(F.col(size), F.lit(1)))
    return df.withColumn(col, F.slice(col, F.lit(1), runs)).drop(size)


def winnow(df: DataFrame, text: str, hashes: str = "hashes", positions: str | None = None) -> DataFrame:
    """Add the kept hashes of a text column, in text order, and on request the pieces they begin at.

    A text of fewer than four pieces has one hash over all of them; null or blank texts have none.
    """
    work = "__winnowed"
    df = df.withColumn(work, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_PIECE), F.lit(0)))
    df = df.withColumn(work, F.transform(work, lambda piece: F.xxhash64(piece)))
    df = _doubled(df, work, GRAM_PIECES, lambda a, b: F.xxhash64(a, b))
    # The hash stands above the position counted from the end, so the rightmost of equal hashes is the smallest.
    df = df.withColumn(work, F.transform(work, lambda h, i: F.shiftleft(h.bitwiseAND(_LOW), 32).bitwiseOR(F.lit(_LOW) - i)))
    df = _doubled(df, work, WINDOW, lambda a, b: F.least(a, b))
    df = df.withColumn(work, F.array_distinct(work))
    df = df.withColumn(hashes, F.transform(work, lambda v: F.shiftright(v, 32).cast("int")))
    if positions:
        df = df.withColumn(positions, F.transform(work, lambda v: (F.lit(_LOW) - v.bitwiseAND(_LOW)).cast("int")))
    return df.drop(work)


def likeness(a: str, b: str) -> Column:
    """Shared hashes as a share of all distinct hashes of two texts; 1 for two texts without any."""
    together = F.size(F.array_union(a, b))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / together)


def digest(hashes: str) -> Column:
    """A short string that is equal for equal fingerprints."""
    return F.md5(F.concat_ws(",", F.transform(hashes, lambda h: h.cast("string"))))
