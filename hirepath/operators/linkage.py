"""Candidates who are probably one person despite misspelt names or missing fields.

Pairs of similar name are weighed as in probabilistic record linkage: how often a field agrees in pairs of
one person, against how often it agrees by chance. Chance follows from how often each value occurs. No
pairs are labelled, so the rest is learned by expectation-maximisation from all compared pairs and from the
exact repeats in the table. Spark counts the pairs by their pattern of agreement; learning needs those few
counts alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepath.functions import strip_text
from hirepath.operators.cleaning import dedupe_candidates
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

ROUNDS = 200
# Share of fields that agree in pairs of one person to begin with, and how many pairs that counts for.
FIRST_GUESS, GUESS_PAIRS = 0.9, 10


def similar_pairs(people: DataFrame, name: str, fields: tuple[str, ...]) -> DataFrame:
    """(a, b): ids of rows whose names differ in one letter at most and that share one of the other fields.

    Two names that differ in one letter are equal once some letter is left out of each, so rows meet under
    their names with each letter left out. As exact repeats are gone, rows that share a name and one field
    differ in another, which bounds how many can meet.
    """
    own = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(own)), lambda i: F.concat(F.substring(own, 1, i - 1), F.substring(own, i + 1, F.length(own))))
    spelt = people.filter(own != "").select("candidate_id", *fields, F.explode(F.array_distinct(F.concat(F.array(own), shorter))).alias("spelling"))
    keys = F.array(*[F.when(F.col(field) != "", F.xxhash64("spelling", F.lit(field), field)) for field in fields])
    keyed = spelt.select("candidate_id", F.explode(F.array_compact(keys)).alias("key")).distinct()
    # Spark's size estimate misses that rows were multiplied, so it is told not to broadcast them.
    left, right = keyed.withColumnRenamed("candidate_id", "a"), keyed.withColumnRenamed("candidate_id", "b")
    return left.join(right.hint("merge"), "key").filter("a < b").select("a", "b").distinct()


def compared(people: DataFrame, pairs: DataFrame, name: str, fields: tuple[str, ...]) -> DataFrame:
    """Pairs with 1 for each field that agrees, 0 for each that differs, and null where one is blank."""

    def agreement(field: str) -> Column:
        one, other = F.col(f"one.{field}"), F.col(f"other.{field}")
        return F.when((one != "") & (other != ""), (one == other).cast("int")).alias(field)

    whole = F.struct(name, *fields)
    both = pairs.join(people.select(F.col("candidate_id").alias("a"), whole.alias("one")), "a").join(people.select(F.col("candidate_id").alias("b"), whole.alias("other")), "b")
    near = both.filter(F.levenshtein(F.col(f"one.{name}"), F.col(f"other.{name}")) <= 1)
    return near.select("a", "b", *[agreement(field) for field in fields])


def chance_agreement(people: DataFrame, field: str) -> tuple[float, float]:
    """How often a field agrees in any two rows that have it, and the share of rows that do."""
    counts = people.groupBy(field).agg(F.count(F.lit(1)).alias("n"))
    known = F.col(field) != ""
    row = counts.agg(F.sum("n").alias("rows"), F.sum(F.when(known, F.col("n"))).alias("known"), F.sum(F.when(known, F.col("n").cast("double") ** 2)).alias("squares")).first()
    return (row.squares / row.known**2, row.known / row.rows) if row.known else (1.0, 0.0)


def exact_repeats(candidates: DataFrame, kept: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """How many rows repeat a kept one, as pairs that agree in each field they have."""
    agreement = [F.when(strip_text(F.col(field)) != "", 1).alias(field) for field in fields]
    rows = candidates.select(*agreement, F.lit(1).alias("n")).unionByName(kept.select(*agreement, F.lit(-1).alias("n")))
    return rows.groupBy(*fields).agg(F.sum("n").alias("n")).filter("n > 0")


def learn_weights(patterns: np.ndarray, n: np.ndarray, chance: np.ndarray, present: np.ndarray) -> tuple[float, np.ndarray]:
    """Log odds of two rows of similar name to be one person, and what each field's difference and agreement add.

    ``patterns`` has 1, 0 or nan for each field, and ``n`` how many pairs show that pattern. Pairs of others
    that agree in no field were never compared; their number follows from the ``chance`` of agreement.
    """
    known, agrees = ~np.isnan(patterns), np.nan_to_num(patterns)
    chance = np.clip(chance, 1e-9, 1 - 1e-9)
    seen = 1 - np.prod(1 - chance * present**2)
    same, one = np.full(len(chance), FIRST_GUESS), np.where(known, agrees, 1).min(1, initial=1)
    for _ in range(ROUNDS):
        same = ((n * one) @ agrees + GUESS_PAIRS * FIRST_GUESS) / ((n * one) @ known + GUESS_PAIRS)
        same = np.clip(same, 1e-6, 1 - 1e-6)
        prior = np.log(n @ one + 1) - np.log(n @ (1 - one) / max(seen, 1e-9) + 1)
        weights = np.log([(1 - same) / (1 - chance), same / chance])
        one = 1 / (1 + np.exp(-prior - (known * np.where(agrees == 1, weights[1], weights[0])).sum(1)))
    return float(prior), weights


def probable_same_person(candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(candidate_id, other_candidate_id, match_probability) of pairs more likely than not to be one person.

    Compares the rows that ``dedupe_candidates`` keeps by the same fields, whatever the case of their text:
    names that differ in one letter at most, and whether the other fields agree. Place, skills or pay say
    little, as people who apply again often change them. Blank fields speak neither for nor against.
    ``candidate_id`` is the lower id.
    """
    name, *others = spec.duplicate_key
    fields = tuple(others)
    kept = dedupe_candidates(candidates, spec)
    people = kept.select("candidate_id", *[F.lower(strip_text(F.col(c))).alias(c) for c in spec.duplicate_key]).persist()
    found = compared(people, similar_pairs(people, name, fields), name, fields).persist()
    patterns = found.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).unionByName(exact_repeats(candidates, kept, fields))
    counts = patterns.toPandas()
    chance, present = np.array([chance_agreement(people, field) for field in fields]).T
    prior, weights = learn_weights(counts[list(fields)].to_numpy("float64"), counts["n"].to_numpy("float64"), chance, present)
    people.unpersist()
    odds = F.lit(prior)
    for field, differ, agree in zip(fields, *weights, strict=True):
        odds += F.coalesce(F.when(F.col(field) == 1, float(agree)).when(F.col(field) == 0, float(differ)), F.lit(0.0))
    likely = found.select(F.col("a").alias("candidate_id"), F.col("b").alias("other_candidate_id"), (1 / (1 + F.exp(-odds))).alias("match_probability"))
    return likely.filter("match_probability > 0.5")
