"""Misspelt copies are paired with their originals, and chance likenesses are not."""

import random

import pytest
from pyspark.sql import functions as F

from hirepath.operators.cleaning import dedupe_candidates
from hirepath.operators.linkage import probable_same_person
from hirepath.sources.tables import read_table

from .conftest import data_dir
from .rows import candidates


@pytest.fixture(scope="module")
def added(spark):
    """All candidates with made-up rows: copies with one wrong letter, and names moved to other people's data."""
    table, draw = read_table(spark, data_dir("sf0.01"), "candidates"), random.Random(2)
    people = [r.asDict() for r in dedupe_candidates(table).orderBy("candidate_id").collect()]
    rows, copies, moved, new_id = [], [], [], 9 * 10**15
    for person in draw.sample([p for p in people if p["current_company"] and p["target_role"]], 150):
        new_id += 1
        name = person["full_name"]
        at = draw.choice([i for i, char in enumerate(name) if char.isalpha()])
        other = draw.choice([char for char in "abcdefghij" if char != name[at].lower()])
        rows.append({**person, "candidate_id": new_id, "full_name": name[:at] + other + name[at + 1 :]})
        copies.append((person["candidate_id"], new_id))
    for _ in range(150):
        new_id += 1
        one, two = draw.sample(people, 2)
        rows.append({**two, "candidate_id": new_id, "full_name": one["full_name"]})
        moved.append({(one["candidate_id"], new_id), (two["candidate_id"], new_id)})
    return table.unionByName(candidates(spark, rows)), copies, moved


def pairs(found):
    return {(r.candidate_id, r.other_candidate_id) for r in found.collect()}


def test_copies_are_found_and_moved_names_are_not(added):
    table, copies, moved = added
    found = pairs(probable_same_person(table))
    assert all(a < b for a, b in found)
    assert sum(pair in found for pair in copies) >= 0.95 * len(copies)
    assert sum(bool(pair & found) for pair in moved) <= 0.05 * len(moved)


def test_case_white_space_and_row_order_do_not_matter(spark):
    # Made-up people: one misspelt, one without a role the second time, and two who share only a name.
    rows = [("Ada Byron", "Mill", "Dev"), ("Ada Biron", "Mill", "Dev"), ("Bo Li", "Dock", "Ops"), ("Bo Li", "Dock", " "), ("Cy Ray", "Mill", "Dev"), ("Cy Ray", "Port", "Law"), (" ", "Mill", "Dev")]
    rows += [(f"Person {i:03}{i:03}", f"Firm {i % 40}", f"Role {i % 30}") for i in range(300)] * 2
    people = candidates(spark, [dict(zip(("candidate_id", "full_name", "current_company", "target_role"), (i, *row), strict=True)) for i, row in enumerate(rows)])
    found = pairs(probable_same_person(people))
    assert found == {(0, 1), (2, 3)}
    changed = people.withColumns({"full_name": F.concat(F.lit(" \t"), F.upper("full_name")), "target_role": F.lower("target_role")}).orderBy(F.desc("candidate_id"))
    assert pairs(probable_same_person(changed)) == found
    assert probable_same_person(people.limit(0)).collect() == []
