"""The hire model ranks held-out cases, cut off before their outcome, above chance."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hirepath.operators import propensity
from hirepath.sources.tables import read_table

from .conftest import data_dir
from .rows import candidates, events


def test_held_out_cases_seen_part_way_are_ranked_above_chance(spark):
    folder = data_dir("sf0.1")
    examples = propensity.part_way(propensity.cases(read_table(spark, folder, "stage_events"), read_table(spark, folder, "candidates"))).persist()
    held_out = F.pmod(F.xxhash64("candidate_id", F.lit("fold")), F.lit(5)) == 0
    model = propensity.fit_hire_model(examples.filter(~held_out))
    scored = model.transform(examples.filter(held_out))
    auc = BinaryClassificationEvaluator().evaluate(scored)
    examples.unpersist()
    assert auc > 0.6, auc


def test_a_case_seen_part_way_shows_nothing_later(spark):
    log = events(
        spark,
        [
            (1, 1, "Sourced", "2025-01-01T00:00:00", None),
            (2, 1, "Contacted", "2025-01-03T00:00:00", None),
            (3, 1, "Offer", "2025-01-09T00:00:00", None),
        ],
    )
    found = propensity.cases(log, candidates(spark, [{"candidate_id": 1}, {"candidate_id": 2}]))
    seen = propensity.seen_at(found, F.lit("2025-01-05T00:00:00").cast("timestamp_ntz"))
    got = {r.candidate_id: (list(r.reached), r.days) for r in seen.collect()}
    assert got == {1: ([1, 1, 0, 0, 0, 0], 2.0), 2: ([0] * 6, 0.0)}


def test_every_open_case_is_scored_once(spark):
    folder = data_dir("sf0.001")
    log, people = read_table(spark, folder, "stage_events"), read_table(spark, folder, "candidates")
    out = propensity.hire_propensity_model(log, people).collect()
    ended = log.filter(F.col("stage_name").isin("Hired", "Rejected", "Withdrawn"))
    still_open = people.join(ended, "candidate_id", "left_anti")
    assert sorted(r.candidate_id for r in out) == sorted(r.candidate_id for r in still_open.collect())
    assert all(0 <= r.hire_probability <= 1 for r in out)
