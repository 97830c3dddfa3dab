"""Hire propensity: learn from finished cases how likely an open case is to end in a hire.

A case is finished when the candidate has a terminal stay (Hired, Rejected or Withdrawn, as stored);
its label is whether one of them is Hired. Open cases are seen part-way, so a finished case is learnt
from as it looked at some time between its first entry and its end, drawn by the candidate's id.
Features are the active stages entered by then and the days they took, with the candidate's experience,
expected pay and source channel. They come from one aggregate per candidate, so a candidate with a huge
history is reduced map-side, and training runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepath.functions import duration_seconds, parse_time, plain_number, seconds_to_days, strip_text
from hirepath.session import new_run_folder
from hirepath.spec import DEFAULT_SPEC, FunnelSpec

PROFILE = ["years_experience", "has_years", "log_compensation", "has_compensation"]
CHANNEL_BUCKETS = 256  # channels are free text; hashing keeps the model's size fixed


def cases(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per candidate, with or without events: profile, first entries, end and outcome.

    ``first_entries`` holds the first dated entry in each active stage; ``closed_at`` is the first
    dated terminal entry.
    """
    stage, entered = F.col("stage_name"), parse_time(F.col("entered_stage_at"))
    terminal = stage.isin(*spec.terminal_stages)
    histories = events.groupBy("candidate_id").agg(
        F.array(*[F.min(F.when(stage == label, entered)) for label in spec.active_stages]).alias("first_entries"),
        F.min(F.when(terminal, entered)).alias("closed_at"),
        F.max(terminal).alias("finished"),
        F.max(stage == spec.hired_label).alias("hired"),
    )
    years = plain_number(F.col("years_experience"))
    pay = plain_number(F.col("compensation_expectation"))
    people = candidates.select(
        "candidate_id",
        F.coalesce(years, F.lit(0.0)).alias("years_experience"),
        years.isNotNull().cast("double").alias("has_years"),
        F.coalesce(F.log1p(F.greatest(pay, F.lit(0.0))), F.lit(0.0)).alias("log_compensation"),
        pay.isNotNull().cast("double").alias("has_compensation"),
        F.lower(F.coalesce(strip_text(F.col("source_channel")), F.lit(""))).alias("channel"),
    )
    never = F.array_repeat(F.lit(None).cast("timestamp_ntz"), len(spec.active_stages))
    return people.join(histories, "candidate_id", "left").withColumns(
        {
            "first_entries": F.coalesce("first_entries", never),
            "finished": F.coalesce("finished", F.lit(False)),
            "label": F.coalesce(F.col("hired").cast("double"), F.lit(0.0)),
        }
    )


def seen_at(found: DataFrame, time: Column) -> DataFrame:
    """Cases with the active stages they had entered by a time and the days that took."""
    seen = F.filter("first_entries", lambda t: t <= time)
    reached = F.transform("first_entries", lambda t: F.coalesce((t <= time).cast("double"), F.lit(0.0)))
    days = seconds_to_days(duration_seconds(F.array_min(seen), F.array_max(seen)))
    return found.withColumns({"reached": array_to_vector(reached), "days": F.coalesce(days, F.lit(0.0))})


def part_way(found: DataFrame) -> DataFrame:
    """Finished cases as they looked at some time before their end; those without dated entries tell nothing."""
    start = F.array_min("first_entries")
    share = F.pmod(F.xxhash64("candidate_id"), F.lit(1000)) / 1000
    passed = (duration_seconds(start, F.col("closed_at")) * share).cast("long")
    return seen_at(found.filter(F.col("finished") & (start < F.col("closed_at"))), F.timestamp_add("SECOND", passed, start))


def fit_hire_model(examples: DataFrame) -> PipelineModel:
    """Fit the model on finished cases seen part-way.

    It is stored and read back without its training summary, which refers to the session and may keep
    the model from being sent to the executors.
    """
    folder = new_run_folder(examples.sparkSession, "hire-model")
    fitted = Pipeline(
        stages=[
            FeatureHasher(inputCols=["channel"], outputCol="channel_vector", numFeatures=CHANNEL_BUCKETS),
            VectorAssembler(inputCols=["reached", "days", *PROFILE, "channel_vector"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    ).fit(examples)
    fitted.write().save(folder)
    return PipelineModel.load(folder)


def score(model: PipelineModel, seen: DataFrame) -> DataFrame:
    """(candidate_id, hire_probability) for the given cases."""
    return model.transform(seen).select("candidate_id", vector_to_array(F.col("probability"))[1].alias("hire_probability"))


def hire_propensity_model(events: DataFrame, candidates: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Train on finished cases and return (candidate_id, hire_probability) for all open ones.

    Candidates without events are open. Without both outcomes among the finished cases nothing can be
    learnt and the result is empty.
    """
    found = cases(events, candidates, spec)
    examples = part_way(found).persist()
    try:
        if examples.select("label").distinct().count() < 2:
            return found.sparkSession.createDataFrame([], "candidate_id long, hire_probability double")
        model = fit_hire_model(examples)
    finally:
        examples.unpersist()
    return score(model, seen_at(found.filter(~F.col("finished")), F.lit("9999-12-31T23:59:59").cast("timestamp_ntz")))
