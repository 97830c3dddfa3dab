"""Interview scorecards: how complete and how consistent the scoring is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirepath.functions import ratio_half_up, strip_text


def scorecard_competency_summary(scorecards: DataFrame) -> DataFrame:
    """Per interview stage (stripped) and competency: cards, in-range scores and their mean.

    Over distinct scorecards. A score is in range from 1 to 5; ``avg_score`` is the mean of the
    in-range scores rounded to 2 decimals with halves away from zero, NULL when there are none.
    ``n_out_of_range`` counts scores outside 1-5 and ``n_missing_score`` cards without a score.
    """
    cards = scorecards.select("scorecard_id", "interview_stage", "competency", "score").distinct()
    valid = F.col("score").between(1, 5)
    return (
        cards.withColumn("interview_stage", strip_text(F.col("interview_stage")))
        .groupBy("interview_stage", "competency")
        .agg(
            F.count(F.lit(1)).alias("n_scorecards"),
            F.count_if(valid).alias("n_scores"),
            F.sum(F.when(valid, F.col("score"))).alias("score_total"),
            F.count_if(F.col("score").isNotNull() & ~valid).alias("n_out_of_range"),
            F.count_if(F.col("score").isNull()).alias("n_missing_score"),
        )
        .select(
            "interview_stage",
            "competency",
            "n_scorecards",
            "n_scores",
            ratio_half_up(F.col("score_total"), F.col("n_scores"), 2).alias("avg_score"),
            "n_out_of_range",
            "n_missing_score",
        )
    )


def interviewer_calibration(scorecards: DataFrame) -> DataFrame:
    """Per interviewer, the mean of their scores and of what others gave the same candidates.

    A score's peers are the in-range scores (1 to 5) of other interviewers for the same candidate and
    competency; scores without peers are left out. Every score weighs the same in ``mean_peer_score``,
    however many peers it has. Over distinct scorecards, text compared as stored.

    Scores are first summed per candidate, competency and interviewer, so what is compared within a
    candidate is at most one row an interviewer.
    """
    used = scorecards.filter(F.col("score").between(1, 5) & F.col("interviewer_name").isNotNull() & F.col("competency").isNotNull())
    cards = used.select("scorecard_id", "candidate_id", "competency", "interviewer_name", "score").distinct()
    own = cards.groupBy("candidate_id", "competency", "interviewer_name").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    everyone = Window.partitionBy("candidate_id", "competency")
    compared = (
        own.withColumn("n_peers", F.sum("n").over(everyone) - F.col("n"))
        .withColumn("peer_total", F.sum("total").over(everyone) - F.col("total"))
        .filter(F.col("n_peers") > 0)
    )
    per_candidate = compared.groupBy("interviewer_name", "candidate_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("peer_total") / F.col("n_peers")).alias("peer_means")
    )
    n_scores = F.sum("n")
    return per_candidate.groupBy("interviewer_name").agg(
        n_scores.alias("n_scores"),
        F.count(F.lit(1)).alias("n_candidates"),
        (F.sum("total") / n_scores).alias("mean_score"),
        (F.sum("peer_means") / n_scores).alias("mean_peer_score"),
    )
