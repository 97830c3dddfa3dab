"""Candidates' pay expectations against the bands of the market pay map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.functions import plain_number, strip_text


def market_bands(market: DataFrame) -> DataFrame:
    """(role_family, location, band_low, band_high): the widest band of each family and location.

    Rows lacking either end count nowhere. Some rows hold their ends in the wrong columns, so the
    lower of the two is taken as the low end.
    """
    low, high = F.col("est_comp_low"), F.col("est_comp_high")
    return (
        market.filter(low.isNotNull() & high.isNotNull())
        .groupBy(strip_text(F.col("role_family")).alias("role_family"), strip_text(F.col("location")).alias("location"))
        .agg(F.min(F.least(low, high)).alias("band_low"), F.max(F.greatest(low, high)).alias("band_high"))
        .filter((F.col("role_family") != "") & (F.col("location") != ""))
    )


def candidate_pay_vs_market(candidates: DataFrame, role_families: DataFrame, market: DataFrame) -> DataFrame:
    """Per candidate the pay expectation, the market band of their role family and location, and whether it is above.

    Texts are compared without surrounding white space and blank ones match nothing. The family is
    that of the role named by ``target_role``. ``above_band`` is NULL without an expectation or a band.
    """
    families = role_families.filter(F.col("role_name") != "").select(
        F.col("role_name").alias("role"), F.nullif(strip_text(F.col("role_family")), F.lit("")).alias("role_family")
    )
    people = candidates.select(
        "candidate_id",
        strip_text(F.col("target_role")).alias("role"),
        strip_text(F.col("location")).alias("location"),
        plain_number(F.col("compensation_expectation")).alias("pay_expectation"),
    )
    return (
        people.join(families, "role", "left")
        .join(market_bands(market), ["role_family", "location"], "left")
        .select(
            "candidate_id", "role_family", "pay_expectation", "band_low", "band_high",
            (F.col("pay_expectation") > F.col("band_high")).alias("above_band"),
        )
    )
