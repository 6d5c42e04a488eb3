"""Claims against the days under cover and the underwriting decisions in force."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inscribe import config
from inscribe.operators.periods import days_by_year, days_to_nearest, merged_periods, period_lists
from inscribe.plans.gold import _reduce_latest, summary_inputs

Silver = Mapping[str, DataFrame]


def last_day(as_of) -> _dt.date:
    """The last whole day before the run."""
    return config.as_timestamp(as_of).date() - _dt.timedelta(days=1)


def current_claims(silver_claims: DataFrame) -> DataFrame:
    """The latest version of each claim; a claim that came without an id is one of its own."""
    return _reduce_latest(silver_claims, ["claim_id"])


def claims_outside_cover(silver: Silver) -> DataFrame:
    """Dated claims on a day on which no link covered their policy, with the distance to the nearest covered day.

    Each policy's cover is one row of merged periods, so the policy with the most
    claims joins many claims with one row, and Spark can split its claims.
    """
    cover = period_lists(silver["silver_relation"], "policy_id", "start_date", "end_date", "cover")
    claims = silver["silver_claim"].filter(F.col("date").isNotNull()).select(
        F.when(~F.col("claim_id_generated"), F.col("claim_id")).alias("claim_id"), "policy_id", "date", "claim_amount")
    away = claims.join(cover, "policy_id", "left").withColumn("days_outside", days_to_nearest(F.col("date"), F.col("cover")))
    reason = (
        F.when(F.col("cover").isNull(), "no_cover")
        .when(F.col("date") < F.col("cover")[0]["start"], "before_cover")
        .when(F.col("date") > F.element_at("cover", -1)["end"], "after_cover")
        .otherwise("gap")
    )
    return away.filter(F.col("days_outside").isNull() | (F.col("days_outside") > 0)).select(
        "claim_id", "policy_id", "date", "claim_amount", reason.alias("reason"), "days_outside")


def losses_claimed_twice(silver: Silver) -> DataFrame:
    """Losses that several claims ask for: the same policy, date and amount under different claim ids.

    Only the latest version of a claim counts, and none that was rejected.  A claim
    without an id is one of its own, so one that is sent again without its id shows.
    """
    rejected = F.upper(F.regexp_replace("status", r"^\s+|\s+$", "")) == "REJECTED"
    return current_claims(silver["silver_claim"]).filter(~F.coalesce(rejected, F.lit(False))).filter(
        F.col("policy_id").isNotNull() & F.col("date").isNotNull() & (F.col("claim_amount") > 0)).groupBy(
        F.trim("policy_id").alias("policy_id"), "date", "claim_amount").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("claim_id_generated").alias("claims_without_id"),
    ).filter("claims > 1").withColumn("excess_amount", F.col("claim_amount") * (F.col("claims") - 1))


def loss_ratio_by_policy_type(silver: Silver, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Claims against the premium earned on covered days, per policy type and calendar year.

    A premium pays for one year.  A day that several links cover counts once;
    covered days end on the day before the run.  Only the latest version of a claim
    counts, and none that was rejected.  Cover and claims are summed per policy and
    year before they meet the policies.
    """
    last = F.lit(last_day(as_of))
    policies = summary_inputs(silver)["policies"].select("policy_id", "policy_type", "premium")
    periods = merged_periods(silver["silver_relation"], "policy_id", "start_date", "end_date").filter(
        F.col("start") <= last).withColumn("end", F.least("end", last))
    earned = days_by_year(periods).groupBy("policy_id", "year", "year_days").agg(F.sum("days").alias("days")).join(
        policies, "policy_id").select(
        "policy_type", "year", F.coalesce(F.col("premium") * F.col("days") / F.col("year_days"), F.lit(0.0)).alias("earned"),
        F.lit(0).cast("bigint").alias("claims"), F.lit(0.0).alias("amount"))
    rejected = F.upper(F.regexp_replace("status", r"\s+", "")) == "REJECTED"
    claimed = current_claims(silver["silver_claim"]).filter(~F.coalesce(rejected, F.lit(False))).groupBy(
        "policy_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("claim_amount"), F.lit(0.0)).alias("amount")).join(
        policies, "policy_id", "left").select("policy_type", "year", F.lit(0.0).alias("earned"), "claims", "amount")
    return earned.unionByName(claimed).groupBy("policy_type", "year").agg(
        F.sum("earned").alias("earned_premium"), F.sum("claims").alias("claims"), F.sum("amount").alias("claim_amount"),
    ).withColumn("loss_ratio", F.when(F.col("earned_premium") != 0, F.col("claim_amount") / F.col("earned_premium")))


def claims_by_risk_score(silver: Silver, as_of=config.DEFAULT_AS_OF, band: int = 10) -> DataFrame:
    """Claims while a decision was in force, per band of its risk score.

    A decision holds from its day until the day before the policy's next one, the
    last one until the day before the run; of several on one day the highest score
    counts.  A policy's decisions are one row, and its claims are summed per day
    before they look up the decision of that day.
    """
    last = F.lit(last_day(as_of))
    decided = silver["silver_underwriting"].filter(F.col("src_transaction_date") <= last).groupBy(
        "policy_id", F.col("src_transaction_date").alias("start")).agg(F.max("risk_score").alias("score"))
    following = F.lead("start").over(Window.partitionBy("policy_id").orderBy("start"))
    decided = decided.withColumns({
        "days": F.datediff(F.coalesce(following, F.date_add(last, 1)), "start"),
        "band_start": F.floor(F.col("score") / band).cast("double") * band})
    held = decided.groupBy("band_start").agg(F.count(F.lit(1)).alias("decisions"), F.sum("days").alias("days_held"))
    lists = decided.groupBy("policy_id").agg(F.collect_list(F.struct("start", "band_start")).alias("decided"))
    claims = current_claims(silver["silver_claim"]).filter(F.col("date") <= last).groupBy("policy_id", "date").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount"))
    in_force = F.array_max(F.filter("decided", lambda d: d["start"] <= F.col("date")))["band_start"]
    claimed = claims.join(lists, "policy_id").select(in_force.alias("band_start"), "claims", "amount").filter(
        F.col("band_start").isNotNull()).groupBy("band_start").agg(
        F.sum("claims").alias("claims"), F.sum("amount").alias("amount"))
    return held.join(claimed, "band_start", "left").select(
        "band_start", "decisions", "days_held", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("amount", F.lit(0.0)).alias("claim_amount"),
        (F.coalesce("claims", F.lit(0)) * 365.0 / F.col("days_held")).alias("claims_per_year"))
