"""What was known when: customer states over time, claim development and reopened claims."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inscribe import config
from inscribe.plans.changes import COMPARED
from inscribe.plans.gold import _reduce_latest, summary_inputs

Silver = Mapping[str, DataFrame]

# Claim statuses by what they mean for the claim.
CLOSED_STATUSES = ["settled", "closed"]
OPEN_STATUSES = ["pending", "under review"]


def customer_history(silver_customers: DataFrame) -> DataFrame:
    """Every state of each customer with the days between which it held.

    One record counts per customer and source date; neighbouring records with
    equal values are one state.  A state begins with its first record and ends,
    that day not included, where the next begins.  The windows see at most one row
    per day of a customer.
    """
    records = _reduce_latest(silver_customers, ["customer_id", "src_transaction_date"], dated=False)
    in_order = Window.partitionBy("customer_id").orderBy("src_transaction_date")
    same = F.lag(F.lit(True), 1, False).over(in_order)
    for c in COMPARED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    states = records.withColumn("_same", same).filter(~F.col("_same"))
    by_state = Window.partitionBy("customer_id").orderBy("valid_from")
    return states.withColumnRenamed("src_transaction_date", "valid_from").select(
        "customer_id", F.row_number().over(by_state).alias("version"), "valid_from",
        F.lead("valid_from").over(by_state).alias("valid_to"), *COMPARED,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "customer_id", "version", "valid_from", "valid_to", "is_current", *COMPARED)


def claim_versions(silver_claims: DataFrame) -> DataFrame:
    """Dated versions of the claims that came with an id."""
    return silver_claims.filter(~F.col("claim_id_generated") & F.col("src_transaction_date").isNotNull())


def claim_development_triangle(silver_claims: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Claims and amounts known at each year's end, per year of the claims.

    A claim belongs to the year of its earliest date.  Each version counts from the
    end of its own year until a later year brings a newer one, so a claim has one
    row per year that changed it, and sums replace older amounts.
    """
    last_year = config.as_timestamp(as_of).year - 1
    latest = F.min(F.struct(
        (-F.unix_date("src_transaction_date")).alias("age"), F.col("claim_amount").isNull().alias("none"), "claim_amount"))
    yearly = claim_versions(silver_claims).groupBy("claim_id", F.year("src_transaction_date").alias("known")).agg(
        F.min("date").alias("date"), latest.alias("latest"))
    claim = Window.partitionBy("claim_id")  # one row per year of a claim
    yearly = yearly.select(
        F.year(F.min("date").over(claim)).alias("claim_year"), "known", F.col("latest.claim_amount").alias("amount"),
        F.lead("known").over(claim.orderBy("known")).alias("replaced")).filter(F.col("claim_year") <= last_year)
    first = F.greatest("known", "claim_year")
    until = F.least(F.coalesce(F.col("replaced") - 1, F.lit(last_year)), F.lit(last_year))
    counted = yearly.filter(first <= until).select(
        "claim_year", "amount", F.explode(F.sequence(first - F.col("claim_year"), until - F.col("claim_year"))).alias(
            "development_year")).groupBy("claim_year", "development_year").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("amount"))
    grid = yearly.select("claim_year").distinct().withColumn(
        "development_year", F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("claim_year"))))
    filled = grid.join(counted, ["claim_year", "development_year"], "left").select(
        "claim_year", "development_year", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("amount", F.lit(0.0)).alias("claim_amount"))
    before = F.lag("claim_amount").over(Window.partitionBy("claim_year").orderBy("development_year"))
    return filled.withColumn("growth", F.when(before != 0, F.col("claim_amount") / before))


def claim_reopen_report(silver: Silver) -> DataFrame:
    """Per policy type, how many claims an open version reopened after a closed one.

    Versions are reduced to one row per claim, and claims to one row per policy,
    before the join with the policies.
    """
    status = F.lower(F.trim(F.regexp_replace("status", r"\s+", " ")))
    day = F.col("src_transaction_date")
    claims = claim_versions(silver["silver_claim"]).groupBy("claim_id").agg(
        F.min(F.when(status.isin(CLOSED_STATUSES), day)).alias("closed"),
        F.max(F.when(status.isin(OPEN_STATUSES), day)).alias("opened"),
        F.min(F.struct((-F.unix_date(day)).alias("age"), "policy_id")).alias("latest"))
    per_policy = claims.groupBy(F.col("latest.policy_id").alias("policy_id")).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("opened") > F.col("closed")).alias("reopened"))
    types = summary_inputs(silver)["policies"].select("policy_id", "policy_type")
    return per_policy.join(types, "policy_id", "left").groupBy("policy_type").agg(
        F.sum("claims").alias("claims"), F.sum("reopened").alias("reopened_claims"),
    ).withColumn("reopened_share", F.col("reopened_claims") / F.col("claims"))
