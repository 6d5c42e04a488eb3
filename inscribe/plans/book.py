"""The book of policies: how it moves by month, what is at risk where, and what the gold summary leaves out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inscribe import config
from inscribe.operators.periods import merged_periods
from inscribe.plans.changes import current_state
from inscribe.plans.cover import last_day
from inscribe.plans.gold import summary_inputs

Silver = Mapping[str, DataFrame]


def _money(amount: str, places: int) -> Column:
    """An exact amount, so that running sums return to 0; NULL counts as 0."""
    return F.coalesce(F.col(amount).try_cast(f"decimal(32,{places})"), F.lit(0))


def _last_full_month(day: Column) -> Column:
    """First day of the last month that has ended by ``day``."""
    return F.add_months(F.trunc(F.date_add(day, 1), "month"), -1)


def policy_movement_by_month(silver: Silver, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Policies in force at the start and end of each month, begun and ended in between, per policy type.

    A policy counts in a month when the month's last day is covered.  Only the
    months in which a policy comes or goes travel, not every month it lasts: they
    are summed per type and month, and running sums over those few rows fill the
    months between.
    """
    last = F.lit(last_day(as_of))
    runs = merged_periods(silver["silver_relation"], "policy_id", "start_date", "end_date").filter(
        F.col("start") <= last).select(
        "policy_id", F.trunc("start", "month").alias("first"), _last_full_month(F.least("end", last)).alias("final"),
    ).filter("first <= final")
    turn = lambda month, change: F.struct(month.alias("month"), F.lit(change).alias("change"))
    # A stretch that begins in the month after another one's last neither begins nor ends the policy.
    turns = runs.select("policy_id", F.inline(F.array(
        turn(F.col("first"), 1), turn(F.add_months("final", 1), -1)))).groupBy("policy_id", "month").agg(
        F.sum("change").alias("change")).filter(F.col("change") != 0)
    policies = summary_inputs(silver)["policies"].select("policy_id", "policy_type", _money("premium", 6).alias("premium"))
    moved = turns.filter(F.col("month") <= _last_full_month(last)).join(policies, "policy_id").groupBy(
        "policy_type", F.col("month").alias("turn")).agg(
        F.count_if(F.col("change") > 0).alias("begun"), F.count_if(F.col("change") < 0).alias("gone"),
        F.sum(F.col("change") * F.col("premium")).alias("premium"))
    in_order = Window.partitionBy("policy_type").orderBy("turn")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("turn").over(in_order), -1), _last_full_month(last))
    months = moved.select(
        "policy_type", "turn", "begun", "gone", F.sum(F.col("begun") - F.col("gone")).over(so_far).alias("closing"),
        F.sum("premium").over(so_far).cast("double").alias("closing_premium"), until.alias("until"),
    ).withColumn("month", F.explode(F.expr("sequence(turn, until, interval 1 month)")))
    here = lambda c: F.when(F.col("month") == F.col("turn"), F.col(c)).otherwise(F.lit(0)).cast("bigint")
    return months.select(
        "policy_type", "month", (F.col("closing") - here("begun") + here("gone")).alias("opening"),
        here("begun").alias("started"), here("gone").alias("ended"), "closing", "closing_premium",
    ).filter("opening > 0 OR closing > 0")


def peak_exposure_by_city(silver: Silver, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """For each city the day on which the coverage of all policies at risk there was highest.

    A policy is at risk in a city while it covers anyone who lives there, and counts
    once.  Only the days on which a policy's cover begins or ends change a city's
    exposure; these are summed per city and day before the running sums.
    """
    last = F.lit(last_day(as_of))
    city = F.trim(F.regexp_replace(F.lower("city"), r"[ \t]+", " "))
    homes = current_state(silver["silver_customer"]).select("customer_id", F.when(city != "", city).alias("city"))
    held = silver["silver_relation"].join(homes, "customer_id", "left").select(
        F.struct("city", "policy_id").alias("held"), "start_date", "end_date")
    at_risk = merged_periods(held, "held", "start_date", "end_date").filter(F.col("start") <= last)
    amounts = summary_inputs(silver)["policies"].select("policy_id", _money("coverage_amount", 2).alias("amount"))
    turn = lambda day, change: F.struct(day.alias("day"), F.lit(change).alias("change"))
    turns = at_risk.select("held.*", "start", F.least("end", last).alias("end")).join(amounts, "policy_id").select(
        "city", "amount", F.inline(F.array(turn(F.col("start"), 1), turn(F.date_add("end", 1), -1))))
    days = turns.filter(F.col("day") <= last).groupBy("city", "day").agg(
        F.sum("change").alias("change"), F.sum(F.col("change") * F.col("amount")).alias("amount"))
    so_far = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = days.select("city", "day", F.sum("amount").over(so_far).alias("exposure"),
                         F.sum("change").over(so_far).alias("policies")).filter("policies > 0")
    peak = F.max(F.struct("exposure", (-F.unix_date("day")).alias("early"), "day", "policies"))
    return levels.groupBy("city").agg(peak.alias("peak")).select(
        "city", F.col("peak.exposure").cast("double").alias("peak_exposure"), F.col("peak.day").alias("peak_date"),
        F.col("peak.policies").alias("policies"))


def policies_missing_from_gold(feeds: Mapping[str, DataFrame], silver: Silver) -> DataFrame:
    """Every policy id received that no row of the gold summary carries, with the first reason that holds.

    ``policy_rejected``: the policy failed its checks.  ``no_link``: no customer was
    ever linked with it.  ``link_rejected``: all its links failed theirs.
    ``customer_rejected``: a linked customer was received but failed the checks.
    ``customer_unknown``: no linked customer was ever received.
    """
    received = feeds["raw_customers"].select("customer_id", F.lit(False).alias("kept"))
    customers = received.unionByName(silver["silver_customer"].select("customer_id", F.lit(True).alias("kept"))).filter(
        F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("kept").alias("kept"))
    linked = silver["silver_relation"].select("customer_id", "policy_id").distinct().join(
        customers, "customer_id", "left").groupBy("policy_id").agg(F.max("kept").alias("kept"), F.lit(True).alias("linked"))
    links = feeds["raw_customer_policy_relation"].select(F.trim("policy_id").alias("policy_id")).distinct().withColumn(
        "link", F.lit(True))
    policies = summary_inputs(silver)["policies"].select("policy_id", "policy_type", "premium", F.lit(True).alias("valid"))
    ids = feeds["raw_policies"].select("policy_id").filter(F.col("policy_id").isNotNull()).distinct()
    reason = (
        F.when(F.col("valid").isNull(), "policy_rejected")
        .when(F.col("link").isNull(), "no_link")
        .when(F.col("linked").isNull(), "link_rejected")
        .when(F.col("kept").isNull(), "customer_unknown")
        .when(~F.col("kept"), "customer_rejected")
    )
    return ids.join(policies, "policy_id", "left").join(links, "policy_id", "left").join(linked, "policy_id", "left").select(
        "policy_id", reason.alias("reason"), "policy_type", "premium").filter(F.col("reason").isNotNull())
